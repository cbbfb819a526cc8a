"""Text scoring with an n-gram language model, represented as a weighted backoff automaton.

Each training n-gram is an arc, and each history is a state with a failure arc to its longest proper
suffix. A text is scored in a single left-to-right pass that tracks the state and sums the weights.

The model is unpruned, so it is as large as the corpus and is never fully materialized. Each block
of documents receives the corpus-wide counts of its own n-grams, and builds only the part of the
automaton that its texts can reach.

Unigrams have the add-one probability ``(c(w) + 1) / (N + V + 1)``. Given a history h,

    P(w | h) = (c(h w) + a(h) * P(w | h without its first token)) / (c(h) + a(h))

This is Witten-Bell smoothing with the number of distinct successors of h estimated by Heaps' law,
``a(h) = prior * c(h) ** growth``. An exact count would shuffle all successors of a frequent word to
one task. Either way, the probabilities for any history sum to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.llm.arrays import (
    search_sorted_keys,
    mix,
    lengths_to_offsets,
    expand_ranges,
)
from tellerline.llm.blocks import (
    BLOCK_BYTES,
    Block,
    aggregate_corpus_counts,
    map_blocks_with_counts,
    build_word_blocks,
)
from tellerline.llm.frames import stage
from tellerline.scale.scratch import temporary_pins

_ROOT = 0
_END_HASH = np.uint64(2**64 - 1)
_LANE_TOKENS = 64

_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters that control the weight given to the lower-order distribution."""

    prior: float = 6.0
    growth: float = 0.75

    def reserve(self, counts: np.ndarray) -> np.ndarray:
        """Return the backoff pseudocount ``a(h)`` for histories with the given counts."""
        return self.prior * np.maximum(counts, 1) ** self.growth


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all rows that are not ``held_out``, and score every row.

    To score one corpus against another, pass their union. A text is tokenized into words, with A-Z
    lowercased, followed by an end-of-text token that also serves as the history of a first word. A
    null or empty text therefore has one token. A null ``held_out`` is treated as false. Duplicate
    rows are each counted in training and scored. With no training data, all scores are 0.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, the text's log10 probability under the unigram model (``base_score``) and the
    full model (``score``), and its ``perplexity`` under the full model.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    corpus = docs.select(
        "text",
        F.col("doc_id").cast("bigint"),
        F.nvl(held_out, F.lit(False)).alias("held_out"),
    )
    with temporary_pins() as retain:
        blocks = build_word_blocks(corpus, block_bytes)
        counts = [
            aggregate_corpus_counts(blocks, partial(_count_ngrams, length=n + 1))
            for n in range(order)
        ]
        train_tokens = counts[0]["total"]
        vocab_size = counts[0]["known"]
        scorer = partial(
            _score_block, total=train_tokens, known=vocab_size, smoothing=smoothing
        )
        scores = retain(
            stage(map_blocks_with_counts(blocks, counts, scorer, _SCORES_SCHEMA))
        ).frame
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


class _Tokens:
    """A block's texts as a flat array of token ``labels``, with each text terminated by ``end``."""

    def __init__(self, block: Block):
        self.end = len(block.vocabulary)
        self.labels = np.insert(block.words, block.offsets[1:], self.end)
        self.lengths = np.diff(block.offsets) + 1
        self._hashes = np.append(block.vocabulary, _END_HASH)[self.labels]

    def grams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hashes of the n-grams of each length up to ``order``.

        An n-gram may start at the end-of-text token preceding its text, but no earlier.
        """
        text_positions, _ = expand_ranges(np.zeros_like(self.lengths), self.lengths)
        hashes = np.zeros_like(self._hashes)
        for history_length in range(order):
            hashes = mix(np.roll(hashes, 1), self._hashes)
            positions = np.flatnonzero(text_positions >= history_length - 1)
            yield positions, hashes[positions]


@dataclass(frozen=True)
class _BackoffAutomaton:
    """A weighted automaton with arcs sorted by ``state << 32 | label`` and a failure arc per state.

    The root has an arc for every label, so backoff always terminates. Weights are log10
    probabilities.
    """

    order: int
    arcs: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    failures: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def build(
        cls,
        tokens: _Tokens,
        counts: list[np.ndarray],
        normalizer: int,
        smoothing: Smoothing,
    ) -> _BackoffAutomaton:
        """Build the states and arcs that the tokens can reach, given their n-gram counts.

        N-gram ids start after the root and are ordered by length, then by hash.
        """
        order = len(counts)
        count = np.concatenate([[0], *counts])
        pseudocount = smoothing.reserve(count)
        source, label, suffix, target = np.zeros((4, len(count)), np.int32)
        prob = np.ones(len(count))

        ngram_at = np.full(len(tokens.labels), _ROOT, np.int32)
        next_id = 1
        for length, (positions, hashes) in enumerate(tokens.grams(order), 1):
            ngram_ids = next_id + np.unique(hashes, return_inverse=True)[1]
            source[ngram_ids], suffix[ngram_ids] = (
                ngram_at[positions - 1],
                ngram_at[positions],
            )
            label[ngram_ids], ngram_at[positions] = tokens.labels[positions], ngram_ids

            new_ids = np.arange(next_id, next_id + len(counts[length - 1]))
            history = source[new_ids]
            lower_order = suffix[new_ids]
            if length == 1:
                prob[new_ids] = (count[new_ids] + 1) / normalizer
            else:
                smoothed = count[new_ids] + pseudocount[history] * prob[lower_order]
                prob[new_ids] = smoothed / (count[history] + pseudocount[history])
            spans_texts = (label[new_ids] == tokens.end) & (length > 1)
            is_state = (count[new_ids] > 0) & (length < order) & ~spans_texts
            target[new_ids] = np.where(is_state, new_ids, target[lower_order])
            next_id += len(new_ids)

        arc_ids = np.flatnonzero((count > 0) | (source == _ROOT))[1:]
        arcs = source[arc_ids].astype(np.int64) << 32 | label[arc_ids]
        sort_idx = np.argsort(arcs)
        arc_ids = arc_ids[sort_idx]
        backoff = np.log10(pseudocount / (count + pseudocount))
        return cls(
            order,
            arcs[sort_idx],
            target[arc_ids],
            np.log10(prob[arc_ids]),
            suffix,
            backoff,
        )

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state and return the next states and accumulated weights."""
        next_states = np.empty_like(states)
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            found, arc_idx = search_sorted_keys(
                self.arcs, states.astype(np.int64) << 32 | labels[pending]
            )
            next_states[pending[found]] = self.targets[arc_idx]
            weights[pending[found]] += self.weights[arc_idx]
            pending, states = pending[~found], states[~found]
            weights[pending] += self.failure_weights[states]
            states = self.failures[states]
        return next_states, weights

    def traverse(self, tokens: _Tokens) -> np.ndarray:
        """Run the automaton over the token sequence and return the weight of each token.

        A state depends only on the last ``order - 1`` tokens, so the traversal is vectorized across
        chunks of the sequence. Each chunk starts that many tokens early to recover its exact state.
        """
        warmup = self.order - 1
        n_tokens = len(tokens.labels)
        padded = np.pad(
            tokens.labels,
            (warmup, -n_tokens % _LANE_TOKENS),
            constant_values=tokens.end,
        )
        starts = np.arange(0, n_tokens, _LANE_TOKENS)
        states = np.full(len(starts), _ROOT, np.int32)
        weights = np.empty((warmup + _LANE_TOKENS, len(starts)))
        for offset in range(len(weights)):
            states, weights[offset] = self.step(states, padded[starts + offset])
        return weights[warmup:].T.ravel()[:n_tokens]


def _count_ngrams(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct n-gram hashes of one length, with counts in its training texts."""
    tokens = _Tokens(block)
    *_, (positions, hashes) = tokens.grams(length)
    held_out = block.columns.field("held_out").to_numpy(zero_copy_only=False)
    is_training = np.repeat(~held_out, tokens.lengths)[positions]
    distinct, inverse = np.unique(hashes, return_inverse=True)
    return distinct, np.bincount(inverse[is_training], minlength=len(distinct))


def _score_block(
    block: Block, counts: list[np.ndarray], total: int, known: int, smoothing: Smoothing
) -> pa.Table:
    tokens = _Tokens(block)
    normalizer = total + known + 1
    automaton = _BackoffAutomaton.build(tokens, counts, normalizer, smoothing)
    # Root arcs come first, sorted by label. Unseen tokens have probability 1 / normalizer.
    unigram_weights = automaton.weights[tokens.labels]
    is_known = unigram_weights > np.log10(1.5 / normalizer)
    starts = lengths_to_offsets(tokens.lengths)[:-1]
    return pa.table(
        {
            "doc_id": block.columns.field("doc_id"),
            "held_out": block.columns.field("held_out"),
            "n_tokens": tokens.lengths,
            "n_known": np.add.reduceat(is_known, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), total),
            "base_score": np.add.reduceat(unigram_weights, starts),
            "score": np.add.reduceat(automaton.traverse(tokens), starts),
        }
    )
