"""Language identification using prediction by partial matching (PPM).

Each language has a byte-level context tree. A byte is encoded in the longest context in which it
was observed, after an escape from each longer one (method C, with exclusion). Counts are frozen
after training, so a text has an exact code length under every tree, independent of scoring order.
The predicted language is the one with the shortest code length.

A text in an unknown language still has a best match, so the score also compares the trees with a
language-agnostic *baseline*: an adaptive order-0 coder that learns byte frequencies as it reads. A
tree needs about half as many bits as the baseline for its own language, and more for any other.

Each n-gram (a byte and its context) is packed into one integer, with the most recent byte in the
least significant position.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerline.llm.arrays import search_sorted_keys, from_binary, lengths_to_offsets
from tellerline.llm.frames import stage, unique_column_name
from tellerline.scale.scratch import temporary_pins

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_GRAM_BYTES = 8
_SLAB_BYTES = 2 << 20


@dataclass(frozen=True)
class _ContextLevel:
    """Code lengths in bits for the observed n-grams and context escapes at one context length."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """The PPM model of one language, built from counts of n-grams with ``order`` bytes of context.

    Bytes observed in a context also occur in the next shorter one, where they are excluded after an
    escape. This scales all remaining probabilities there by the same factor, which is included in
    the escape probability.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_ContextLevel] = []
        # The empty context backs off to a uniform distribution over bytes (order -1).
        lower_ngrams = np.arange(256, dtype=np.uint64)
        lower_probs = np.full(256, 1 / 256)
        for length in range(order + 1):
            observed, inverse = np.unique(
                ngrams & _low_bytes_mask(length + 1), return_inverse=True
            )
            ngram_counts = np.bincount(inverse, counts)
            contexts, context_idx, n_symbols = np.unique(
                observed >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, ngram_counts) + n_symbols
            probs = ngram_counts / totals[context_idx]
            _, suffix_idx = search_sorted_keys(
                lower_ngrams, observed & _low_bytes_mask(max(length, 1))
            )
            remaining_mass = 1 - np.bincount(context_idx, lower_probs[suffix_idx])
            escape_probs = n_symbols / totals / remaining_mass
            self._levels.append(
                _ContextLevel(
                    observed, -np.log2(probs), contexts, -np.log2(escape_probs)
                )
            )
            lower_ngrams, lower_probs = observed, probs

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            ngrams = ngrams & _low_bytes_mask(length + 1)
            found, positions = search_sorted_keys(level.grams, ngrams)
            bits[pending[found]] += level.gram_bits[positions]
            pending, ngrams = pending[~found], ngrams[~found]
            escaped, positions = search_sorted_keys(level.contexts, ngrams >> 8)
            bits[pending[escaped]] += level.escape_bits[positions]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageProfiles:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per language and one column per text."""
        lengths = np.zeros((len(self.trees), len(texts)))
        for ngrams, sizes in _iter_ngram_batches(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(int)
            nonempty = np.flatnonzero(sizes)
            starts = lengths_to_offsets(sizes)[nonempty]
            for lang_lengths, tree in zip(lengths, self.trees.values()):
                lang_lengths[nonempty] += np.add.reduceat(
                    tree.bits(distinct).take(inverse), starts
                )
        return lengths

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text, returning ``lang_pred`` and ``score``."""
        labels = pa.array([*self.trees, UNDETERMINED], pa.string())
        label_idx = np.full(len(texts), len(self.trees))
        scores = np.zeros(len(texts))
        if self.trees:
            lengths = self.code_lengths(texts)
            log_ratios = lengths.min(axis=0) - np.vstack(
                [lengths, baseline_code_lengths(texts)]
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            is_scorable = has_letter.to_numpy(zero_copy_only=False)
            label_idx[is_scorable] = lengths.argmin(axis=0)[is_scorable]
            scores[is_scorable] = np.exp2(-np.logaddexp2.reduce(log_ratios))[
                is_scorable
            ]
        return pa.StructArray.from_arrays(
            [labels.take(label_idx), scores], ["lang_pred", "score"]
        )


def baseline_code_lengths(texts: pa.Array) -> np.ndarray:
    """Return each text's code length in bits under an adaptive byte model with add-half smoothing.

    This is the Krichevsky-Trofimov estimator, so a text's probability depends only on its final
    byte counts.
    """

    def log_rising_factorial(start: float, counts: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(counts, return_inverse=True)
        return np.array([math.lgamma(start + n) for n in distinct])[
            inverse
        ] - math.lgamma(start)

    counts = np.zeros((len(texts), 256), np.int64)
    for ngrams, sizes in _iter_ngram_batches(texts, order=0):
        nonempty = np.flatnonzero(sizes)
        bins = np.repeat(
            256 * np.arange(len(nonempty)), sizes[nonempty]
        ) + ngrams.astype(np.int64)
        counts[nonempty] += np.bincount(bins, minlength=256 * len(nonempty)).reshape(
            -1, 256
        )
    text_idx, symbols = np.nonzero(counts)
    log_numerator = np.bincount(
        text_idx, log_rising_factorial(0.5, counts[text_idx, symbols]), len(texts)
    )
    return (
        log_rising_factorial(256 * 0.5, counts.sum(axis=1)) - log_numerator
    ) / math.log(2)


def train_language_profiles(
    docs: DataFrame, order: int = 4, sample_bytes: int = 8 << 20
) -> LanguageProfiles:
    """Train language profiles on the rows with a non-null ``lang`` and a non-empty ``text``.

    ``sample_bytes`` is split equally across languages, which bounds the model size. Whole distinct
    texts are sampled by hash, so the last one may exceed its language's quota.
    """
    if not 0 <= order < _GRAM_BYTES:
        raise ValueError(f"The order must be from 0 to {_GRAM_BYTES - 1}")

    def count_ngrams(texts: pa.Table) -> pa.Table:
        ngrams = np.concatenate(
            [batch for batch, _ in _iter_ngram_batches(texts["text"], order)]
        )
        distinct, counts = np.unique(ngrams, return_counts=True)
        lang = pa.repeat(texts["lang"][0], len(distinct))
        return pa.table(
            {"lang": lang, "gram": distinct.view(np.int64), "count": counts}
        )

    with temporary_pins():
        sample = _sample_training_texts(docs, sample_bytes).groupBy("lang")
        ngram_counts = sample.applyInArrow(
            count_ngrams, "lang string, gram bigint, count bigint"
        ).toArrow()
    trees = {}
    for lang in sorted(ngram_counts["lang"].unique().to_pylist()):
        lang_counts = ngram_counts.filter(pc.equal(ngram_counts["lang"], lang))
        ngrams = lang_counts["gram"].to_numpy().view(np.uint64)
        trees[lang] = ContextTree(ngrams, lang_counts["count"].to_numpy(), order)
    return LanguageProfiles(trees, order)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, both computed only from the full ``text``.

    The score is the probability of the predicted language relative to the other languages and the
    baseline, so it is low for ambiguous texts and for unknown languages or scripts. Ties go to the
    first language by name. A text that is null or has no letters gets ``und`` and 0, as do all
    texts if there was no training data. All rows are preserved, including duplicates.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return profiles.judge(texts)

    temp_col = unique_column_name(docs, "prediction")
    outputs = {column: F.col(temp_col)[column] for column in ("lang_pred", "score")}
    # Prevent filters on the result from being pushed down, which would score every text twice.
    predict_udf = predict_language.asNondeterministic()
    return (
        docs.withColumn(temp_col, predict_udf("text"))
        .withColumns(outputs)
        .drop(temp_col)
    )


def _sample_training_texts(docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct texts in ascending hash order until each language's byte quota is filled.

    A prefilter keeps about twice the quota, so that no task has to sort an entire language.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & (F.col("text") != "")).select(
        F.col("lang").cast("string"),
        "text",
        F.octet_length("text").alias("size"),
        (F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53).alias("draw"),
    )
    lang_stats = stage(
        labelled.groupBy("lang").agg(
            F.sum("size").alias("total"), F.min("draw").alias("lowest")
        )
    )
    if lang_stats.rows > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    quota = sample_bytes / max(lang_stats.rows, 1)
    prefilter = F.col("draw") <= F.greatest("lowest", 2 * quota / F.col("total"))
    candidates = (
        labelled.join(F.broadcast(lang_stats.frame), "lang")
        .filter(prefilter)
        .distinct()
    )
    running_bytes = F.sum("size").over(
        Window.partitionBy("lang").orderBy("draw", "text")
    )
    sample = candidates.withColumn("before", running_bytes - F.col("size")).filter(
        F.col("before") < quota
    )
    return sample.select("lang", "text")


def _iter_ngram_batches(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of the n-grams ending at each byte, with the n-gram count per text.

    Each text is treated as left-padded with 0xFF, a byte that never occurs in UTF-8.
    """
    data, offsets = from_binary(texts, np.uint8)
    lengths = np.diff(offsets)
    ngram_mask = _low_bytes_mask(order + 1)
    for start in range(0, len(data), _SLAB_BYTES):
        stop = min(start + _SLAB_BYTES, len(data))
        lookback = min(start, _GRAM_BYTES - 1)
        padded = np.pad(data[start - lookback : stop], (_GRAM_BYTES - 1 - lookback, 0))
        ngrams = np.ndarray(stop - start, ">u8", padded, strides=1) & ngram_mask
        for text_pos in range(order):
            positions = offsets[:-1][lengths > text_pos] + text_pos
            batch_positions = positions[(start <= positions) & (positions < stop)]
            ngrams[batch_positions - start] |= ngram_mask ^ _low_bytes_mask(
                text_pos + 1
            )
        yield ngrams, np.diff(offsets.clip(start, stop))


def _low_bytes_mask(count: int) -> np.uint64:
    return np.uint64(256**count - 1)
