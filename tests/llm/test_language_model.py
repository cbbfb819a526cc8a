"""Test the n-gram automaton against a token-by-token evaluation of the smoothing formula."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tellerline.llm import queries
from tellerline.llm.language_model import score_documents
from tests.comparing import records, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    lowered,
    generate_text,
    sample_folder,
    split_words,
)

END = object()


class ReferenceModel:
    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for text in texts:
            for ngram in self.grams(text):
                self.counts.update(ngram[start:] for start in range(len(ngram)))
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.total = sum(unigram_counts)
        self.outcomes = sum(unigram_counts) + len(unigram_counts) + 1

    def grams(self, text):
        tokens = (END, *split_words(lowered(text)), END)
        return [
            tokens[max(stop - self.order, 0) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / self.outcomes
        context_count = self.counts[ngram[:-1]]
        pseudocount = 6 * max(context_count, 1) ** 0.75
        return (self.counts[ngram] + pseudocount * self.chance(ngram[1:])) / (
            context_count + pseudocount
        )

    def scores(self, text):
        ngrams = self.grams(text)
        n_known = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score = sum(math.log10(self.chance(ngram[-1:])) for ngram in ngrams)
        return (
            len(ngrams),
            n_known,
            self.total,
            base_score,
            sum(math.log10(self.chance(g)) for g in ngrams),
        )


@pytest.mark.parametrize(("order", "cohort"), [(1, 3), (2, 8), (3, 10**5), (4, 10**5)])
def test_scores_match_reference_across_blocks(spark, monkeypatch, order, cohort):
    monkeypatch.setattr("tellerline.llm.blocks._ASKERS_PER_TASK", cohort)
    rng = random.Random(3)
    docs = [
        (n, generate_text(rng, rng.randrange(60), vocabulary=9 + n // 9))
        for n in range(300)
    ]
    docs += [*EDGE_CASE_DOCS, (901, generate_text(rng, 30_000, vocabulary=30).upper())]
    model = ReferenceModel(
        [text for doc_id, text in docs if doc_id is None or doc_id % 3], order
    )

    scored_df = score_documents(
        documents(spark, docs), F.col("doc_id") % 3 == 0, order, block_bytes=3_000
    )
    actual = collect_sorted(
        scored_df,
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    expected = [(doc_id, *model.scores(text)) for doc_id, text in docs]
    expected.sort(key=lambda row: (row[0] is not None, row))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for row, expected_row in zip(actual, expected):
        assert row[4:] == pytest.approx(expected_row[4:], rel=1e-10)


def test_probabilities_sum_to_one_for_every_context():
    model = ReferenceModel(["a b a c", "a b b", "", "c"], order=3)
    for context in [
        (),
        (END,),
        ("a",),
        (END, "a"),
        ("a", "b"),
        ("c", "c"),
        ("a", "new"),
    ]:
        probabilities = [
            model.chance((*context, token)) for token in ("a", "b", "c", END, "new")
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_outperforms_unigram_baseline_on_held_out_documents(spark):
    rows = records(queries.language_model_scores(spark, sample_folder()))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 7 == 2) for r in rows
    )
    gains = [row["score"] - row["base_score"] for row in rows if row["held_out"]]
    assert sum(gain > 0 for gain in gains) > 0.8 * len(gains)


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(True), order=2
    )
    assert collect_sorted(scored_df, "n_tokens", "n_known", "score") == [
        (1, 0, 0.0),
        (3, 0, 0.0),
    ]
    assert records(score_documents(documents(spark, []), F.lit(False), order=2)) == []
