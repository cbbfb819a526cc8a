"""Test substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pytest

from tellerline.llm import substring_dedup
from tellerline.llm.substring_dedup import remove_repeated_passages
from tellerline.session import overridden
from tests.comparing import records
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_passed_through,
    documents,
    generate_text,
    split_words,
)


def reference_substring_dedup(docs, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for _, text in docs for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text in docs:
        words = split_words(text)
        starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(removed_indices), tuple(
            w for i, w in enumerate(words) if i not in removed_indices
        )


def assert_cleaned(cleaned_df, docs, window):
    actual = [
        (r["doc_id"], r["n_removed"], tuple(split_words(r["text"])))
        for r in records(cleaned_df)
    ]
    assert Counter(actual) == Counter(reference_substring_dedup(docs, window))


def test_removes_all_occurrences_and_preserves_remaining_whitespace(spark):
    docs = [(1, " keep\ta b\nc  this\n"), (2, "a b c"), (3, "A b c d"), (4, "x x x x")]
    rows = records(remove_repeated_passages(documents(spark, docs), window=3))
    texts = {row["doc_id"]: row["text"] for row in rows}
    assert texts == {1: " keep\tthis\n", 2: "", 3: "A b c d", 4: ""}
    assert [row["removed"] for row in rows if row["doc_id"] == 1] == [
        [{"start": 1, "stop": 4}]
    ]
    assert_passed_through(rows)


@pytest.mark.parametrize("window", [1, 6, 35])
def test_random_and_edge_case_documents_match_reference(spark, window):
    rng = random.Random(window)
    passage = split_words(generate_text(rng, 400))

    def make_text_with_quote():
        start = rng.randrange(360)
        quoted = " ".join(passage[start : start + rng.choice([5, 34, 35, 36, 60])])
        return f"{generate_text(rng, rng.randrange(50))}\n{quoted}\t{generate_text(rng, 9, vocabulary=3)}"

    docs = [(n, make_text_with_quote()) for n in range(120)] + EDGE_CASE_DOCS
    docs += [(200, generate_text(rng, 40_000) + " again" * 500 + " " + docs[0][1])]
    assert_cleaned(
        remove_repeated_passages(documents(spark, docs), window), docs, window
    )


def test_handles_frequent_passage_with_small_buckets_and_batches(spark, cramped):
    rng = random.Random(4)
    passage = generate_text(rng, 45)
    docs = [
        (n, f"{generate_text(rng, n % 40)} {passage} {generate_text(rng, n % 7)}")
        for n in range(200)
    ]
    docs += [(n, passage) for n in range(200, 900)] + [(900, generate_text(rng, 100))]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        cleaned_df = remove_repeated_passages(
            documents(spark, docs), bucket_bytes=2_000
        )
    assert_cleaned(cleaned_df, docs, 35)


def test_hash_collisions_are_resolved_by_comparing_words(monkeypatch):
    monkeypatch.setattr(substring_dedup, "mix", lambda first, second: first * 0)
    words = np.array([1, 2, 3, 1, 2, 4], np.int32)
    is_duplicate = substring_dedup._flag_duplicate_windows(
        words, np.arange(5), window=2
    )
    assert is_duplicate.tolist() == [True, False, False, True, False]


@pytest.mark.parametrize("docs", [[], EDGE_CASE_DOCS[:4]])
def test_handles_input_without_a_full_window(spark, docs):
    assert_cleaned(remove_repeated_passages(documents(spark, docs)), docs, 35)


def test_duplicate_passage_emits_one_span_regardless_of_length(spark, monkeypatch):
    span_counts = []
    original_merge = substring_dedup.merged_spans
    monkeypatch.setattr(
        substring_dedup,
        "merged_spans",
        lambda spans: span_counts.append(spans.count()) or original_merge(spans),
    )
    passage = generate_text(random.Random(5), 600)
    docs = [(n, passage) for n in range(300)]
    assert_cleaned(remove_repeated_passages(documents(spark, docs)), docs, 35)
    # Each task emits every window of its first copy for counting, then one span per additional copy.
    n_tasks, n_windows = 3, 600 - 35 + 1
    assert span_counts == [n_tasks * n_windows + len(docs) - n_tasks]
