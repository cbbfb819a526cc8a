"""Test quotient filters against a Counter and exact deduplication against a dict-based reference."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tellerline.llm.quotient_filter import QuotientFilter
from tests.comparing import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_passed_through,
    documents,
    id_order,
    split_words,
)


def corpus():
    rng = random.Random(8)
    texts = ["".join(rng.choices("aAé\U0001f600\xa0 \n\x0b", k=5)) for _ in range(900)]
    long_text = "long " * 200_000
    texts += ["hot text"] * 500 + [long_text, f"{long_text}\t", f"{long_text}."]
    return [*enumerate(texts), *EDGE_CASE_DOCS, (None, "hot text")]


def reference_groups(docs):
    groups = defaultdict(list)
    for doc in sorted(docs, key=lambda doc: (-len(doc[1] or ""), id_order(doc[0]))):
        groups["".join(split_words(doc[1]))].append(doc)
    return groups


def reference_decisions(docs):
    for content, group in reference_groups(docs).items():
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(group):
            yield doc_id, group[0][0], len(group), rank == 0, digest


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([0, 1, 5, 20, 63, 64]))
def test_quotient_filter_merge_is_lossless(data, bits):
    counts_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1), st.sampled_from([1, 1, 2, 10**12])
    )
    partitions = data.draw(st.lists(counts_strategy, min_size=1, max_size=4))

    def round_trip_filter(partition):
        keys = sorted(partition)
        counts = np.array([partition[key] for key in keys], np.int64)
        quotient_filter = QuotientFilter.of(np.array(keys, np.uint64), counts, bits)
        return QuotientFilter.from_bytes(quotient_filter.to_bytes())

    fingerprints, counts = QuotientFilter.merged(
        map(round_trip_filter, partitions), bits
    ).items()
    expected = sum(map(Counter, partitions), Counter())
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(expected.items())


def test_keeps_longest_duplicate_and_breaks_ties_by_id(spark):
    assert_same_rows(
        find_exact_duplicates(documents(spark, corpus())), reference_decisions(corpus())
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark, cramped):
    result_df = find_exact_duplicates(documents(spark, corpus()), fingerprint_bits=9)
    assert_same_rows(result_df, reference_decisions(corpus()))


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    rows = records(drop_exact_duplicates(documents(spark, corpus())))
    expected = Counter(group[0] for group in reference_groups(corpus()).values())
    assert Counter((row["doc_id"], row["text"]) for row in rows) == expected
    assert_passed_through(rows)


def test_handles_empty_input(spark):
    assert records(find_exact_duplicates(documents(spark, []))) == []
