"""Test Hamming nearest-neighbor search against a brute-force scan."""

import random

import numpy as np
import pytest

from tellerline.llm import hamming_search, queries
from tellerline.llm.hamming_search import find_nearest_codes, binary_quantize
from tests.comparing import assert_same_rows, records, collect_sorted
from tests.llm.corpus import sample_folder, sample_rows, table, with_clashing_columns


def make_codes_df(spark, rows):
    return with_clashing_columns(table(spark, "id bigint, code binary", rows))


def reference_nearest_neighbors(corpus, query_rows, k):
    def to_int_codes(rows):
        valid_rows = {row for row in rows if None not in row}
        return [
            (row_id, int.from_bytes(code.ljust(32, b"\0")))
            for row_id, code in valid_rows
        ]

    for query_id, query in to_int_codes(query_rows):
        ranked = sorted(
            ((query ^ code).bit_count(), row_id)
            for row_id, code in to_int_codes(corpus)
        )
        for rank, (distance, row_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, row_id, distance


def test_sample_neighbors_match_reference(spark):
    rows = sample_rows("embeddings")
    corpus = [
        (r["vec_id"], np.packbits(np.array(r["embedding"]) > 0).tobytes()) for r in rows
    ]
    expected = reference_nearest_neighbors(
        corpus, [row for row in corpus if row[0] % 100 == 0], k=10
    )
    assert_same_rows(queries.nearest_embeddings(spark, sample_folder()), expected)


@pytest.mark.parametrize("size, segments", [(3, None), (5, 6)])
def test_handles_ties_skew_and_edge_cases_without_broadcast(
    spark, cramped, size, segments
):
    rng = random.Random(size)
    hot_code = rng.randbytes(size)
    corpus = [
        (n, hot_code if n % 3 == 0 else rng.randbytes(size)) for n in range(3_000)
    ]
    corpus += [(None, hot_code), (-1, None), (-2, hot_code[:1]), corpus[1], corpus[1]]
    query_rows = [*corpus[:40], *corpus[-5:], (9_999, rng.randbytes(size))]
    result_df = find_nearest_codes(
        make_codes_df(spark, corpus), make_codes_df(spark, query_rows), 5, segments
    )
    assert_same_rows(result_df, reference_nearest_neighbors(corpus, query_rows, 5))


def test_handles_fewer_than_k_rows_and_empty_inputs(spark):
    corpus_df = make_codes_df(spark, [(1, b"\xff"), (2, b"\x01")])
    query_df = make_codes_df(spark, [(7, b"\x00")])
    assert collect_sorted(find_nearest_codes(corpus_df, query_df, segments=4)) == [
        (7, 1, 2, 1),
        (7, 2, 1, 8),
    ]
    assert records(find_nearest_codes(corpus_df.limit(0), query_df)) == []
    assert records(find_nearest_codes(corpus_df, query_df.limit(0))) == []


def test_binary_quantize_sets_bits_for_positive_values(spark):
    vectors = [[1.0, -1.0, 0.0, float("nan"), None, 2.0, 3.0, -0.5, 0.1], [], None]
    df = table(spark, "n int, vector array<double>", enumerate(vectors))
    assert collect_sorted(df.select("n", binary_quantize("vector"))) == [
        (0, b"\x86\x80"),
        (1, None),
        (2, None),
    ]


def test_probes_are_neither_broadcast_nor_shuffled(spark, cramped, monkeypatch, capsys):
    rng = random.Random(1)
    original_stage = hamming_search.stage

    def explain_and_stage(df, **metrics):
        if "done" in df.columns:
            df.explain()
        return original_stage(df, **metrics)

    monkeypatch.setattr(hamming_search, "stage", explain_and_stage)
    # A shared first byte puts all rows in one bucket, which is too large for a single task.
    corpus = [(n, b"\x07" + rng.randbytes(3)) for n in range(200)]
    result_df = find_nearest_codes(
        make_codes_df(spark, corpus), make_codes_df(spark, corpus[:5]), 3
    )
    assert_same_rows(result_df, reference_nearest_neighbors(corpus, corpus[:5], 3))
    exchanges = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert exchanges and not [
        line for line in exchanges if "Broadcast" in line or "key#" in line
    ]
