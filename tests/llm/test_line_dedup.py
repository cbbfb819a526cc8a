"""Test line deduplication against a sequential, single-pass reference implementation."""

import random

from tellerline.llm.line_dedup import remove_repeated_lines
from tests.comparing import assert_same_rows, records
from tests.llm.corpus import EDGE_CASE_DOCS, assert_passed_through, documents, id_order


def reference_line_dedup(docs, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: id_order(doc[0])):
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - window + 1):
            content = tuple(lines[start : start + window])
            if content in seen and "".join(content).encode().strip():
                removed_indices.update(range(start, start + window))
            seen.add(content)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            cleaned_text if removed_indices else text,
            len(removed_indices),
        )
    return [results[doc] for doc in docs]


def test_removes_later_duplicate_windows_and_merges_spans(spark):
    docs = [
        (2, "x\na\nb\nc\nd\ny\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nc"),
        (4, "a\nb\nz"),
    ]
    rows = records(remove_repeated_lines(documents(spark, docs)))
    spans = {r["doc_id"]: [(s["start"], s["stop"]) for s in r["removed"]] for r in rows}
    assert spans == {1: [], 2: [(1, 5), (6, 9)], 3: [(0, 3)], 4: []}
    assert {r["doc_id"]: r["text"] for r in rows} == {**dict(docs), 2: "x\ny", 3: ""}
    assert_passed_through(rows)


def test_random_and_edge_case_documents_match_reference_without_broadcast(
    spark, cramped
):
    rng = random.Random(2)
    lines = ["", " ", "a", "a ", "A", "ab", "b", "c\r", "d", "é", "f", "g"]
    docs = [(n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(400)]
    long_text = "\n".join(f"line {rng.randrange(40)}" for _ in range(60_000))
    docs += [*EDGE_CASE_DOCS, (500, long_text), (None, docs[7][1])]
    for window in (1, 3):
        cleaned_df = remove_repeated_lines(documents(spark, docs), window)
        result_df = cleaned_df.select("doc_id", "text", "n_removed")
        assert_same_rows(result_df, reference_line_dedup(docs, window))


def test_handles_empty_input(spark):
    assert records(remove_repeated_lines(documents(spark, []))) == []
