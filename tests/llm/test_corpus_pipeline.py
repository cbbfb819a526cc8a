"""Test the chained pipeline stages on synthetic and edge-case documents."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from tellerline.llm import recipe
from tests.comparing import records
from tests.llm.corpus import EDGE_CASE_DOCS, sample_rows, table, split_words

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"

CLEAN, GERMAN, FOREIGN, COPY, QUOTING, NEAR_COPY, REPEATED, VERY_LONG = range(
    5_000, 5_008
)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the pipeline on the sample plus synthetic documents and return the rows by stage."""
    rng = random.Random(11)
    sample = sample_rows()[:400]

    def generate_lines(count, lang="en"):
        words = [
            word
            for row in sample
            if row["lang"] == lang
            for word in split_words(row["text"])
        ]
        return "\n".join(" ".join(rng.choices(words, k=20)) for _ in range(count))

    clean = generate_lines(8)
    repeated = generate_lines(4)
    synthetic_docs = {
        CLEAN: clean,
        GERMAN: generate_lines(5, "de"),
        FOREIGN: "това не е нито един от езиците " * 9,
        COPY: clean,
        QUOTING: "\n".join([generate_lines(2), *clean.split("\n")[2:6]]),
        NEAR_COPY: clean.replace("\n", " ") + " and more",
        REPEATED: repeated,
        VERY_LONG: generate_lines(2_000),
    }
    docs = [
        *synthetic_docs.items(),
        (REPEATED, repeated),
        (None, generate_lines(3)),
        *EDGE_CASE_DOCS,
    ]
    rows = [
        (*(row[name] for name in corpus_pipeline.COLUMNS), "extra") for row in sample
    ]
    rows += [(doc_id, text, None, None, None, None) for doc_id, text in docs]
    input_dir = tmp_path_factory.mktemp("corpus")
    table(spark, SCHEMA, rows).write.parquet(f"{input_dir}/documents.parquet")

    stage_inputs = []

    def capture_input(stage_fn):
        return lambda spark, docs, path: stage_inputs.append(records(docs)) or stage_fn(
            spark, docs, path
        )

    names, stages = zip(*corpus_pipeline.STAGES)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline, "STAGES", list(zip(names, map(capture_input, stages)))
        )
        final_output = records(corpus_pipeline.run(spark, str(input_dir)))
    return dict(zip(("input", *names), [*stage_inputs, final_output]))


def index_by_id(rows):
    return {row["doc_id"]: row for row in rows}


def test_intermediate_stages_return_document_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert tuple(outputs[name][0]) == corpus_pipeline.COLUMNS


def test_language_id_labels_and_filters_documents(outputs):
    docs_by_id = index_by_id(outputs["language_id"])
    assert (docs_by_id[CLEAN]["lang"], docs_by_id[GERMAN]["lang"]) == ("en", "de")
    assert not {FOREIGN, -5, -4, -3} & set(docs_by_id)
    assert len(outputs["language_id"]) > 0.93 * len(outputs["input"])


def test_line_dedup_removes_quoted_lines_and_drops_emptied_documents(outputs):
    docs_by_id = index_by_id(outputs["line_dedup"])
    assert (
        COPY not in docs_by_id
        and docs_by_id[CLEAN] == index_by_id(outputs["language_id"])[CLEAN]
    )
    assert docs_by_id[QUOTING]["text"].count("\n") == 1
    assert docs_by_id[QUOTING]["n_chars"] == len(docs_by_id[QUOTING]["text"])


def test_near_dedup_keeps_one_document_per_group(outputs):
    id_counts = Counter(row["doc_id"] for row in outputs["near_duplicates"])
    assert NEAR_COPY in index_by_id(outputs["line_dedup"])
    assert [
        id_counts[doc_id] for doc_id in (CLEAN, NEAR_COPY, QUOTING, REPEATED, VERY_LONG)
    ] == [1, 0, 1, 1, 1]


def test_mixing_samples_whole_documents_and_all_are_encoded(outputs):
    candidates = outputs["near_duplicates"]
    mixed = outputs["source_mixing"]
    id_counts = Counter(row["doc_id"] for row in mixed)
    assert all(row in candidates for row in mixed)
    assert len(id_counts) < len(candidates) and recipe.MAX_EPOCHS in id_counts.values()
    assert Counter(row["doc_id"] for row in outputs["bpe_encoding"]) == id_counts
    assert all(
        row["n_tokens"] == len(row["ids"]) > 0 for row in outputs["bpe_encoding"]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []
