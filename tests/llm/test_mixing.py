"""Test token budgets against hand-computed values and sampling against fully expanded epochs."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tellerline.llm import mixing, queries, recipe
from tellerline.llm.mixing import Level, allocate_leaf_budgets, mix_sources
from tests.comparing import assert_same_rows, records, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_passed_through,
    documents,
    sample_folder,
    sample_rows,
    table,
    split_words,
)


def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark):
    available_tokens = {
        "ax": 10,
        "ay": 60,
        "bx": 1_000,
        "by": 1_000,
        "bz": 1_000,
        "cx": 500,
    }
    rows = [(list(path), tokens) for path, tokens in available_tokens.items()]
    leaves_df = table(spark, "path array<string>, supply bigint", rows)
    levels = [Level("domain", {"c": 0}), Level("source", {"x": 3, "z": 0})]

    def get_budgets(budget, max_epochs):
        allocations = collect_sorted(
            allocate_leaf_budgets(leaves_df, levels, budget, max_epochs),
            "path",
            "budget",
        )
        return {"".join(path): tokens for path, tokens in allocations}

    assert get_budgets(120, 1) == {"ax": 10, "ay": 50, "bx": 45, "by": 15}
    assert get_budgets(470, 1) == {"ax": 10, "ay": 60, "bx": 300, "by": 100}
    assert get_budgets(10**15, 2.5) == {"ax": 25, "ay": 150, "bx": 2_500, "by": 2_500}


def test_each_leaf_fills_its_budget_in_epoch_and_sample_key_order(spark, cramped):
    rng = random.Random(6)
    sources = rng.choices(["hot", "rare", None], [30, 1, 6], k=900)
    rows = [
        (doc_id, source, rng.randrange(40)) for doc_id, source in enumerate(sources)
    ]
    docs_df = table(spark, "doc_id bigint, source string, n bigint", rows)
    levels = [Level("source", {"hot": 2})]
    mixed_df = mix_sources(
        docs_df, levels, budget=6_000, max_epochs=9, tokens=F.col("n"), seed=5
    )

    epochs_df = docs_df.filter("n > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(8)))
    )
    keyed_df = epochs_df.withColumn(
        "draw", mixing._sample_key(5, F.col("epoch"), F.col("n"))
    )
    remaining_budget = {"hot": 3_000, "rare": 1_500, None: 1_500}
    expected = []
    for epoch, _, doc_id, source, tokens in collect_sorted(
        keyed_df, "epoch", "draw", "doc_id", "source", "n"
    ):
        if sampled_tokens := min(tokens, remaining_budget[source]):
            remaining_budget[source] -= sampled_tokens
            expected.append((doc_id, epoch, sampled_tokens))
    assert max(epoch for _, epoch, _ in expected) >= 2
    assert_same_rows(mixed_df.select("doc_id", "epoch", "n_tokens"), expected)


def test_source_mix_matches_recipe_budget_and_weights(spark):
    tokens_by_doc = {
        row["doc_id"]: len(split_words(row["text"])) for row in sample_rows()
    }
    rows = records(queries.source_mix(spark, sample_folder()))
    tokens_by_domain = defaultdict(int)
    for row in rows:
        tokens_by_domain[row["domain"]] += row["n_tokens"]
    assert sum(tokens_by_domain.values()) == round(
        recipe.MIX_SHARE * sum(tokens_by_doc.values())
    )
    assert abs(tokens_by_domain["web"] / tokens_by_domain["news"] - 50 / 15) < 0.001
    assert max(Counter(row["doc_id"] for row in rows).values()) == recipe.MAX_EPOCHS


def test_handles_edge_cases_and_empty_input(spark):
    docs = [*EDGE_CASE_DOCS, (7, "word " * 100_000)]
    rows = records(
        mix_sources(documents(spark, docs), [Level("path")], share=2, max_epochs=2)
    )
    expected = [
        (doc_id, len(split_words(text)), epoch)
        for doc_id, text in docs
        for epoch in (0, 1)
    ]
    actual = Counter((row["doc_id"], row["n_tokens"], row["epoch"]) for row in rows)
    assert actual == Counter(row for row in expected if row[1])
    assert_passed_through(rows)
    assert records(mix_sources(documents(spark, []), [Level("path")], budget=10)) == []


def test_duplicate_rows_split_remaining_budget_evenly(spark):
    mixed_df = mix_sources(
        documents(spark, [(1, "a b c d")] * 3), [Level("path")], budget=6
    )
    assert collect_sorted(mixed_df, "n_tokens") == [(2,)] * 3
