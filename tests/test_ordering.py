"""Scans and key assignment must not depend on how hot keys are split into blocks."""

import random

import pytest
from pyspark.sql import functions as F

from tellerline.operators.keys import assign_keys
from tellerline.scale import ordering
from tests.comparing import assert_same_rows, collect_sorted


@pytest.fixture
def events():
    """Return skewed rows: half share one key, a fifth have a null key, and most values are null."""
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None, None, "a", "b", "c"]
    positions = rng.sample(range(-1000, 1000), 600)
    return [
        (rng.choice(keys), n**5, rng.choice([None] * 30 + [-2, 7, 11]))
        for n in positions
    ]


@pytest.mark.parametrize("split", [False, True])
def test_scans_match_brute_force(spark, request, events, split):
    if split:
        request.getfixturevalue("cramped")
    df = spark.createDataFrame(events, "key string, position bigint, value int")
    block_plan = ordering.BlockPlan.plan(df, ["key"], ["position"])
    assert bool(block_plan.cuts) == split
    value_col = "value"
    scanned = block_plan.scan(
        df,
        count=ordering.preceding_count(),
        before=ordering.preceding_sum(value_col),
        peak=ordering.preceding_max(value_col),
        last=ordering.previous_non_null(value_col),
        after=ordering.following_sum(value_col),
        upcoming=ordering.next_non_null(value_col),
    )

    expected = []
    for key, position, value in events:
        group = sorted((p, v) for k, p, v in events if k == key)
        earlier = [v for p, v in group if p < position and v is not None]
        later = [v for p, v in group if p > position and v is not None]
        preceding_aggs = (
            sum(earlier),
            max(earlier, default=None),
            earlier[-1] if earlier else None,
        )
        count = sum(p < position for p, _ in group)
        following_aggs = (sum(later), later[0] if later else None)
        expected.append((key, position, value, count, *preceding_aggs, *following_aggs))
    assert_same_rows(scanned, expected)


@pytest.mark.usefixtures("cramped")
def test_block_sizes_do_not_greatly_exceed_task_row_limit(spark, events):
    df = spark.createDataFrame(events, "key string, position bigint, value int")
    block_plan = ordering.BlockPlan.plan(df, ["key"], ["position"])
    by_block = block_plan.numbered(df).groupBy("key", ordering.BLOCK_COLUMN)
    sizes = [size for (size,) in collect_sorted(by_block.count(), "count")]
    assert max(sizes) <= 80


@pytest.mark.usefixtures("cramped")
def test_keys_are_consecutive_with_skewed_sequence_numbers(spark):
    seqs = [-(2**63), *range(150), *(2**62 + 3**n for n in range(35)), 2**63 - 1]
    df = spark.createDataFrame(
        [(seq, 5) for seq in reversed(seqs)], "seq bigint, id bigint"
    )
    keyed = assign_keys(df.repartition(5), "id", 2**40, where=F.col("seq") % 7 != 0)

    eligible_seqs = [seq for seq in seqs if seq % 7]
    expected_keys = {
        seq: 2**40 + rank for rank, seq in enumerate(eligible_seqs, start=1)
    }
    assert_same_rows(keyed.rows, [(seq, expected_keys.get(seq)) for seq in seqs])
    assert keyed.high_water == 2**40 + len(eligible_seqs)


def test_empty_batch_preserves_high_water_mark(spark):
    keyed = assign_keys(spark.range(0).toDF("seq"), "id", 17)
    assert (keyed.rows.count(), keyed.high_water) == (0, 17)
