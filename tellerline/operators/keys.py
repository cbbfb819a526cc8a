"""Sequential surrogate key assignment for a batch of new rows."""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerline.scale.ordering import BLOCK_COLUMN, BlockPlan
from tellerline.scale.scratch import pin


class KeyAssignment(NamedTuple):
    """Rows with their assigned keys, and the high-water mark for the next batch."""

    rows: DataFrame
    high_water: int


def assign_keys(
    df: DataFrame,
    key_column: str,
    high_water: int,
    order_by: Sequence[str] = ("seq",),
    where: Column | None = None,
) -> KeyAssignment:
    """Overwrite ``key_column`` with gapless keys from ``high_water + 1``, in ``order_by`` order.

    Rows that do not match ``where`` are kept with a null key. Rows are split into similarly sized
    blocks regardless of skew in ``order_by``, and each block is numbered from its offset in a
    separate task. Only the block sizes are collected to the driver.
    """
    needs_key = F.col("_wanted")
    df = df.withColumn("_wanted", F.lit(True) if where is None else where)
    materialized = pin(df, wanted=F.count_if(needs_key))
    block_plan = BlockPlan.plan(materialized.frame, [], order_by, materialized.rows)
    bucketed_df = block_plan.numbered(materialized.frame)
    block_sizes = (
        dict(bucketed_df.filter(needs_key).groupBy(BLOCK_COLUMN).count().collect())
        if block_plan.cuts
        else {}
    )
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(len(block_plan))),
        initial=high_water,
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), BLOCK_COLUMN
    )
    row_number = F.row_number().over(
        Window.partitionBy(BLOCK_COLUMN, needs_key).orderBy(*order_by)
    )
    keyed_df = bucketed_df.withColumn(
        key_column, F.when(needs_key, offset + row_number)
    ).drop(BLOCK_COLUMN, "_wanted")
    return KeyAssignment(keyed_df, high_water + materialized["wanted"])
