"""Helpers for skew-tolerant joins and size-limited broadcasts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.scale.limits import get_broadcast_row_limit


def lookup(
    fact_df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with one row per join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A lookup table just grouped
    by the join key needs no shuffle, which would leave the hot key in a single task. Rewriting the
    key as ``greatest(key, key)`` hides the partitioning from the planner before and after the join.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_exprs = {key: F.expr(f"greatest({key}, {key})") for key in join_keys}
    return fact_df.join(lookup_df.withColumns(key_exprs), join_keys, how).withColumns(
        key_exprs
    )


def with_presence(
    df: DataFrame, key_col: str, values_df: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose ``key_col`` is in ``values_df``, which must be one deduplicated column."""
    lookup_df = values_df.toDF(key_col).withColumn(flag_col, F.lit(True))
    return lookup(df, lookup_df, key_col).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if the row count upper bound ``max_rows`` is within the limit."""
    return (
        F.broadcast(df) if max_rows <= get_broadcast_row_limit(df.sparkSession) else df
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)
