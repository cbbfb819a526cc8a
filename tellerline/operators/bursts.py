"""Sessionization of failed logins into bursts per username."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerline.functions.dates import epoch_seconds
from tellerline.functions.outcomes import accepted


def failure_spans(logins: DataFrame) -> DataFrame:
    """Convert each failed login with a username, known or unknown, to a single-attempt burst."""
    return logins.filter(~accepted() & F.isnotnull("username")).selectExpr(
        "username",
        "ts AS first_ts",
        "ts AS last_ts",
        "1L AS failures",
        "user_id IS NOT NULL AS known_user",
    )


def merge_bursts(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge bursts for the same username that are at most ``gap`` apart.

    Bursts that start in the same time bucket (half the gap wide) always merge, so they are
    pre-aggregated before the shuffle. The window then processes one row per bucket, which limits
    skew from heavily attacked usernames.
    """
    if gap < timedelta(seconds=4):
        raise ValueError("gap must be at least four seconds")
    time_bucket = F.floor(epoch_seconds("first_ts") / (gap.total_seconds() // 2))
    username_window = Window.partitionBy("username").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        username_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_interval = F.make_dt_interval(secs=F.lit(gap.total_seconds()))
    return (
        spans.groupBy("username", time_bucket)
        .agg(*_burst_aggregates())
        .withColumn("opens", F.col("first_ts") - previous_end > gap_interval)
        .withColumn("burst", F.count_if("opens").over(username_window))
        .groupBy("username", "burst")
        .agg(*_burst_aggregates())
        .drop("burst")
    )


def _burst_aggregates() -> list[Column]:
    return [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("failures").alias("failures"),
        F.max("known_user").alias("known_user"),
    ]
