"""Global ordering of requests across feeds, and shared replay utilities."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerline.operators.lifetimes import DELETED_AT
from tellerline.scale.joins import union_all
from tellerline.scale.limits import get_rows_per_task
from tellerline.scale.ordering import BLOCK_COLUMN, BlockPlan, preceding_max
from tellerline.scale.scratch import pin, temporary_pins
from tellerline.sources.schema import Table

_MERGE_ORDER = ("feed_time", "feed", "seq")

# Request rows carry the columns of all feeds, so a task can sort fewer of them than ordinary rows.
_MAX_SEGMENT_ROWS = 100_000


@dataclass
class ReplayEffects:
    """Replay output: updated ``tables``, rows ``appended`` to logs, and key high-water marks.

    ``actions`` holds the nightly job actions, each with an ``event``, a time and a subject.
    """

    tables: dict[Table, DataFrame] = field(default_factory=dict)
    appended: dict[Table, DataFrame] = field(default_factory=dict)
    high_water: dict[Table, int] = field(default_factory=dict)
    outcomes: list[DataFrame] = field(default_factory=list)
    actions: list[DataFrame] = field(default_factory=list)

    def record(self, outcomes: DataFrame, new_key: str = "bigint(NULL)") -> None:
        """Record request outcomes. ``new_key`` is the column holding each generated key."""
        self.outcomes.append(
            outcomes.selectExpr("seq", "code", "reason", f"{new_key} AS new_key")
        )


def merge_feeds(feeds: Mapping[Table, DataFrame]) -> DataFrame:
    """Merge and deduplicate requests, adding ``feed``, ``feed_seq`` and a new global ``seq``.

    Order within a feed is preserved even if its timestamps are out of order. Requests are therefore
    sorted by their feed's running maximum timestamp, with ties broken by feed name.

    Full rows are shuffled only once, into segments of the global order (the ``stretch`` column),
    then deduplicated and ranked within each segment.
    """
    labelled_feeds = (
        df.withColumn("feed", F.lit(feed.name)) for feed, df in feeds.items()
    )
    running_max_ts = F.max("ts").over(
        Window.partitionBy("stretch", "feed").orderBy("seq")
    )
    rank = F.row_number().over(Window.partitionBy("stretch").orderBy(*_MERGE_ORDER))
    with temporary_pins() as retain:
        requests, num_segments = _assign_segments(
            union_all(labelled_feeds, fill_missing=True)
        )
        requests = requests.repartition(num_segments, "stretch").distinct()
        timestamped = requests.withColumn(
            "feed_time", F.greatest("feed_time", running_max_ts)
        )
        ranked = retain(
            pin(timestamped.withColumn("rank", rank).drop("feed_time"))
        ).frame
    segment_sizes = (
        dict(ranked.groupBy("stretch").count().collect()) if num_segments > 1 else {}
    )
    offsets = accumulate(
        (segment_sizes.get(segment, 0) for segment in range(num_segments)), initial=0
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), "stretch"
    )
    sequenced = ranked.withColumnRenamed("seq", "feed_seq").withColumn(
        "seq", offset + F.col("rank")
    )
    return sequenced.drop("stretch", "rank")


def find_first_difference(
    previous_estimate: DataFrame, estimate: DataFrame
) -> int | None:
    """Return the lowest sequence number at which two deletion estimates differ, or ``None``."""
    row_counts = (
        previous_estimate.unionByName(estimate).groupBy(*estimate.columns).count()
    )
    return row_counts.filter("count != 2").agg(F.min(DELETED_AT)).first()[0]


def _assign_segments(requests: DataFrame) -> tuple[DataFrame, int]:
    """Add each request's segment (``stretch``) and its feed's first ``feed_time`` in that segment.

    Also returns the number of segments. Each segment holds one contiguous ``seq`` range per feed,
    so the boundaries are computed from sequence numbers and timestamps alone.
    """
    timestamps = requests.select("feed", "seq", "ts")
    feed_plan = BlockPlan.plan(timestamps, ["feed"], ["seq"])
    if not feed_plan.cuts:
        return (
            requests.selectExpr(
                "*", "0 AS stretch", "CAST(NULL AS timestamp_ntz) AS feed_time"
            ),
            1,
        )
    sort_keys = feed_plan.scan(timestamps, shown=preceding_max("ts"))
    sort_keys = pin(
        sort_keys.selectExpr("feed", "seq", "greatest(shown, ts) AS feed_time")
    )
    segment_size = min(
        get_rows_per_task(requests.sparkSession, sort_keys.rows), _MAX_SEGMENT_ROWS
    )
    segment_plan = BlockPlan.plan(
        sort_keys.frame, [], _MERGE_ORDER, sort_keys.rows, segment_size
    )
    segment_starts = pin(
        segment_plan.numbered(sort_keys.frame)
        .groupBy("feed", F.col(BLOCK_COLUMN).alias("stretch"))
        .agg(F.min(F.struct("seq", "feed_time")).alias("first"))
        .select("feed", "stretch", "first.*")
        .dropDuplicates(["feed", "seq"])
    ).frame
    range_plan = BlockPlan.starting_at(segment_starts, ["feed", "seq"])
    segment_lookup = F.broadcast(
        range_plan.numbered(segment_starts).drop("feed", "seq")
    )
    return range_plan.numbered(requests).join(
        segment_lookup, BLOCK_COLUMN, "left"
    ).drop(BLOCK_COLUMN), len(segment_plan)
