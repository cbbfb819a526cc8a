"""Entry point for replaying all request feeds."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline import codes
from tellerline.operators.replay.customers import CustomerReplay
from tellerline.operators.replay.nights import NIGHTLY_RUNS, build_nightly_feed
from tellerline.operators.replay.staff import replay_staff
from tellerline.operators.replay.timeline import ReplayEffects, merge_feeds
from tellerline.scale.joins import union_all
from tellerline.scale.parallel import concurrently
from tellerline.sources.schema import Table
from tellerline.sources.tables import CHANGE_REQUESTS


def replay_all_requests(
    stored_tables: Mapping[Table, DataFrame],
    high_water_marks: Mapping[Table, int],
    feeds: Mapping[Table, DataFrame],
    nightly_run_times: Sequence[datetime] = (),
) -> tuple[ReplayEffects, DataFrame]:
    """Replay all feeds against ``stored_tables``, whose highest keys are ``high_water_marks``.

    Returns the effects and a journal with one row per request: its global position (``turn``),
    its outcome, and any assigned ``new_key``, which later requests may reference. Nightly jobs run
    at each of ``nightly_run_times`` and see only requests with earlier timestamps. No log table is
    read: ``stored_tables`` provides ``ACCOUNTS_IN_USE`` instead of the ledger.
    """
    spark = feeds[CHANGE_REQUESTS].sparkSession
    timeline = merge_feeds(
        {**feeds, NIGHTLY_RUNS: build_nightly_feed(spark, nightly_run_times)}
        if nightly_run_times
        else feeds
    )
    is_nightly_run = F.col("feed") == NIGHTLY_RUNS.name
    schedule = (
        dict(sorted(timeline.filter(is_nightly_run).select("ts", "seq").collect()))
        if nightly_run_times
        else {}
    )
    requests = timeline.filter(~is_nightly_run)
    requests_by_feed = {
        feed: requests.filter(F.col("feed") == feed.name) for feed in feeds
    }
    effects = ReplayEffects()
    concurrently(
        spark,
        [
            lambda: replay_staff(
                stored_tables,
                high_water_marks,
                requests_by_feed[CHANGE_REQUESTS],
                effects,
            ),
            lambda: CustomerReplay(
                stored_tables, high_water_marks, requests_by_feed, schedule
            ).replay(effects),
        ],
    )
    journal = requests.join(union_all(effects.outcomes), "seq", "left").selectExpr(
        "seq AS turn",
        "feed",
        "feed_seq AS seq",
        "coalesce(kind, 'transfer') AS kind",
        f"coalesce(code, {codes.INVALID}) AS code",
        "coalesce(reason, 'unknown kind') AS reason",
        "new_key",
        "from_account_id",
        "ts",
    )
    return effects, journal
