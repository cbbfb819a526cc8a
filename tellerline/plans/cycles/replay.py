"""Jobs that rebuild the bank's state from an export by replaying all subsequent requests."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.dates import daily_timestamps
from tellerline.operators.maintenance import accounts_in_use
from tellerline.operators.replay import bank
from tellerline.operators.replay.timeline import ReplayEffects
from tellerline.policy import DEFAULT_RUN_TIME
from tellerline.scale.joins import union_all
from tellerline.scale.parallel import concurrently
from tellerline.sources.books import Books, Step
from tellerline.sources.schema import Table
from tellerline.sources.tables import (
    ACCOUNTS,
    ACCOUNTS_IN_USE,
    CLIENTS,
    DEPARTMENTS,
    EMPLOYEES,
    FEEDS,
    LEDGER,
    MOVEMENTS,
    PASSWORD_NOTICES,
    RATES,
    USERS,
)

_SEQUENCE_KEYED_TABLES = (
    DEPARTMENTS,
    EMPLOYEES,
    MOVEMENTS,
    CLIENTS,
    ACCOUNTS,
    LEDGER,
    USERS,
)
OUTPUT_TABLES = (*_SEQUENCE_KEYED_TABLES, RATES)

_NIGHTLY_JOBS = (
    "archive_inactive_users",
    "flag_password_expiry",
    "promote_vip_clients",
)


def replay_all_requests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply all three feeds in global order and write every table. Returns the request outcomes."""
    store = Books(spark, source, target)

    def stage_writes(step: Step) -> None:
        _rewrite_tables(step, {feed: store.unanswered(feed) for feed in FEEDS})

    report = store.run_once("replay_all_requests", store.delivery(*FEEDS), stage_writes)
    return report.drop("from_account_id", "ts")


def run_business_days(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_night: date = DEFAULT_RUN_TIME.date() - timedelta(days=14),
    last_night: date = DEFAULT_RUN_TIME.date(),
) -> DataFrame:
    """Replay all feeds with the nightly jobs at each midnight. Returns every request and action.

    Requests and nightly jobs see each other's changes: a login prevents the user from being
    archived, and archiving a user frees their username and client. Everything is committed
    atomically. Completed nightly runs and already processed requests are skipped.
    """
    store = Books(spark, source, target)

    def stage_writes(step: Step) -> None:
        nightly_runs = daily_timestamps(first_night, last_night)
        pending_runs = [
            ts for ts in nightly_runs if not store.finished("flag_password_expiry", ts)
        ]
        feeds = {feed: store.unanswered(feed) for feed in FEEDS}
        outcomes, actions = _rewrite_tables(step, feeds, pending_runs)
        for run_time in pending_runs:
            for job in _NIGHTLY_JOBS:
                step.finish(job, run_time)
        request_events = outcomes.selectExpr(
            "feed AS event", "ts AS event_time", "seq AS subject_id", "code"
        )
        step.report(union_all([request_events, *actions], fill_missing=True))

    idempotency_key = f"{first_night} to {last_night} {store.delivery(*FEEDS)}"
    return store.run_once("run_business_days", idempotency_key, stage_writes)


def replay_and_log_requests(
    step: Step,
    snapshot: Mapping[Table, DataFrame],
    feeds: Mapping[Table, DataFrame],
    nightly_runs: Sequence[datetime] = (),
) -> tuple[ReplayEffects, DataFrame]:
    """Replay requests against ``snapshot`` and stage their outcomes, log rows and high-water marks.

    Returns the effects and the request outcomes. The caller must write ``effects.tables`` in the
    same step.
    """
    store = step.books
    keyed_tables = (*_SEQUENCE_KEYED_TABLES, PASSWORD_NOTICES)
    high_water_marks = concurrently(
        store.spark, [partial(store.high_water, table) for table in keyed_tables]
    )
    effects, outcomes = bank.replay_all_requests(
        snapshot, dict(zip(keyed_tables, high_water_marks)), feeds, nightly_runs
    )
    for table, df in effects.appended.items():
        step.append(table, df)
    for table, high_water in effects.high_water.items():
        step.mark(table.name, high_water)
    outcomes = step.report_now(outcomes)
    for feed in FEEDS:
        step.append(feed.outcomes, outcomes.filter(F.col("feed") == feed.name))
    return effects, outcomes


def _rewrite_tables(
    step: Step, feeds: Mapping[Table, DataFrame], nightly_runs: Sequence[datetime] = ()
) -> tuple[DataFrame, list[DataFrame]]:
    """Stage all replay effects and outcomes. Returns the request outcomes and nightly actions."""
    snapshot = dict(zip(OUTPUT_TABLES, step.books.read_all(*OUTPUT_TABLES)))
    snapshot[ACCOUNTS_IN_USE] = accounts_in_use(snapshot[LEDGER]).distinct()
    effects, outcomes = replay_and_log_requests(step, snapshot, feeds, nightly_runs)
    for table, df in effects.tables.items():
        step.replace(table, df)
    return outcomes, effects.actions
