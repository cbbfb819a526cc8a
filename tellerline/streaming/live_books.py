"""Maintain the bank's tables from the three request feeds in a single stream."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.dates import timestamp_literal
from tellerline.operators.differences import changed_rows, build_patch
from tellerline.operators.replay.footprint import LOOKUP_COLUMNS, select_referenced_rows
from tellerline.plans.cycles.replay import OUTPUT_TABLES, replay_and_log_requests
from tellerline.scale.joins import union_all
from tellerline.scale.scratch import pin
from tellerline.sources.books import Books, Step, read_tables
from tellerline.sources.schema import Table
from tellerline.sources.tables import (
    ACCOUNTS,
    EMPLOYEES,
    FEEDS,
    LEDGER,
    MOVEMENTS,
    RATES,
    USERS,
)
from tellerline.streaming.accounts import extend_accounts_in_use, update_accounts_in_use
from tellerline.streaming.runner import run_stream

# Requests that are buffered because a lagging feed may still deliver an earlier one.
_PENDING_REQUESTS = "waiting_calls"

_LOG_TABLES = (LEDGER, MOVEMENTS)

# The value shown in the change summary for each table's rows.
_SUMMARY_EXPRS_BY_TABLE = {
    ACCOUNTS: ["balance"],
    RATES: ["rate"],
    LEDGER: ["exchange_rate AS rate"],
    EMPLOYEES: ["department_id"],
    MOVEMENTS: ["new_department_id AS department_id"],
    USERS: ["last_login"],
}
_SUMMARY_COLUMNS = (
    "table_name",
    "row_key",
    "change",
    "balance",
    "rate",
    "department_id",
    "last_login",
)


def stream_live_books(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feeds_end: bool = True,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Apply all three feeds as they arrive, and return the rows that differ from the source.

    Each feed must arrive in increasing ranges of ``seq``, but any feed may lag. A request is
    buffered until every feed has passed its effective time, so the tables match the output of
    ``replay_all_requests``. With ``feeds_end``, pending requests are flushed once all files are
    read, unless the stream was polling. A batch writes only changed rows and does not read the
    ledger.
    """
    store = Books(spark, source, target)
    name = "stream_live_books"
    mutable_tables = [table for table in OUTPUT_TABLES if table not in _LOG_TABLES]
    source_dfs = read_tables(spark, source, *mutable_tables)
    streams = {feed: store.stream(feed, files_per_batch) for feed in FEEDS}

    def get_unprocessed_requests(*dfs: DataFrame) -> DataFrame:
        requests_df = union_all(
            [*dfs, store.output(_PENDING_REQUESTS)]
            if store.has(_PENDING_REQUESTS)
            else dfs
        )
        return pin(
            union_all(
                store.unanswered(f, requests_df.filter(_is_from_feed(f))) for f in FEEDS
            )
        ).frame

    def apply_ready_requests(
        step: Step, requests_df: DataFrame, is_ready: Column
    ) -> None:
        if not (ready_df := requests_df.filter(is_ready)).isEmpty():
            requests_by_feed = {
                f: ready_df.filter(_is_from_feed(f)).select(*streams[f].columns)
                for f in FEEDS
            }
            _patch_tables(step, ready_df, requests_by_feed)
        step.publish(_PENDING_REQUESTS, requests_df.filter(~is_ready))

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        requests_df = get_unprocessed_requests(batch_df)
        apply_ready_requests(step, requests_df, _is_before_watermark(requests_df))

    update_accounts_in_use(store)
    tagged_streams = (
        df.withColumn("feed", F.lit(feed.name)) for feed, df in streams.items()
    )
    run_stream(
        store,
        name,
        union_all(tagged_streams, fill_missing=True),
        process_batch,
        poll_seconds,
    )
    if feeds_end and poll_seconds is None and store.has(_PENDING_REQUESTS):
        store.run(
            name,
            lambda step: apply_ready_requests(
                step, get_unprocessed_requests(), F.lit(True)
            ),
        )

    versions = dict(
        zip(mutable_tables, zip(source_dfs, store.read_all(*mutable_tables)))
    )
    versions.update(
        {log_table: store.log_versions(log_table) for log_table in _LOG_TABLES}
    )
    change_dfs = (
        changed_rows(*versions[table], table).selectExpr(
            f"'{table.name}' AS table_name",
            "row_key",
            "change",
            *_SUMMARY_EXPRS_BY_TABLE.get(table, []),
        )
        for table in OUTPUT_TABLES
    )
    return union_all(change_dfs, fill_missing=True).select(*_SUMMARY_COLUMNS)


def _patch_tables(
    step: Step, requests_df: DataFrame, requests_by_feed: Mapping[Table, DataFrame]
) -> None:
    """Replay requests against the rates and the rows they reference, and stage the changes."""
    full_tables = dict(zip(LOOKUP_COLUMNS, step.books.read_all(*LOOKUP_COLUMNS)))
    input_tables = {
        **select_referenced_rows(full_tables, requests_df),
        RATES: step.books.read(RATES),
    }
    result, _ = replay_and_log_requests(step, input_tables, requests_by_feed)
    for table, df in result.tables.items():
        step.patch(table, build_patch(input_tables[table], df, table))
    extend_accounts_in_use(step, result.appended[LEDGER], result.high_water[LEDGER])


def _is_from_feed(feed: Table) -> Column:
    return F.col("feed") == feed.name


def _is_before_watermark(requests_df: DataFrame) -> Column:
    """Return a predicate for requests whose effective time is before the watermark.

    The watermark is the minimum of the feeds' latest timestamps. The request with a feed's latest
    timestamp never matches, so the pending requests carry that timestamp into the next batch.
    """
    max_timestamps = [
        ts for _, ts in requests_df.groupBy("feed").agg(F.max("ts")).collect()
    ]
    if len(max_timestamps) < len(FEEDS):
        return F.lit(False)
    at_or_after_watermark_df = requests_df.filter(
        F.col("ts") >= timestamp_literal(min(max_timestamps))
    )
    cutoff_seqs = dict(
        at_or_after_watermark_df.groupBy("feed").agg(F.min("seq")).collect()
    )
    return reduce(
        or_,
        (
            _is_from_feed(feed) & (F.col("seq") < cutoff_seqs[feed.name])
            for feed in FEEDS
        ),
    )
