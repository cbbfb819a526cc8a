"""Streaming updates to the exchange rate table and the snapshot of currently effective rates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellerline.operators import rates
from tellerline.operators.edits import Applied
from tellerline.operators.precedence import column_version_table
from tellerline.plans.steps import apply_last_write_wins
from tellerline.policy import DEFAULT_RUN_TIME
from tellerline.sources.books import Books, Step
from tellerline.sources.schema import Field, Table
from tellerline.sources.tables import CHANGE_OUTCOMES, CHANGE_REQUESTS, RATES
from tellerline.streaming.clock import make_clock, make_quote_refresh_check
from tellerline.streaming.runner import run_stream

LIVE_RATES = Table(
    "rate_board",
    (*RATES.fields, Field("seq", "bigint")),
    key_length=2,
    starts_empty=True,
)


def stream_current_rates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert quotes into the rate table in any arrival order, and return the current rates.

    A quote dated after the run time enters the snapshot once it becomes effective: in a later run,
    or as the run time advances while the stream polls.
    """
    store = Books(spark, source, target)
    clock = make_clock(run_time, poll_seconds)

    def rebuild_snapshot() -> None:
        versions = store.read(column_version_table(RATES)).withColumnRenamed(
            "rate", "seq"
        )
        snapshot = rates.rate_board(
            store.read(RATES).join(versions, RATES.key_columns, "left"), clock()
        )
        store.run(LIVE_RATES.name, lambda step: step.replace(LIVE_RATES, snapshot))

    def process_batch(step: Step, batch: DataFrame) -> None:
        merged = merge_quotes(step, store.unanswered(CHANGE_REQUESTS, batch))
        candidates = store.read(LIVE_RATES).unionByName(merged.changes)
        step.replace(LIVE_RATES, rates.rate_board(candidates, clock()))
        step.append(CHANGE_OUTCOMES, merged.outcomes)

    rebuild_snapshot()
    changes = store.stream(CHANGE_REQUESTS, files_per_batch)
    quotes = changes.filter("kind = 'set_rate'").select("seq", "kind", *RATES.columns)
    refresh = make_quote_refresh_check(store, clock, run_time, rebuild_snapshot)
    run_stream(
        store,
        "stream_current_rates",
        quotes,
        process_batch,
        poll_seconds,
        on_poll=refresh,
    )
    return store.read(LIVE_RATES).select(
        *rates.CURRENCY_PAIR_COLUMNS, "rate", "effective_date", "seq"
    )


def merge_quotes(step: Step, requests: DataFrame) -> Applied:
    """Stage the requested rate table upserts in ``step``."""
    merged = rates.upsert_exchange_rates(step.books.read(RATES), requests)
    step.patch(RATES, apply_last_write_wins(step, RATES, merged.changes, merged.stamps))
    return merged
