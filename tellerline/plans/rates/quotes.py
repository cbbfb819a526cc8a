"""Jobs that maintain and query the exchange rate table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tellerline.operators import rates, transfers
from tellerline.plans.steps import apply_last_write_wins
from tellerline.policy import DEFAULT_RUN_TIME
from tellerline.sources.books import Books, Step, read_table, read_tables
from tellerline.sources.tables import (
    ACCOUNTS,
    CHANGE_OUTCOMES,
    CHANGE_REQUESTS,
    RATES,
    TRANSFER_REQUESTS,
)


def upsert_exchange_rates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the requested quotes. Returns the updated rate table with each row's source request."""
    return upsert(Books(spark, source, target))


def latest_rates(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each currency pair's rate effective at ``run_time`` and its latest rate."""
    return rates.latest_rates(read_table(spark, source, RATES), run_time)


def rate_history(
    spark: SparkSession, source: str, *, currency: str = "EUR"
) -> DataFrame:
    """Return every quote for the given source currency, newest first."""
    return rates.rate_history(read_table(spark, source, RATES), currency)


def rate_coverage_gaps(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    max_age_days: int = 4,
) -> DataFrame:
    """Return currency pairs used by accounts or pending transfers whose rate is missing or stale.

    Best run before the end-of-day close: without a rate, transfers are rejected and balances are
    valued at par.
    """
    quotes, accounts, requests = read_tables(
        spark, source, RATES, ACCOUNTS, TRANSFER_REQUESTS
    )
    pair_usage = transfers.count_currency_pair_usage(accounts, requests)
    return rates.rate_coverage_gaps(
        quotes, pair_usage, run_time, timedelta(max_age_days)
    )


def upsert(store: Books) -> DataFrame:
    """Commit the updated rate table and request outcomes, once per change feed delivery."""

    def stage_writes(step: Step) -> None:
        merged = rates.upsert_exchange_rates(
            store.read(RATES), store.unanswered(CHANGE_REQUESTS)
        )
        step.replace(
            RATES,
            step.report_now(
                apply_last_write_wins(step, RATES, merged.table, merged.stamps)
            ),
        )
        step.append(CHANGE_OUTCOMES, merged.outcomes)

    return store.run_once(
        "upsert_exchange_rates", store.delivery(CHANGE_REQUESTS), stage_writes
    )
