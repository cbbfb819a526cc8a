"""Jobs that process transfer requests into account balances and ledger entries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tellerline.models import unusual
from tellerline.operators import keys, transfers
from tellerline.plans.steps import read_feed_inputs
from tellerline.scale.scratch import pin, temporary_pins
from tellerline.sources.books import Books, Step, read_table, read_tables
from tellerline.sources.tables import (
    ACCOUNTS,
    LEDGER,
    RATES,
    TRANSFER_OUTCOMES,
    TRANSFER_REQUESTS,
)


def settle_transfers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Settle transfer requests in order, checking each against the running balances."""
    return settle(Books(spark, source, target)).drop("from_account_id")


def screen_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Price and validate each request independently against stored balances, without posting."""
    accounts, rates, requests = read_tables(
        spark, source, ACCOUNTS, RATES, TRANSFER_REQUESTS
    )
    fx_cols = (
        "currency_from",
        "currency_to",
        "exchange_rate",
        "credited AS converted_amount",
    )
    return transfers.screen_transfers(accounts, rates, requests).selectExpr(
        "seq", "code", *fx_cols
    )


def post_transfers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Post all requests that pass screening as one batch. This may overdraw an account."""
    store = Books(spark, source, target)

    def run_step(step: Step) -> None:
        inputs = read_feed_inputs(
            store, (ACCOUNTS, RATES), TRANSFER_REQUESTS, keyed=LEDGER
        )
        accounts, rates, requests, high_water_mark = inputs
        screened = transfers.screen_transfers(accounts, rates, requests)
        posting = transfers.post_transfers(accounts, screened, high_water_mark)
        step.replace(ACCOUNTS, transfers.cast_balance_to_storage_type(posting.accounts))
        append_to_ledger(step, posting)
        step.report(
            posting.accounts.select("account_id", "debited", "credited", "balance")
        )

    return store.run_once("post_transfers", store.delivery(TRANSFER_REQUESTS), run_step)


def assign_keys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reserve a ledger key for each transfer request and advance the high-water mark."""
    store = Books(spark, source, target)

    def run_step(step: Step) -> None:
        requests = store.read(TRANSFER_REQUESTS).select("seq").distinct()
        assignment = keys.assign_keys(requests, LEDGER.key, store.high_water(LEDGER))
        step.mark(LEDGER.name, assignment.high_water)
        step.report(assignment.rows)

    return store.run_once("assign_keys", store.delivery(TRANSFER_REQUESTS), run_step)


def repeated_transfer_requests(
    spark: SparkSession, source: str, *, minutes: int = 60
) -> DataFrame:
    """Find possible duplicates: pending transfers that repeat an earlier one within ``minutes``."""
    requests = read_table(spark, source, TRANSFER_REQUESTS)
    return transfers.repeated_transfer_requests(requests, timedelta(minutes=minutes))


def unusual_transfer_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score pending transfers for anomalous amount, payee and hour, given the sender's history."""
    tables = read_tables(spark, source, LEDGER, TRANSFER_REQUESTS, ACCOUNTS, RATES)
    with temporary_pins() as retain:
        return retain(pin(unusual.unusual_transfer_scores(*tables))).frame


def settle(store: Books) -> DataFrame:
    """Write balances, ledger entries and outcomes in one commit, once per feed delivery."""

    def run_step(step: Step) -> None:
        inputs = read_feed_inputs(
            store, (ACCOUNTS, RATES), TRANSFER_REQUESTS, keyed=LEDGER
        )
        posting = transfers.settle_transfers(*inputs)
        step.replace(ACCOUNTS, transfers.cast_balance_to_storage_type(posting.accounts))
        append_to_ledger(step, posting)
        result_cols = ("code", "exchange_rate", "credited", "source_balance")
        step.report(posting.outcomes.select("seq", "from_account_id", *result_cols))

    return store.run_once(
        "settle_transfers", store.delivery(TRANSFER_REQUESTS), run_step
    )


def append_to_ledger(step: Step, posting: transfers.PostingResult) -> None:
    """Append a posting's ledger entries and outcomes, and update the ledger's high-water mark."""
    step.append(LEDGER, posting.ledger)
    step.mark(LEDGER.name, posting.high_water)
    step.append(TRANSFER_OUTCOMES, posting.outcomes)
