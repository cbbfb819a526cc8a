"""Statements, audits and statistics from the ledger."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellerline.functions.dates import month_start
from tellerline.models import inactivity
from tellerline.operators import ledger
from tellerline.policy import DEFAULT_RUN_TIME
from tellerline.sources.books import Books, read_table, read_tables
from tellerline.sources.tables import ACCOUNTS, LEDGER, RATES, TRANSFER_REQUESTS


def account_statements(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every account's statement lines with a running balance."""
    store = Books(spark, source, target)
    lines = ledger.account_statements(*store.read_all(LEDGER, ACCOUNTS))
    return store.run("account_statements", lambda step: step.report(lines))


def outgoing_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Return the outgoing transfer history of each account with a pending transfer."""
    transactions, requests = read_tables(spark, source, LEDGER, TRANSFER_REQUESTS)
    return ledger.outgoing_transfers(transactions, requests.select("from_account_id"))


def convert_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Convert each ledger amount to the base currency at the rate effective at transaction time."""
    return ledger.amounts_in_base_currency(*read_tables(spark, source, LEDGER, RATES))


def ledger_rate_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return ledger rows not booked at the effective rate, with the resulting amount difference."""
    return ledger.ledger_rate_audit(*read_tables(spark, source, LEDGER, RATES))


def daily_currency_flows(spark: SparkSession, source: str) -> DataFrame:
    """Return the daily outflow, inflow and cumulative net flow for each currency."""
    return ledger.daily_currency_flows(read_table(spark, source, LEDGER))


def busiest_accounts(
    spark: SparkSession, source: str, *, share: float = 0.002
) -> DataFrame:
    """Return accounts that send or receive at least the given share of all transfers."""
    return ledger.busiest_accounts(read_table(spark, source, LEDGER), share)


def transfer_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of amounts in each currency."""
    return ledger.transfer_amount_quantiles(read_table(spark, source, LEDGER))


def monthly_active_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of active accounts per month and over a rolling three-month window."""
    return ledger.monthly_active_accounts(read_table(spark, source, LEDGER))


def predict_account_inactivity(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Predict which accounts become inactive in the last full month, based on prior activity."""
    month = month_start(run_time, months_back=1)
    return inactivity.predict_account_inactivity(
        read_table(spark, source, LEDGER), month
    )
