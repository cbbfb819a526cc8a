"""Read-only client reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.models import segments
from tellerline.operators import clients
from tellerline.policy import DEFAULT_RUN_TIME
from tellerline.scale.joins import union_all
from tellerline.sources.books import read_table, read_tables
from tellerline.sources.tables import (
    ACCOUNTS,
    CHANGE_REQUESTS,
    CLIENTS,
    LEDGER,
    RATES,
    USER_REQUESTS,
    USERS,
)


def foreign_currency_clients(spark: SparkSession, source: str) -> DataFrame:
    """Return clients with an account that is not in the base currency."""
    return clients.foreign_currency_clients(
        *read_tables(spark, source, CLIENTS, ACCOUNTS)
    )


def zero_balance_clients(spark: SparkSession, source: str) -> DataFrame:
    """Return clients with an account whose balance is exactly zero."""
    return clients.zero_balance_clients(*read_tables(spark, source, CLIENTS, ACCOUNTS))


def lookup_records(spark: SparkSession, source: str) -> DataFrame:
    """Look up every last name, account number and username referenced in the feeds."""
    change_requests, user_requests, clients_df, accounts, users = read_tables(
        spark, source, CHANGE_REQUESTS, USER_REQUESTS, CLIENTS, ACCOUNTS, USERS
    )
    lookups = {
        "client_by_last_name": (clients_df, change_requests, "last_name", "client_id"),
        "account_by_number": (
            accounts,
            change_requests,
            "account_number",
            "account_id",
        ),
        "user_by_username": (users, user_requests, "username", "user_id"),
    }
    return union_all(
        clients.lookup_records(*arguments).select(F.lit(name).alias("lookup"), "*")
        for name, arguments in lookups.items()
    )


def client_overview(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Summarize holdings, transfers and online activity in one row per client."""
    tables = read_tables(spark, source, CLIENTS, ACCOUNTS, RATES, LEDGER, USERS)
    return clients.client_overview(*tables, run_time)


def duplicate_client_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group client records that belong to the same person."""
    return clients.duplicate_client_groups(read_table(spark, source, CLIENTS))


def client_segments(spark: SparkSession, source: str, *, count: int = 6) -> DataFrame:
    """Cluster account holders by account count and activity."""
    return segments.client_segments(
        *read_tables(spark, source, ACCOUNTS, LEDGER), count
    )
