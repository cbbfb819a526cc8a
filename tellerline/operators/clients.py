"""Reports on clients and their holdings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline import policy
from tellerline.functions.text import extract_digits, empty_as_null, normalize_text
from tellerline.graphs.components import connected_components
from tellerline.operators.ledger import account_activity
from tellerline.operators.vip import sum_converted_balances, with_base_rates
from tellerline.scale.joins import lookup


def foreign_currency_clients(
    clients: DataFrame, accounts: DataFrame, base_currency: str = policy.BASE_CURRENCY
) -> DataFrame:
    """Return clients with at least one account in a currency other than ``base_currency``."""
    return _get_account_holders(
        clients, accounts, ~F.col("currency").isin(base_currency, "")
    )


def zero_balance_clients(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return clients with a zero-balance account. Balances are not netted across accounts."""
    return _get_account_holders(clients, accounts, F.col("balance") == 0)


def lookup_records(
    records: DataFrame, search_terms: DataFrame, on: str, key: str
) -> DataFrame:
    """Return the number of matching records and their minimum ``key`` per distinct search term."""
    distinct_terms = (
        search_terms.select(empty_as_null(on).alias("probe")).dropna().distinct()
    )
    matches = records.groupBy(F.col(on).alias("probe")).agg(
        F.count("*").alias("match_count"), F.min(key).alias("first_id")
    )
    return distinct_terms.join(matches, "probe", "left").fillna(0, ["match_count"])


def client_overview(
    clients: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    ledger: DataFrame,
    users: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return one row per client with holdings, transfer activity and online banking usage."""
    # Aggregate by currency first to count currencies without a distinct aggregate.
    per_currency = (
        accounts.join(account_activity(ledger), "account_id", "left")
        .groupBy("client_id", "currency")
        .agg(
            F.count("*").alias("account_count"),
            F.sum("balance").alias("balance"),
            *_activity_aggregates(),
        )
    )
    holdings = (
        with_base_rates(per_currency, rates, as_of)
        .groupBy("client_id")
        .agg(
            F.sum("account_count").alias("account_count"),
            F.count("*").alias("currency_count"),
            sum_converted_balances("current_rate").alias("total_bgn"),
            *_activity_aggregates(),
        )
    )
    online_usage = users.groupBy("client_id").agg(
        F.lit(True).alias("has_user"), F.max("last_login").alias("last_login")
    )
    return (
        clients.select("client_id", "status")
        .join(holdings, "client_id", "left")
        .join(online_usage, "client_id", "left")
        .fillna(0, ["account_count", "currency_count", "sent", "received"])
        .fillna(False, ["has_user"])
    )


def duplicate_client_groups(clients: DataFrame) -> DataFrame:
    """Transitively group clients that match on first name, last name and either phone or email.

    Each record gets an edge only to the minimum id with the same match key. This yields the same
    connected components as linking all pairs, and scales to placeholders shared by millions of rows.
    """
    contacts = F.array(extract_digits("mobile_phone"), normalize_text("email"))
    client_contacts = clients.select(
        "client_id",
        normalize_text("first_name").alias("first"),
        normalize_text("last_name").alias("last"),
        F.posexplode(contacts).alias("channel", "contact"),
    ).dropna()
    match_columns = ["first", "last", "channel", "contact"]
    duplicate_keys = (
        client_contacts.groupBy(*match_columns)
        .agg(F.min("client_id").alias("lowest"), F.count("*").alias("records"))
        .filter("records > 1")
    )
    edges = lookup(client_contacts, duplicate_keys, match_columns, "inner").filter(
        "client_id != lowest"
    )
    groups = connected_components(edges.select("client_id", "lowest"))
    return clients.join(groups, F.col("client_id") == F.col("node"), "left").selectExpr(
        "client_id",
        "coalesce(group_id, client_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _get_account_holders(
    clients: DataFrame, accounts: DataFrame, condition: Column
) -> DataFrame:
    holder_ids = accounts.filter(condition).select("client_id").distinct()
    return clients.join(holder_ids, "client_id").select(
        "client_id", "first_name", "last_name"
    )


def _activity_aggregates() -> list[Column]:
    return [
        F.sum("sent").alias("sent"),
        F.sum("received").alias("received"),
        F.max("last_transfer").alias("last_transfer"),
    ]
