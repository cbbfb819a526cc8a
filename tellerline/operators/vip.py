"""Client holdings in the base currency, and the two rules that derive VIP status from them.

================  ===========================  =============================
                  immediate rule               daily rule
================  ===========================  =============================
rates             effective at the run time    latest, future dates included
total             rounded to cents             exact
below threshold   becomes standard             keeps the stored status
================  ===========================  =============================

Under both rules, a missing rate defaults to 1 and clients without accounts are unchanged.
"""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline import policy
from tellerline.functions.dates import timestamp_array_literal
from tellerline.functions.money import EXACT_TOTAL, identity_rate, round_to_cents
from tellerline.operators.rates import latest_rates, with_rate
from tellerline.scale.joins import broadcast_if_small, lookup


def client_total_balances(
    accounts: DataFrame, rates: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each account holder's exact total at the ``as_of`` rates, or the latest if omitted."""
    rate_column = "current_rate" if as_of else "newest_rate"
    is_missing_rate = F.col(rate_column).isNull() & (
        F.col("currency") != policy.BASE_CURRENCY
    )
    return (
        with_base_rates(accounts, rates, as_of or datetime.max)
        .groupBy("client_id")
        .agg(
            sum_converted_balances(rate_column).alias("total_balance"),
            F.count("*").alias("account_count"),
            F.count_if(is_missing_rate).alias("unrated_accounts"),
        )
    )


def recompute_vip_status(
    clients: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    threshold: Decimal = policy.VIP_THRESHOLD,
) -> DataFrame:
    """Apply the immediate rule, adding ``account_count``, ``total_bgn`` and ``old_status``."""
    totals = client_total_balances(accounts, rates, as_of).select(
        "client_id",
        "account_count",
        round_to_cents(F.col("total_balance")).alias("total_bgn"),
    )
    return clients.join(totals, "client_id", "left").withColumns(
        {
            "old_status": F.col("status"),
            "status": immediate_status("total_bgn", threshold),
        }
    )


def promote_vip_clients(
    clients: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    threshold: Decimal = policy.VIP_THRESHOLD,
) -> DataFrame:
    """Apply the daily rule, adding ``total_bgn`` and a ``promoted`` flag."""
    totals = client_total_balances(accounts, rates).selectExpr(
        "client_id", "total_balance AS total_bgn"
    )
    status = _daily_status("total_bgn", threshold)
    return clients.join(totals, "client_id", "left").withColumns(
        {"status": status, "promoted": ~status.eqNullSafe(F.col("status"))}
    )


def find_vip_rule_differences(
    clients: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    threshold: Decimal = policy.VIP_THRESHOLD,
) -> DataFrame:
    """Return account holders whose status differs between the immediate and daily rules."""
    totals = (
        with_base_rates(accounts, rates, as_of)
        .groupBy("client_id")
        .agg(
            round_to_cents(sum_converted_balances("current_rate")).alias(
                "immediate_total"
            ),
            sum_converted_balances("newest_rate").alias("daily_total"),
        )
    )
    return (
        clients.join(totals, "client_id")
        .select(
            "client_id",
            "immediate_total",
            immediate_status("immediate_total", threshold).alias("immediate_status"),
            "daily_total",
            _daily_status("daily_total", threshold).alias("daily_status"),
        )
        .filter("immediate_status IS DISTINCT FROM daily_status")
    )


def vip_revaluation_history(
    accounts: DataFrame,
    rates: DataFrame,
    days: Sequence[datetime],
    threshold: Decimal = policy.VIP_THRESHOLD,
) -> DataFrame:
    """Revalue current balances at each day's rates, for clients who qualify on any of ``days``.

    Balances are first aggregated per client and currency. Clients who would miss the threshold even
    at each currency's most favorable rate are filtered out before rows are exploded by day.
    """
    holdings = accounts.groupBy("client_id", "currency").agg(
        F.sum("balance").alias("balance")
    )
    rate_series = broadcast_if_small(
        _build_rate_series(rates, days), _count_currencies(rates) * len(days)
    )
    rate_bounds = rate_series.selectExpr(
        "currency", "array_min(series) AS low", "array_max(series) AS high"
    )
    upper_bound = F.expr(
        "sum(coalesce(greatest(balance * low, balance * high), balance))"
    )
    candidates = (
        lookup(holdings, rate_bounds, "currency")
        .groupBy("client_id")
        .agg(round_to_cents(upper_bound).alias("best"))
        .filter(F.col("best") >= threshold)
    )
    exploded_rates = F.posexplode(
        F.coalesce("series", F.array_repeat(identity_rate(), len(days)))
    )
    daily_totals = (
        lookup(
            holdings.join(candidates, "client_id", "left_semi"), rate_series, "currency"
        )
        .select("client_id", "balance", exploded_rates.alias("day", "rate"))
        .groupBy("client_id", "day")
        .agg(round_to_cents(sum_converted_balances("rate")).alias("total"))
    )
    vip_days = F.collect_list(F.when(F.col("total") >= threshold, F.col("day")))
    history = daily_totals.groupBy("client_id").agg(
        vip_days.alias("days"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )
    # Each run of qualifying days has two threshold crossings, minus one per period end it touches.
    run_count_sql = "size(array_except(days, transform(days, day -> day + 1)))"
    boundary_count_sql = (
        f"int(array_contains(days, 0)) + int(array_contains(days, {len(days) - 1}))"
    )
    return history.filter("size(days) > 0").selectExpr(
        "client_id",
        "size(days) AS vip_days",
        f"2 * {run_count_sql} - ({boundary_count_sql}) AS crossings",
        "min_total",
        "max_total",
    )


def with_base_rates(
    accounts: DataFrame, rates: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``current_rate`` and ``newest_rate`` into the base currency, null where there is none."""
    rate_lookup = latest_rates(filter_base_currency_quotes(rates), as_of).selectExpr(
        "currency_from AS currency", "current_rate", "newest_rate"
    )
    return lookup(accounts, broadcast_if_small(rate_lookup, rates.count()), "currency")


def sum_converted_balances(rate_column: str) -> Column:
    """Return the exact sum of ``balance`` times ``rate_column``, defaulting null rates to 1."""
    return F.sum(F.col("balance") * F.coalesce(rate_column, identity_rate())).cast(
        EXACT_TOTAL
    )


def filter_base_currency_quotes(rates: DataFrame) -> DataFrame:
    """Return the quotes from other currencies into the base currency."""
    base = policy.BASE_CURRENCY
    return rates.filter(
        (F.col("currency_to") == base) & (F.col("currency_from") != base)
    )


def immediate_status(total: str, threshold: Decimal) -> Column:
    """Derive the status from the column named by ``total``, keeping ``status`` where it is null."""
    return (
        F.when(F.col(total) >= threshold, policy.VIP_STATUS)
        .when(F.col(total) < threshold, policy.STANDARD_STATUS)
        .otherwise(F.col("status"))
    )


def _count_currencies(rates: DataFrame) -> int:
    return filter_base_currency_quotes(rates).select("currency_from").distinct().count()


def _build_rate_series(rates: DataFrame, days: Sequence[datetime]) -> DataFrame:
    """Build a ``series`` array per quoted ``currency`` with its rate on each of ``days``."""
    quotes = filter_base_currency_quotes(rates)
    currency_pairs = quotes.select("currency_from", "currency_to").distinct()
    daily_rates = with_rate(
        currency_pairs.withColumn("day", F.explode(timestamp_array_literal(days))),
        quotes,
        "day",
        "rate",
    )
    entry = F.struct("day", F.coalesce("rate", identity_rate()).alias("rate"))
    return daily_rates.groupBy(F.col("currency_from").alias("currency")).agg(
        F.sort_array(F.collect_list(entry))["rate"].alias("series")
    )


def _daily_status(total: str, threshold: Decimal) -> Column:
    return F.when(F.col(total) >= threshold, policy.VIP_STATUS).otherwise(
        F.col("status")
    )
