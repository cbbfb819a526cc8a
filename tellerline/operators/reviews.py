"""Batch evaluation of hourly reviews under the immediate VIP rule.

Reviews are indexed from 0. Each account change and quote is assigned to the first ``review`` that
includes it, so a client's holdings reduce to a few deltas, each effective from a given review. Most
clients cannot cross the threshold during the batch, so only the rest are revalued at every review.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerline import policy
from tellerline.functions.dates import timestamp_literal
from tellerline.functions.money import identity_rate, round_to_cents
from tellerline.functions.outcomes import accepted
from tellerline.operators import vip
from tellerline.operators.conform import conform_table
from tellerline.operators.edits import NO_SUCH_ROW
from tellerline.scale.joins import broadcast_if_small, lookup, union_all
from tellerline.scale.ordering import previous_non_null, scan_by_key
from tellerline.scale.scratch import pin
from tellerline.sources.tables import ACCOUNTS

REVIEW_INTERVAL = timedelta(hours=1)

_FIRST_SEQ, _LAST_SEQ = -(2**63), 2**63 - 1
_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class ReviewSchedule:
    """A schedule of ``count`` reviews, starting at ``first`` and ``REVIEW_INTERVAL`` apart."""

    first: datetime
    count: int

    def number_before(self, timestamp: Column, inclusive: bool = False) -> Column:
        """Count the reviews before ``timestamp``, or at or before it if ``inclusive``."""
        origin = (
            self.first - REVIEW_INTERVAL + (timedelta(0) if inclusive else _MICROSECOND)
        )
        elapsed_micros = F.timestamp_diff(
            "MICROSECOND", timestamp_literal(origin), timestamp
        )
        intervals = F.call_function(
            "div", elapsed_micros, F.lit(REVIEW_INTERVAL // _MICROSECOND)
        )
        return F.least(F.greatest(intervals, F.lit(0)), F.lit(self.count)).cast("int")

    def first_to_see(self, requests: DataFrame) -> Column:
        """Return the index of the first review after the request identified by ``seq``.

        A request's effective time is the running maximum of ``ts`` in ``seq`` order.
        """
        elapsed_reviews = self.number_before(F.col("ts"), inclusive=True)
        min_seqs = dict(requests.groupBy(elapsed_reviews).agg(F.min("seq")).collect())
        reversed_min_seqs = (
            min_seqs.get(index, _LAST_SEQ) for index in range(self.count, 0, -1)
        )
        return count_boundaries_reached(accumulate(reversed_min_seqs, min))


def count_boundaries_reached(boundaries: Iterable[int]) -> Column:
    """Count the boundaries less than or equal to ``seq``, returning 0 if ``seq`` is null."""
    array_sql = (
        f"CAST(array({', '.join(f'{seq}L' for seq in boundaries)}) AS array<bigint>)"
    )
    return F.expr(f"size(filter({array_sql}, cut -> cut <= seq))")


def vip_transitions(
    clients: DataFrame,
    deltas: DataFrame,
    rate_series: DataFrame,
    schedule: ReviewSchedule,
    threshold: Decimal = policy.VIP_THRESHOLD,
) -> DataFrame:
    """Return each status change with its ``review_time``, ``old_status`` and ``total_bgn``."""
    deltas = pin(deltas).frame
    rate_series = pin(rate_series)
    rate_series = broadcast_if_small(
        rate_series.frame, rate_series.rows * schedule.count
    )
    rate_bounds = rate_series.selectExpr(
        "currency", "array_min(series) AS low", "array_max(series) AS high"
    )
    bounds_sql = "nvl(balance * low, balance), balance * high, IF(review > 0, 0, NULL)"
    min_total, max_total = (
        round_to_cents(F.expr(f"sum({func}({bounds_sql}))"))
        for func in ("least", "greatest")
    )
    is_holder = F.expr("sum(IF(review = 0, accounts, 0)) > 0")
    is_stable = (
        is_holder & ((min_total >= threshold) | (max_total < threshold))
    ).alias("steady")
    stability_flags = (
        lookup(deltas, rate_bounds, "currency").groupBy("client_id").agg(is_stable)
    )

    last_review = F.when(F.col("steady"), 0).otherwise(schedule.count - 1)
    totals = (
        lookup(lookup(deltas, stability_flags, "client_id"), rate_series, "currency")
        .filter(F.col("review") <= last_review)
        .withColumn("review", F.explode(F.sequence("review", last_review)))
        .withColumn("rate", F.get("series", "review"))
        .groupBy("client_id", "review")
        .agg(
            round_to_cents(vip.sum_converted_balances("rate")).alias("total_bgn"),
            F.sum("accounts").alias("held"),
        )
        .filter("held > 0")
    )
    status = vip.immediate_status("total_bgn", threshold)
    previous_status = F.lag(status).over(
        Window.partitionBy("client_id").orderBy("review")
    )
    statuses = totals.join(clients, "client_id").select(
        (
            timestamp_literal(schedule.first) + F.col("review") * F.lit(REVIEW_INTERVAL)
        ).alias("review_time"),
        "client_id",
        F.coalesce(previous_status, "status").alias("old_status"),
        status.alias("status"),
        "total_bgn",
    )
    return statuses.filter("status IS DISTINCT FROM old_status")


def compute_holding_deltas(
    accounts: DataFrame, requests: DataFrame, outcomes: DataFrame, review_index: Column
) -> DataFrame:
    """Compute the net change in ``balance`` and ``accounts`` per client, currency and review.

    Stored accounts are included at review 0. ``outcomes`` are those of the account ``requests``.
    """
    applied = outcomes.filter(accepted() & (F.col("reason") != NO_SUCH_ROW))
    conformed = conform_table(
        requests.select("seq", "client_id", "balance", "currency"), ACCOUNTS
    )
    edits = applied.join(conformed.drop("account_id").distinct(), "seq").selectExpr(
        "account_id",
        "seq",
        "IF(kind = 'add_account', client_id, NULL) AS client_id",
        "IF(kind IN ('add_account', 'update_account'), currency, NULL) AS currency",
        "IF(kind = 'delete_account', NULL, balance) AS balance",
    )
    affected_accounts = accounts.join(applied, "account_id", "left_semi").withColumn(
        "seq", F.lit(_FIRST_SEQ)
    )
    history = pin(edits.unionByName(affected_accounts.select(*edits.columns)))
    previous_values = {
        f"old_{name}": previous_non_null(name)
        for name in ("client_id", "currency", "balance")
    }
    deltas = (
        scan_by_key(
            history.frame, ["account_id"], ["seq"], history.rows, **previous_values
        )
        .filter(F.col("seq") > _FIRST_SEQ)
        .withColumn("review", review_index)
        .selectExpr(
            "nvl(client_id, old_client_id) AS client_id",
            "review",
            "stack(2, old_currency, -old_balance, -1, nvl(currency, old_currency), balance, 1)"
            " AS (currency, balance, accounts)",
        )
        .filter("balance IS NOT NULL")
    )
    opening_balances = accounts.withColumns({"review": F.lit(0), "accounts": F.lit(1)})
    return (
        deltas.unionByName(opening_balances.select(*deltas.columns))
        .groupBy("client_id", "currency", "review")
        .agg(F.sum("balance").alias("balance"), F.sum("accounts").alias("accounts"))
    )


def build_rate_series(
    rates: DataFrame, quotes: DataFrame, start_review: Column, review_count: int
) -> DataFrame:
    """Build a ``series`` per ``currency`` of the latest rate into the base currency at each review.

    ``start_review`` is the first review at which a quote or stored rate applies; stored rates have
    a null ``seq``. The rate defaults to 1 until one applies.
    """
    all_rates = union_all([rates, quotes], fill_missing=True)
    latest_quotes = (
        vip.filter_base_currency_quotes(all_rates)
        .groupBy(F.col("currency_from").alias("currency"), start_review.alias("start"))
        .agg(F.max(F.struct("effective_date", "seq", "rate")).alias("quote"))
    )
    quotes_by_currency = latest_quotes.groupBy("currency").agg(
        F.collect_list(F.struct("quote", "start")).alias("all")
    )

    def get_rate_at(review_index: Column) -> Column:
        applicable_quotes = F.filter(
            "all", lambda entry: entry["start"] <= review_index
        )
        return F.coalesce(
            F.array_max(applicable_quotes)["quote"]["rate"], identity_rate()
        )

    review_indices = F.sequence(F.lit(0), F.lit(review_count - 1))
    return quotes_by_currency.select(
        "currency", F.transform(review_indices, get_rate_at).alias("series")
    )
