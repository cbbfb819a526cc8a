"""Exchange rates. A rate applies only to its own pair: inverse and cross rates are not derived."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.functions.dates import epoch_seconds, timestamp_literal
from tellerline.functions.money import converted, identity_rate
from tellerline.operators import edits
from tellerline.operators.maintenance import build_request_batch
from tellerline.scale.joins import broadcast_if_small
from tellerline.scale.ordering import next_non_null, scan_by_key
from tellerline.sources.tables import RATES

CURRENCY_PAIR_COLUMNS = ("currency_from", "currency_to")


def upsert_exchange_rates(rates: DataFrame, changes: DataFrame) -> edits.Applied:
    """Upsert quotes by currency pair and effective date. The inverse pair is left unchanged."""
    return edits.upsert_by_key(rates, RATES, build_request_batch(changes, "set_rate"))


def rate_board(quotes: DataFrame, as_of: datetime) -> DataFrame:
    """Return each pair's quote in effect at ``as_of``. Ties go to the highest ``seq``, nulls last."""
    latest_quote = F.max(F.struct("effective_date", "seq", "rate"))
    return (
        quotes.filter(F.col("effective_date") <= timestamp_literal(as_of))
        .groupBy(*CURRENCY_PAIR_COLUMNS)
        .agg(latest_quote.alias("winner"))
        .select(*CURRENCY_PAIR_COLUMNS, "winner.*")
    )


def latest_rates(rates: DataFrame, as_of: datetime) -> DataFrame:
    """Return each pair's rate in effect at ``as_of`` and its newest, possibly future-dated, rate."""
    date_if_effective = F.when(
        F.col("effective_date") <= timestamp_literal(as_of), F.col("effective_date")
    )
    return rates.groupBy(*CURRENCY_PAIR_COLUMNS).agg(
        F.max_by("rate", date_if_effective).alias("current_rate"),
        F.max(date_if_effective).alias("current_since"),
        F.max_by("rate", "effective_date").alias("newest_rate"),
        F.max("effective_date").alias("newest_since"),
    )


def rate_history(rates: DataFrame, currency: str) -> DataFrame:
    """Return all quotes for one source currency, newest first."""
    return (
        rates.filter(F.col("currency_from") == currency)
        .select("currency_to", "rate", "effective_date")
        .orderBy(F.desc("effective_date"))
    )


def rate_coverage_gaps(
    rates: DataFrame, required_pairs: DataFrame, as_of: datetime, max_age: timedelta
) -> DataFrame:
    """Return required pairs whose rate is missing, not yet effective or older than ``max_age``."""
    finding = (
        F.when(F.isnull("newest_since"), "missing")
        .when(F.isnull("current_since"), "not_yet_in_force")
        .when(F.col("current_since") < timestamp_literal(as_of - max_age), "stale")
    )
    return (
        required_pairs.filter("currency_from != currency_to")
        .join(latest_rates(rates, as_of), list(CURRENCY_PAIR_COLUMNS), "left")
        .select(*required_pairs.columns, finding.alias("finding"), "current_since")
        .filter("finding IS NOT NULL")
    )


def with_rate(
    df: DataFrame,
    rates: DataFrame,
    time_column: str,
    output_column: str = "exchange_rate",
) -> DataFrame:
    """Add the rate from ``currency_from`` to ``currency_to`` with an as-of join on ``time_column``.

    The rate is 1 for identical currencies, and null if the pair has no quote by that time. ``df``
    is never sorted, and is not shuffled as long as the rate table is small enough to broadcast.
    """
    periods, get_bin = _bin_validity_periods(rates)
    join_condition = (
        (F.col("currency_from") == F.col("_from"))
        & (F.col("currency_to") == F.col("_to"))
        & (get_bin(time_column) == F.col("_slot"))
        & F.expr(
            f"_since <= {time_column} AND (_until IS NULL OR {time_column} < _until)"
        )
    )
    rate = F.when(
        F.col("currency_from") == F.col("currency_to"), identity_rate()
    ).otherwise(F.col("_rate"))
    return (
        df.join(periods, join_condition, "left")
        .withColumn(output_column, rate)
        .drop(*periods.columns)
    )


def convert_amounts(
    df: DataFrame, rates: DataFrame, time_column: str = "ts"
) -> DataFrame:
    """Add ``exchange_rate`` and ``converted_amount`` (``amount`` at that rate, rounded to cents)."""
    return with_rate(df, rates, time_column).withColumn(
        "converted_amount", converted("amount", "exchange_rate")
    )


def _bin_validity_periods(
    rates: DataFrame,
) -> tuple[DataFrame, Callable[[str], Column]]:
    """Explode each quote's validity period into the time bins it overlaps, for a range join.

    Joining on the pair alone would compare each row with the pair's entire history. The bin count
    is the average number of quotes per pair, so each row is compared with only a few periods, and
    the result is about twice the size of the rate table. Outliers go to the first or last bin.
    """
    quote_count, pair_count, time_range = rates.agg(
        F.count("*"),
        F.approx_count_distinct(F.struct(*CURRENCY_PAIR_COLUMNS)),
        F.percentile_approx(epoch_seconds("effective_date"), [0.001, 0.999]),
    ).first()
    range_start, range_end = time_range or (0, 0)
    num_bins = quote_count // max(pair_count, 1)
    bin_width = (range_end - range_start) // max(num_bins, 1) + 1

    def get_bin(time_column: str) -> Column:
        # ``least`` skips nulls, so an open-ended period extends to the last bin.
        bin_index = F.floor((epoch_seconds(time_column) - range_start) / bin_width)
        return F.greatest(F.least(bin_index, F.lit(num_bins)), F.lit(0))

    periods = scan_by_key(
        rates,
        CURRENCY_PAIR_COLUMNS,
        ["effective_date"],
        quote_count,
        until=next_non_null("effective_date"),
    )
    overlapping_bins = F.explode(
        F.sequence(get_bin("effective_date"), get_bin("until"))
    )
    binned_periods = periods.select(
        *CURRENCY_PAIR_COLUMNS, "effective_date", "until", "rate", overlapping_bins
    )
    binned_periods = binned_periods.toDF(
        "_from", "_to", "_since", "_until", "_rate", "_slot"
    )
    return broadcast_if_small(binned_periods, 3 * quote_count), get_bin
