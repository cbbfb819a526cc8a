"""Exact decimal arithmetic for monetary amounts, rounding half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"
SALARY = "decimal(10,2)"
RATE = "decimal(10,4)"
TOTAL = "decimal(38,2)"
EXACT_TOTAL = "decimal(38,6)"


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places, using a type wide enough for any total."""
    return amount.cast(TOTAL)


def converted(amount_col: str, rate_col: str) -> Column:
    """Multiply the amount by the exchange rate and round to cents."""
    return round_to_cents(F.col(amount_col) * F.col(rate_col))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero, for example after an outer join or an empty sum."""
    return F.coalesce(value, F.lit(0))


def identity_rate() -> Column:
    """Return the exchange rate of 1 used for same-currency conversions."""
    return F.lit(1).cast(RATE)
