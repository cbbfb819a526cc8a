"""Date and time utilities for timezone-naive timestamps.

``date_trunc`` and similar functions convert through the session time zone, which shifts wall-clock
times that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

import calendar
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP = "timestamp_ntz"


def timestamp_literal(ts: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(ts.isoformat()).cast(TIMESTAMP)


def timestamp_array_literal(timestamps: Iterable[datetime]) -> Column:
    """Return an ``array<timestamp_ntz>`` literal."""
    literals = ", ".join(f"'{ts.isoformat()}'" for ts in timestamps)
    return F.expr(f"CAST(array({literals}) AS array<{TIMESTAMP}>)")


def whole_seconds(column: str) -> Column:
    """Truncate the timestamp to the second."""
    return F.expr(
        f"{column} - make_dt_interval(0, 0, 0, extract(SECOND FROM {column}) % 1)"
    )


def hour_start(column: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.expr(
        f"CAST(date({column}) AS {TIMESTAMP}) + make_dt_interval(0, hour({column}))"
    )


def epoch_seconds(column: str) -> Column:
    """Convert the timestamp to whole seconds since 1970-01-01."""
    return F.expr(f"CAST({column} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS bigint)")


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the day."""
    return datetime.combine(day, time.min)


def daily_timestamps(start_date: date, end_date: date) -> list[datetime]:
    """Return the start of each day from ``start_date`` to ``end_date``, inclusive."""
    num_days = end_date.toordinal() - start_date.toordinal() + 1
    return [
        start_of_day(start_date) + timedelta(days=offset) for offset in range(num_days)
    ]


def months_before(ts: datetime, months: int) -> datetime:
    """Subtract calendar months, preserving the time of day. Month ends map to month ends."""
    year, month = divmod(ts.year * 12 + ts.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    is_month_end = ts.day == calendar.monthrange(ts.year, ts.month)[1]
    day = last_day if is_month_end else min(ts.day, last_day)
    return ts.replace(year=year, month=month + 1, day=day)


def month_start(ts: datetime, months_back: int = 0) -> datetime:
    """Return the start of the month that is ``months_back`` months before ``ts``."""
    return months_before(start_of_day(ts.replace(day=1)), months_back)


def tenure_cutoff(run_time: datetime, years: int) -> datetime:
    """Return the exclusive upper bound on start times that give ``years`` of tenure.

    An anniversary counts from the start of its day.
    """
    return start_of_day(months_before(run_time, 12 * years)) + timedelta(days=1)
