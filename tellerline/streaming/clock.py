"""Clock utilities for tracking a streaming job's run time."""

import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tellerline.functions.dates import timestamp_literal
from tellerline.sources.books import Books
from tellerline.sources.tables import RATES

Clock = Callable[[], datetime]


def make_clock(run_time: datetime, poll_seconds: int | None) -> Clock:
    """Return a clock that starts at ``run_time`` and advances only if the stream is polling."""
    if poll_seconds is None:
        return lambda: run_time
    started_at = time.monotonic()
    return lambda: run_time + timedelta(seconds=time.monotonic() - started_at)


def make_quote_refresh_check(
    store: Books, clock: Clock, last_checked: datetime, refresh: Callable[[], object]
) -> Callable[[], None]:
    """Return a callback that runs ``refresh`` if a stored rate took effect since the last check."""

    def refresh_if_needed() -> None:
        nonlocal last_checked
        now, effective_date = clock(), F.col("effective_date")
        if (
            not store.read(RATES)
            .filter(
                (effective_date > timestamp_literal(last_checked))
                & (effective_date <= timestamp_literal(now))
            )
            .isEmpty()
        ):
            refresh()
        last_checked = now

    return refresh_if_needed
