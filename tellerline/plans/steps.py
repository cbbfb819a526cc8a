"""What the jobs that apply a feed have in common."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from tellerline.operators import precedence
from tellerline.operators.edits import Applied
from tellerline.scale.parallel import concurrently
from tellerline.sources.books import Books, Step
from tellerline.sources.schema import Table


def read_feed_inputs(
    books: Books, tables: Sequence[Table], feed: Table, keyed: Table
) -> list:
    """The tables, then the feed's unanswered requests, then the highest key of ``keyed``."""
    reads = [partial(books.read, table) for table in tables]
    others = [partial(books.unanswered, feed), partial(books.high_water, keyed)]
    return concurrently(books.spark, reads + others)


def apply_last_write_wins(
    step: Step, table: Table, rows: DataFrame, stamps: DataFrame | None
) -> DataFrame:
    """The edited ``rows``, less what earlier steps' later requests overrule. Records the stamps."""
    if stamps is None:
        return rows
    books = step.books
    stamp_table = precedence.column_version_table(table)
    if books.has(stamp_table.name):
        stored, earlier = books.read_all(table, stamp_table)
        rows, stamps = precedence.revert_stale_writes(
            table, stored, earlier, rows, stamps
        )
    step.patch(stamp_table, stamps)
    return rows


def apply_feed(
    books: Books,
    operator: Callable[..., Applied],
    tables: Sequence[Table],
    feed: Table,
    inserts: bool = False,
    report: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply a feed to the first of ``tables``, once per delivery.

    The operator gets the tables, the unanswered requests and, if it ``inserts``, the highest key.
    The next table and every outcome are committed together, and so is that key, which is why a
    deleted row's key is never given out again. Returns the ``report`` columns of the outcomes, or
    the next table if none are named.
    """
    edited = tables[0]

    def work(step: Step) -> None:
        *frames, high_water = read_feed_inputs(books, tables, feed, edited)
        applied = operator(*frames, high_water) if inserts else operator(*frames)
        step.replace(
            edited, apply_last_write_wins(step, edited, applied.table, applied.stamps)
        )
        step.mark(edited.name, applied.high_water if inserts else high_water)
        step.append(feed.outcomes, applied.outcomes)
        if report:
            step.report(applied.outcomes.select(*report))

    reported = books.run_once(operator.__name__, books.delivery(feed), work)
    return reported if report else books.read(edited)
