"""Helpers for the ``code`` and ``reason`` columns that record each request's outcome."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline import codes


class Rule(NamedTuple):
    """A validation rule that assigns ``code`` and ``reason`` when ``applies`` is true."""

    applies: Column
    code: int
    reason: Column | str


def with_outcome(requests: DataFrame, *rules: Rule) -> DataFrame:
    """Add ``code`` and ``reason`` from the first matching rule, defaulting to 0 and "ok"."""
    code = [F.when(rule.applies, rule.code) for rule in rules]
    reason = [F.when(rule.applies, rule.reason) for rule in rules]
    return requests.withColumns(
        {
            "code": F.coalesce(*code, F.lit(codes.OK)),
            "reason": F.coalesce(*reason, F.lit("ok")),
        }
    )


def accepted() -> Column:
    """Return a predicate that matches successful requests."""
    return F.col("code") == codes.OK


def nullify_if_rejected(outcomes: DataFrame, *columns: str) -> DataFrame:
    """Set the columns to null on rejected requests."""
    return outcomes.withColumns(
        {name: F.expr(f"IF(code = {codes.OK}, {name}, NULL)") for name in columns}
    )
