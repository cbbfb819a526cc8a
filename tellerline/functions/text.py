"""Strict parsers for user-entered values. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerline.functions.dates import TIMESTAMP

# Accepted number and date formats. A plain cast would also accept "1e3" or "2024-3".
_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_DATE_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
)


def empty_as_null(column: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(column, F.lit(""))


def parse_decimal(column: str, decimal_type: str) -> Column:
    """Parse digits with an optional sign and fractional part as ``decimal_type``."""
    trimmed = F.trim(column)
    return F.when(trimmed.rlike(_NUMBER), trimmed.try_cast(decimal_type))


def parse_timestamp(column: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date with optional ``HH:mm:ss`` and fractional seconds."""
    trimmed = F.trim(column)
    return F.when(trimmed.rlike(_DATE_TIME), trimmed.try_cast(TIMESTAMP))


def normalize_text(column: str) -> Column:
    """Trim and lowercase text for record matching, returning null if the result is empty."""
    return empty_as_null(F.lower(F.trim(column)))


def extract_digits(column: str) -> Column:
    """Return the ASCII digits in the text, or null if there are none."""
    return empty_as_null(F.regexp_replace(column, "[^0-9]", ""))
