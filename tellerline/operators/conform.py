"""Conform raw rows to a table's declared schema."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline import policy
from tellerline.functions.dates import TIMESTAMP, timestamp_literal, whole_seconds
from tellerline.functions.text import empty_as_null, parse_decimal, parse_timestamp
from tellerline.scale.joins import union_all
from tellerline.sources.schema import RUN_TIME, Field, Table

# Holds the name of the first column with an unparseable or out-of-range value, or null if none.
UNREADABLE = "unreadable_column"

# Flags rows where at least one value was filled from a default.
DEFAULTED = "defaulted"


def conform_table(
    raw: DataFrame, table: Table, run_time: datetime = policy.DEFAULT_RUN_TIME
) -> DataFrame:
    """Cast ``raw`` to the table's schema, adding missing columns and ``UNREADABLE``.

    Empty strings and unparseable values become null, decimals are cast to their declared scale and
    dates are reduced to whole seconds. Defaults fill missing columns, never explicit nulls. Columns
    outside the schema pass through.
    """
    raw_types = dict(raw.dtypes)
    typed_columns = {}
    cast_errors = [F.lit(None).cast("string")]
    for field in table.fields:
        if field.name not in raw_types:
            typed_columns[field.name] = _default_value(field, run_time)
            continue
        is_string = raw_types[field.name] == "string"
        raw_value = empty_as_null(field.name) if is_string else F.col(field.name)
        if raw_types[field.name] == field.type:
            typed_columns[field.name] = raw_value
        else:
            typed_columns[field.name] = (
                _parse_field(field) if is_string else raw_value.try_cast(field.type)
            )
            cast_errors.append(
                F.when(
                    raw_value.isNotNull() & typed_columns[field.name].isNull(),
                    field.name,
                )
            )

    conformed = raw.withColumns({**typed_columns, UNREADABLE: F.coalesce(*cast_errors)})
    date_columns = {
        field.name: whole_seconds(field.name)
        for field in table.fields
        if field.whole_seconds
    }
    return conformed.withColumns(date_columns) if date_columns else conformed


def conform_layouts(
    raw_inputs: Iterable[DataFrame], table: Table, run_time: datetime
) -> DataFrame:
    """Conform and union inputs with different schemas, adding ``UNREADABLE`` and ``DEFAULTED``."""
    columns_with_defaults = {
        field.name for field in table.fields if field.default is not None
    }
    return union_all(
        conform_table(raw, table, run_time)
        .select(*table.columns, UNREADABLE)
        .withColumn(DEFAULTED, F.lit(not columns_with_defaults.issubset(raw.columns)))
        for raw in raw_inputs
    )


def _default_value(field: Field, run_time: datetime) -> Column:
    return (
        timestamp_literal(run_time)
        if field.default is RUN_TIME
        else F.lit(field.default).cast(field.type)
    )


def _parse_field(field: Field) -> Column:
    if field.type == TIMESTAMP:
        return parse_timestamp(field.name)
    if field.type.startswith("decimal"):
        return parse_decimal(field.name, field.type)
    return empty_as_null(field.name).try_cast(field.type)
