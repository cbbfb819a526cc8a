"""Validation of raw exports to decide which rows are loaded and which are quarantined."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.functions.text import empty_as_null
from tellerline.graphs.chains import find_marked_subtrees
from tellerline.operators.integrity import first_validation_error, row_fingerprint
from tellerline.scale.joins import lookup, with_presence
from tellerline.scale.scratch import pin
from tellerline.sources.schema import Field, Table
from tellerline.sources.tables import parent_of

BAD_COLUMN = "bad_column"
DUPLICATE = "duplicate"
ORPHAN = "orphan"


def validate_raw_rows(
    raw_df: DataFrame, table: Table, loaded_parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Deduplicate and validate rows, adding a ``copies`` count, ``verdict`` and ``reason``.

    The first failed check sets the verdict. ``BAD_COLUMN``: a value is missing or too long.
    ``DUPLICATE``: a row with a lower key and valid columns has the same unique value. ``ORPHAN``:
    a foreign key references a missing or rejected row, so rejections cascade to any depth.
    Rows with a null verdict satisfy all declared constraints.
    """
    normalized_strings = {
        name: empty_as_null(name) for name, dtype in raw_df.dtypes if dtype == "string"
    }
    df = _deduplicate_with_counts(raw_df.withColumns(normalized_strings), table)
    df = df.withColumn("reason", first_validation_error(table.fields))
    df = df.withColumn("verdict", F.when(F.col("reason").isNotNull(), BAD_COLUMN))

    valid_df = raw_df.filter(first_validation_error(table.fields).isNull())
    for column in table.unique_columns:
        min_keys = valid_df.groupBy(column).agg(F.min(table.key).alias("owner"))
        df = lookup(df, min_keys, column)
        df = _reject(
            df, F.col("owner") < F.col(table.key), DUPLICATE, f"{column} is taken"
        )
        df = df.drop("owner")

    parents = {**loaded_parents, table: raw_df.select(table.key_columns).distinct()}
    for field in table.foreign_keys:
        parent = parent_of(field)
        df = with_presence(df, field.name, parents[parent].select(parent.key), "found")
        is_orphan = F.col(field.name).isNotNull() & ~F.col("found")
        df = _reject(df, is_orphan, ORPHAN, _orphan_reason(field)).drop("found")

    for field in table.foreign_keys:
        if parent_of(field) == table:
            df = _cascade_rejections(pin(df).frame, table, field)
    return df.select(*table.columns, "copies", "verdict", "reason")


def _deduplicate_with_counts(raw_df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate by key and count occurrences. Conflicting rows with one key fail the load."""
    fingerprint = row_fingerprint(table)
    conflict_message = F.concat(
        F.lit(f"{table.name} holds different rows with the key "),
        F.to_json(F.struct(*table.key_columns)),
    )
    row_count = F.when(F.min(fingerprint) == F.max(fingerprint), F.count("*"))
    # Rows with a null key column cannot conflict, so they are grouped by fingerprint.
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in table.key_columns))
    return (
        raw_df.groupBy(
            *table.key_columns, F.when(has_null_key, fingerprint).alias("content")
        )
        .agg(
            row_count.otherwise(F.raise_error(conflict_message)).alias("copies"),
            *(F.expr(f"first({name}) AS {name}") for name in table.value_columns),
        )
        .drop("content")
    )


def _cascade_rejections(df: DataFrame, table: Table, field: Field) -> DataFrame:
    edges = df.filter(F.isnotnull(table.key)).selectExpr(
        f"{table.key} AS node",
        f"{field.name} AS parent",
        "verdict IS NOT NULL AS marked",
    )
    df = with_presence(df, table.key, find_marked_subtrees(edges), "cut_off")
    return _reject(df, F.col("cut_off"), ORPHAN, _orphan_reason(field)).drop("cut_off")


def _orphan_reason(field: Field) -> str:
    return f"{field.name} names no loaded row of {field.parent}"


def _reject(df: DataFrame, condition: Column, verdict: str, reason: str) -> DataFrame:
    return df.withColumns(
        {
            "verdict": F.coalesce("verdict", F.when(condition, verdict)),
            "reason": F.coalesce("reason", F.when(condition, reason)),
        }
    )
