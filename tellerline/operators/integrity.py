"""Data quality checks against a table's declared constraints. Checks only report violations."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.functions.dates import TIMESTAMP
from tellerline.scale.joins import lookup, union_all
from tellerline.sources.schema import Field, Table
from tellerline.sources.tables import parent_of

# The name reported for the rate table's composite key (currency pair and date).
_COMPOSITE_KEY_NAME = "pair_date"


def first_validation_error(fields: Iterable[Field]) -> Column:
    """Return an error message for the first missing or too-long field, or null if all are valid."""
    error_exprs = [
        f"concat('{field.name} is ', replace({_violated_rule_sql(field)}, '_', ' '))"
        for field in fields
        if field.required or field.max_bytes
    ]
    return F.expr(f"coalesce({', '.join([*error_exprs, 'string(NULL)'])})")


def row_fingerprint(table: Table) -> Column:
    """Return a 64-bit hash to compare rows with the same key. Flag nulls, which xxhash64 skips."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in table.columns)})"
    )


def check_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per missing required value and per string that exceeds its byte limit."""
    constrained_fields = [
        field for field in table.fields if field.required or field.max_bytes
    ]
    violation_structs = ", ".join(
        f"struct('{field.name}' AS column_name, {_violated_rule_sql(field)} AS rule, "
        f"{_byte_count_sql(field)} AS byte_count)"
        for field in constrained_fields
    )
    return (
        df.filter(first_validation_error(constrained_fields).isNotNull())
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{row_key_sql(table.key_fields)} AS row_key",
            f"inline(array({violation_structs}))",
        )
        .filter("rule IS NOT NULL")
        .distinct()
    )


def check_unique(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per duplicated primary or unique key value, including exact duplicates.

    ``distinct_rows`` is 1 when the rows are identical. Only keys and fingerprints are shuffled.
    """

    def find_duplicate_keys(fields: Sequence[Field]) -> DataFrame:
        columns = [field.name for field in fields]
        return (
            df.groupBy(*columns, row_fingerprint(table))
            .count()
            .groupBy(*columns)
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
            .selectExpr(
                f"'{table.name}' AS table_name",
                f"'{columns[0] if len(columns) == 1 else _COMPOSITE_KEY_NAME}' AS key_name",
                f"IF(row_count > 1, {row_key_sql(fields)}, NULL) AS key_value",
                "row_count",
                "distinct_rows",
            )
            .filter("key_value != ''")
        )

    keys = [table.key_fields, *([field] for field in table.fields if field.unique)]
    return union_all(map(find_duplicate_keys, keys))


def check_references(
    df: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return one row per foreign key value with no matching parent row. Null values pass."""

    def find_orphans(parent: Table) -> DataFrame:
        fk_columns = [
            field.name for field in table.foreign_keys if parent_of(field) is parent
        ]
        stack_args = ", ".join(f"'{name}', {name}" for name in fk_columns)
        references = df.selectExpr(
            f"{table.key} AS row_id",
            f"stack({len(fk_columns)}, {stack_args}) AS (column_name, missing_id)",
        )
        parent_keys = parents[parent].selectExpr(f"{parent.key} AS missing_id")
        orphans = lookup(
            references.filter(F.isnotnull("missing_id")),
            parent_keys,
            "missing_id",
            "left_anti",
        )
        table_name_expr = f"'{table.name}' AS table_name"
        return orphans.selectExpr(
            table_name_expr, "column_name", "row_id", "missing_id"
        )

    return union_all(
        map(find_orphans, dict.fromkeys(map(parent_of, table.foreign_keys)))
    ).distinct()


def row_key_sql(fields: Sequence[Field]) -> str:
    """Build a SQL expression that formats the given fields as a string row key."""

    def to_string_sql(field: Field) -> str:
        cast = f"string({field.name})"
        if field.type != TIMESTAMP:
            return cast
        # The cast drops trailing zeros, and date_format would depend on the session time zone.
        return f"rpad(IF(contains({cast}, '.'), {cast}, {cast} || '.'), 26, '0')"

    parts = [to_string_sql(field) for field in fields]
    return parts[0] if len(parts) == 1 else f"concat_ws('|', {', '.join(parts)})"


def _byte_count_sql(field: Field) -> str:
    return f"coalesce(octet_length({field.name}), 0)" if field.type == "string" else "0"


def _violated_rule_sql(field: Field) -> str:
    cases = []
    if field.required:
        is_missing = (
            f"{_byte_count_sql(field)} = 0"
            if field.type == "string"
            else f"{field.name} IS NULL"
        )
        cases.append(f"WHEN {is_missing} THEN 'required'")
    if field.max_bytes:
        cases.append(
            f"WHEN octet_length({field.name}) > {field.max_bytes} THEN 'too_long'"
        )
    return f"CASE {' '.join(cases)} END"
