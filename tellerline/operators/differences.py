"""Change detection between two snapshots of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.operators.integrity import row_key_sql
from tellerline.sources.schema import TOMBSTONE_COLUMN, Table


def changed_rows(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Return one row per changed key, with ``change`` set to insert, update or delete.

    The key is returned as ``row_key``. The remaining columns hold the values from ``after``.
    """
    change_type_sql = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return _diff_by_key(before, after, table).selectExpr(
        f"{row_key_sql(table.key_fields)} AS row_key",
        f"{change_type_sql} AS change",
        "new.*",
    )


def build_patch(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Return inserted and updated rows, plus deleted keys flagged with ``TOMBSTONE_COLUMN``."""
    tombstone = F.isnull("new").alias(TOMBSTONE_COLUMN)
    return _diff_by_key(before, after, table).select(
        *table.key_columns, "new.*", tombstone
    )


def _diff_by_key(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Return the changed keys, with their values in the ``old`` and ``new`` structs."""

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        values = F.struct(*table.value_columns).alias(struct_name)
        # Repartition by key so that deduplication and the join share one shuffle.
        return (
            df.repartition(*table.key_columns)
            .distinct()
            .select(*table.key_columns, values)
        )

    joined = pack_values(before, "old").join(
        pack_values(after, "new"), table.key_columns, "full"
    )
    return joined.filter("old IS DISTINCT FROM new")
