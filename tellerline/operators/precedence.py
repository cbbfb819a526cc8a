"""Last-write-wins conflict resolution by ``seq`` for requests that arrive out of order.

A row's *column versions* record the ``seq`` of the last request that overwrote each column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.scale.joins import union_all
from tellerline.sources.schema import Field, Table


def column_version_table(table: Table) -> Table:
    """Define the column version table: the same key, with each value column holding a ``seq``."""
    version_fields = (Field(name, "bigint") for name in table.value_columns)
    fields = (*table.key_fields, *version_fields)
    return Table(f"{table.name}_stamps", fields, table.key_length, starts_empty=True)


def get_column_versions(table: Table, *applied_requests: DataFrame) -> DataFrame:
    """Return the latest ``seq`` per key and column. A request writes only the columns it has."""

    def to_versions(requests: DataFrame) -> DataFrame:
        version_exprs = (
            f"{'seq' if name in requests.columns else 'bigint(NULL)'} AS {name}"
            for name in table.value_columns
        )
        return requests.selectExpr(*table.key_columns, *version_exprs)

    latest_versions = (F.max(name).alias(name) for name in table.value_columns)
    return (
        union_all(map(to_versions, applied_requests))
        .groupBy(*table.key_columns)
        .agg(*latest_versions)
    )


def revert_stale_writes(
    table: Table,
    stored_df: DataFrame,
    stored_versions: DataFrame,
    updated_df: DataFrame,
    new_versions: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Restore each stored value whose version is higher than that of the update that replaced it.

    Returns the resolved rows and their column versions. If ``updated_df`` has a ``seq`` column,
    a reverted row takes the ``seq`` of the request whose value was restored.
    """
    key_columns = table.key_columns
    value_columns = table.value_columns

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*key_columns, F.struct(*value_columns).alias(alias))

    joined_versions = pack_values(new_versions, "new").join(
        pack_values(stored_versions, "old"), key_columns, "left"
    )
    superseding_seqs = {
        name: f"IF(old.{name} > new.{name}, old.{name}, NULL)" for name in value_columns
    }
    first_superseding_seq = f"coalesce({', '.join(superseding_seqs.values())})"
    stale_writes = joined_versions.filter(f"{first_superseding_seq} IS NOT NULL").join(
        pack_values(stored_df, "kept"), key_columns
    )
    resolved_columns = {
        name: F.expr(f"nvl2({superseding_seqs[name]}, kept.{name}, {name})")
        for name in value_columns
    }
    if "seq" in updated_df.columns:
        resolved_columns["seq"] = F.expr(f"coalesce({first_superseding_seq}, seq)")
    resolved_df = (
        updated_df.join(stale_writes, key_columns, "left")
        .withColumns(resolved_columns)
        .select(*updated_df.columns)
    )
    latest_versions = (
        f"greatest(old.{name}, new.{name}) AS {name}" for name in value_columns
    )
    return resolved_df, joined_versions.selectExpr(*key_columns, *latest_versions)
