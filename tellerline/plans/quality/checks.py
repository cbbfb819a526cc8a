"""Read-only data quality checks of all exports against their declared constraints."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellerline.operators import conform, integrity
from tellerline.policy import DEFAULT_RUN_TIME
from tellerline.scale.joins import union_all
from tellerline.sources.books import Books, read_tables
from tellerline.sources.parquet import read_by_schema
from tellerline.sources.schema import Table
from tellerline.sources.tables import CLIENTS, EXPORTS, get_export_by_name, parent_of


def check_columns(spark: SparkSession, source: str) -> DataFrame:
    """Report missing required values and strings that exceed their maximum length."""
    exports = _read_exports(spark, source)
    return union_all(
        integrity.check_columns(df, table) for table, df in exports.items()
    )


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate primary key and unique key values."""
    exports = _read_exports(spark, source)
    return union_all(integrity.check_unique(df, table) for table, df in exports.items())


def check_references(spark: SparkSession, source: str) -> DataFrame:
    """Report foreign key values without a parent row."""
    children = [table for table in EXPORTS if table.foreign_keys]
    parents = [parent_of(field) for table in children for field in table.foreign_keys]
    exports = _read_exports(spark, source, list({*children, *parents}))
    return union_all(
        integrity.check_references(exports[t], t, exports) for t in children
    )


def conform_table(
    spark: SparkSession,
    source: str,
    *,
    table: str = CLIENTS.name,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Cast an export to its declared schema, filling in defaults for columns missing from a file.

    A value that fails to parse becomes null, and its column is recorded in ``unreadable_column``.
    """
    store = Books(spark, source, source)
    table_def = get_export_by_name(table)
    if store.has(table):
        dfs = [store.read(table_def)]
    else:
        dfs = read_by_schema(spark, table_def, store.export(table_def))
    return conform.conform_layouts(dfs, table_def, run_time).drop(conform.DEFAULTED)


def _read_exports(
    spark: SparkSession, source: str, tables: Sequence[Table] = EXPORTS
) -> dict[Table, DataFrame]:
    return dict(zip(tables, read_tables(spark, source, *tables)))
