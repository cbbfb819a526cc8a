"""Import export files with differing schemas."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.operators.conform import DEFAULTED, UNREADABLE, conform_layouts
from tellerline.policy import DEFAULT_RUN_TIME
from tellerline.scale.joins import union_all
from tellerline.scale.scratch import pin
from tellerline.sources.books import Books, Step
from tellerline.sources.parquet import read_by_schema
from tellerline.sources.schema import Table
from tellerline.sources.tables import EXPORTS


def import_exports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Import the tables that declare defaults, applying them to columns missing from a file.

    Explicit nulls are preserved, rows are deduplicated, and constraints are not checked. Rows with
    unparseable values are quarantined in ``unreadable/<table>``. The job fails if a file lacks a
    required column that has no default. For each imported row, returns the columns that have a
    default and the ``defaulted`` flag.
    """
    store = Books(spark, source, target)

    def stage_writes(step: Step) -> None:
        reports = []
        for table in filter(_columns_with_default, EXPORTS):
            raw_dfs = read_by_schema(spark, table, store.export(table))
            conformed_df = pin(
                conform_layouts(raw_dfs, table, run_time).distinct()
            ).frame
            valid_df = conformed_df.filter(F.isnull(UNREADABLE))
            step.replace(table, valid_df)
            step.publish(
                f"unreadable/{table.name}", conformed_df.filter(F.isnotnull(UNREADABLE))
            )
            metadata_exprs = (
                f"'{table.name}' AS table_name",
                f"{table.key} AS row_id",
                DEFAULTED,
            )
            reports.append(
                valid_df.selectExpr(*metadata_exprs, *_columns_with_default(table))
            )
        step.report(union_all(reports, fill_missing=True))

    return store.run("import_exports", stage_writes)


def _columns_with_default(table: Table) -> list[str]:
    return [field.name for field in table.fields if field.default is not None]
