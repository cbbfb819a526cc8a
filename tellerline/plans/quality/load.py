"""Load raw exports into tables, enforcing all declared constraints."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.operators.loading import (
    BAD_COLUMN,
    DUPLICATE,
    ORPHAN,
    validate_raw_rows,
)
from tellerline.scale.parallel import concurrently
from tellerline.scale.scratch import pin
from tellerline.sources.books import Books, Step
from tellerline.sources.parquet import create_empty_table, export_path, read_parquet
from tellerline.sources.schema import Table
from tellerline.sources.tables import EXPORTS, PASSWORD_NOTICES, USER_ARCHIVE, parent_of

_REJECTION_REASONS = (BAD_COLUMN, DUPLICATE, ORPHAN)


def load_bank_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the exports and quarantine rows that violate a constraint. Returns counts per table.

    Rejected rows are written to ``quarantine/<table>`` with the rejection reason. Reloading resets
    the target's tables.
    """
    store = Books(spark, source, target)
    loaded: dict[Table, DataFrame] = {}

    def load_table(step: Step, table: Table) -> dict[str, object]:
        raw_df = read_parquet(spark, table, export_path(source, table))
        validated = pin(
            validate_raw_rows(raw_df, table, loaded),
            copies=F.coalesce(F.sum("copies"), F.lit(0)),
            highest=F.max(table.columns[0]),
            **{
                reason: F.count_if(F.col("verdict") == reason)
                for reason in _REJECTION_REASONS
            },
        )
        valid_df = validated.frame.filter("verdict IS NULL").select(*table.columns)
        step.replace(table, valid_df)
        step.publish(
            f"quarantine/{table.name}", validated.frame.filter("verdict IS NOT NULL")
        )
        if table.key_length == 1:
            # The high-water mark includes quarantined rows, so a corrected row can keep its key.
            step.mark(table.name, validated["highest"] or 0)
        loaded[table] = valid_df
        rejected_counts = {reason: validated[reason] for reason in _REJECTION_REASONS}
        return {
            "table_name": table.name,
            "rows_read": validated["copies"],
            "repeats": validated["copies"] - validated.rows,
            **rejected_counts,
            "loaded": validated.rows - sum(rejected_counts.values()),
        }

    def stage_writes(step: Step) -> None:
        step.start_afresh()
        counts = []
        for level in _group_by_dependency_level():
            counts += concurrently(
                spark, [partial(load_table, step, table) for table in level]
            )
        for table in (USER_ARCHIVE, PASSWORD_NOTICES):
            step.replace(table, create_empty_table(spark, table))
        step.report(spark.createDataFrame(pa.Table.from_pylist(counts)).coalesce(1))

    return store.run("load_bank_tables", stage_writes)


def _group_by_dependency_level() -> Iterator[list[Table]]:
    """Yield exports by topological level. A table references only itself and earlier levels."""
    pending = list(EXPORTS)
    while pending:
        ready = [
            table
            for table in pending
            if not {parent_of(key) for key in table.foreign_keys}.intersection(pending)
            - {table}
        ]
        yield ready
        pending = [table for table in pending if table not in ready]
