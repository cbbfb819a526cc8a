"""Helpers for building small test tables from dictionaries. Omitted columns are null."""

import os
import re
import shutil
import time
from collections.abc import Iterable
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tellerline.functions.passwords import hash_secrets
from tellerline.sources.schema import Table
from tellerline.sources.tables import EXPORTS, FEEDS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema."""
    schema = [
        (
            f.name,
            _ARROW_TYPES.get(f.type)
            or pa.decimal128(*map(int, re.findall(r"\d+", f.type))),
        )
        for f in table.fields
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(schema))


def frame(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame as the table's reader would return it, with secret columns hashed."""
    df = spark.createDataFrame(to_arrow_table(table, rows), table.ddl)
    return hash_secrets(df, *table.secrets) if table.secrets else df


def write_bank(folder: Path, tables: dict[Table, list[dict]]) -> str:
    """Write all exports and feeds as Parquet. Those missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in (*EXPORTS, *FEEDS):
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table: Table) -> list[dict]:
    """Read a table's stored rows, including duplicates, without Spark."""
    return pq.read_table(Path(folder, f"{table.name}.parquet")).to_pylist()


class LiveFeed:
    """A copy of a bank dataset in which selected tables start empty and receive one file at a time."""

    def __init__(self, bank: str, table: Table, folder: Path, *other_tables: Table):
        names = [f"{feed_table.name}.parquet" for feed_table in (table, *other_tables)]
        self.source = str(
            shutil.copytree(bank, folder, ignore=shutil.ignore_patterns(*names))
        )
        # The copy inherits the source's permissions, which may be read-only.
        folder.chmod(0o700)
        self._table = table
        for name in names:
            (folder / name).mkdir()

    def deliver(
        self, rows: Iterable[dict], table: Table | None = None, age=timedelta(0)
    ) -> None:
        """Add a Parquet file, backdated by ``age``, to ``table`` (the first table by default)."""
        table = table or self._table
        folder = Path(self.source, f"{table.name}.parquet")
        file_index = len(list(folder.iterdir()))
        pq.write_table(
            to_arrow_table(table, rows), staging_path := folder / "_incoming"
        )
        os.utime(staging_path, (time.time() - age.total_seconds(),) * 2)
        staging_path.rename(folder / f"{file_index}.parquet")
