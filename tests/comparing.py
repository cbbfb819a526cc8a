"""Helpers for running reference SQL in DuckDB and comparing results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tellerline.sources.tables import EXPORTS, FEEDS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table in (*EXPORTS, *FEEDS):
        path = Path(folder, f"{table.name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.name)
    return connection


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(df: DataFrame, expected: Iterable[tuple | dict]) -> None:
    """Assert that rows match as multisets. Dictionaries are read in the column order of ``df``."""
    columns = df.columns
    expected_counts = Counter(
        tuple(row[name] for name in columns) if isinstance(row, dict) else row
        for row in expected
    )
    actual_counts = Counter(collect_sorted(df))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus, such as {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    expected = connect_duckdb(folder).sql(sql)
    types = [str(dtype).lower() for dtype in expected.types]
    assert df.dtypes == list(
        zip(expected.columns, (_SPARK_TYPES.get(t, t) for t in types))
    )
    assert_same_rows(df, expected.fetchall())
