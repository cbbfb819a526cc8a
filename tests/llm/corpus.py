"""Small synthetic test corpora and pure Python reference implementations of the shared rules."""

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.conftest import get_env_folder_or_skip

Doc = tuple[int | None, str | None]

# Names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "identity finding finding_key Finding_ start stop spans lines size use path shape block bucket "
    "row node group columns prediction encoding draw tokens bytes a.b"
).split()

# Synthetic edge cases: nulls, blanks, a duplicate row, a reused id and unusual characters.
EDGE_CASE_DOCS: list[Doc] = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (-2, "one"),
    (None, "a row without an id"),
    (None, None),
    (2**40, "The Same row\ncomes\nhere twice over again"),
    (2**40, "The Same row\ncomes\nhere twice over again"),
    (2**40, "and its id is used once more"),
    (2**41, "  ÉCOLE\xa0école\x1cZWEI\u2003drei \0 \U0001f600 Ελλάς\r\n"),
]


def sample_folder() -> str:
    """Return the path to the sample dataset of a thousand realistic documents."""
    return os.path.join(get_env_folder_or_skip("TEST_DATA_DIR"), "sf0.01")


def sample_rows(table_name: str = "documents") -> list[dict]:
    """Read a table from the sample dataset without Spark."""
    return pq.read_table(
        os.path.join(sample_folder(), f"{table_name}.parquet")
    ).to_pylist()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with three partitions from the rows."""
    names = [column.split()[0] for column in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(names)
    arrow_table = pa.table(dict(zip(names, map(list, columns))))
    return spark.createDataFrame(arrow_table, schema).repartition(3)


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a documents DataFrame with extra columns to test for name collisions."""
    return with_clashing_columns(table(spark, "doc_id bigint, text string", docs))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS``, with its own name as the value."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_passed_through(rows: list[dict], but: Iterable[str] = ()) -> None:
    """Assert that ``CLASHING_COLUMNS`` are unchanged, excluding those listed in ``but``."""
    assert rows and all(
        row[name] == name for row in rows for name in set(CLASHING_COLUMNS) - set(but)
    )


def generate_text(rng: random.Random, word_count: int, vocabulary: int = 5_000) -> str:
    """Generate a text of ``word_count`` random synthetic words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(word_count))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def id_order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
