"""Parquet readers that enforce a declared schema."""

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tellerline.functions.passwords import hash_secrets
from tellerline.scale.parallel import concurrently
from tellerline.sources.files import Location
from tellerline.sources.schema import Table

# By default, a file stream silently skips files more than a week older than its newest file.
_MAX_FILE_AGE = "36500d"


class SchemaError(ValueError):
    """Raised when a file is missing a required column."""


def export_path(folder: str, table: Table) -> str:
    """Return the path of the table's export, which may be a single file or a folder of files."""
    return f"{folder}/{table.name}.parquet"


def read_parquet(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read Parquet files, conform them to the table's column order and types, and hash secrets.

    The file schema is validated first, because reading with an explicit schema would silently fill
    a missing required column with nulls.
    """
    raw_df = spark.read.parquet(*paths)
    file_columns = _validate_columns(raw_df, table)
    cast_exprs = [
        f"CAST({field.name if field.name in file_columns else 'NULL'} AS {field.type}) AS {field.name}"
        for field in table.fields
    ]
    return _with_hashed_secrets(raw_df.selectExpr(*cast_exprs), table)


def read_by_schema(spark: SparkSession, table: Table, path: str) -> list[DataFrame]:
    """Return one raw DataFrame per distinct file schema, with the table columns it contains.

    A single scan would fill omitted columns with nulls. Each schema must include all required
    columns that have no default.
    """
    files = sorted(spark.read.schema(table.ddl).parquet(path).inputFiles())
    files = [unquote(file) for file in files]
    schemas = concurrently(
        spark, [Location(spark, file).parquet_layout for file in files]
    )
    files_by_schema = defaultdict(list)
    for file, schema in zip(files, schemas):
        files_by_schema[schema].append(file)

    minimal_table = table.only(
        *(field.name for field in table.fields if field.default is None)
    )
    dfs = []
    for file_group in files_by_schema.values():
        raw_df = spark.read.parquet(*file_group)
        file_columns = _validate_columns(raw_df, minimal_table)
        dfs.append(
            raw_df.select(*(name for name in table.columns if name in file_columns))
        )
    return dfs or [create_empty_table(spark, table)]


def stream_parquet(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table's files in ``folder`` as a stream, with secrets hashed."""
    location = Location(spark, export_path(folder, table))
    static_df = spark.read.schema(table.ddl).parquet(location.uri)
    if files := static_df.inputFiles():
        _validate_columns(spark.read.parquet(files[0]), table)
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a folder or a glob, so match a single file with a glob.
    path = (
        location.uri if location.is_folder() else f"{folder}/{{{table.name}.parquet}}"
    )
    return _with_hashed_secrets(reader.parquet(path), table)


def create_empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    null_exprs = [
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _validate_columns(df: DataFrame, table: Table) -> set[str]:
    file_columns = {name.lower() for name in df.columns}
    missing = [
        field.name
        for field in table.fields
        if field.required and field.name not in file_columns
    ]
    if missing:
        raise SchemaError(
            f"{table.name} lacks the required column {', '.join(missing)}"
        )
    return file_columns


def _with_hashed_secrets(df: DataFrame, table: Table) -> DataFrame:
    return hash_secrets(df, *table.secrets) if table.secrets else df
