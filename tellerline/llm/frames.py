"""Column expressions and join helpers shared by the corpus operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.scale.joins import broadcast_if_small, lookup
from tellerline.scale.scratch import Pin, pin
from tellerline.session import overridden

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1
_BUCKETS_PER_PARTITION = 8
_MIN_BUCKET_FRACTION = 1 / 128

# By default, shuffle files remain until the JVM garbage-collects the plan that wrote them.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A row can be megabytes in size, so the Parquet writer must check its buffers every few rows.
_WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "2",
}


def stage(rows: DataFrame, /, **metrics: Column) -> Pin:
    """Checkpoint a DataFrame with arbitrarily wide rows and clean up its upstream shuffle files."""
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return pin(rows, _WIDE_ROW_WRITE_OPTIONS, **metrics)


def identity() -> Column:
    """Build the key that identifies and sorts documents: ``id`` (nulls last) and ``text_hash``."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return F.transform(F.array(value), func)[0]


def bucket_count(spark: SparkSession, total: int, per_bucket: int) -> int:
    """Choose a bucket count that fits ``total`` items at ``per_bucket`` and keeps tasks busy."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_buckets = total / (per_bucket * _MIN_BUCKET_FRACTION)
    buckets_for_parallelism = min(_BUCKETS_PER_PARTITION * num_partitions, max_buckets)
    return math.ceil(max(total / per_bucket, buckets_for_parallelism, 1))


def unique_column_name(rows: DataFrame, wanted: str) -> str:
    """Return ``wanted``, appending underscores as needed to avoid an existing column name."""
    existing_names = {name.lower() for name in rows.columns}
    while wanted in existing_names:
        wanted += "_"
    return wanted


def join_as_struct(
    rows: DataFrame, key: Column, lookup_df: DataFrame, size: int
) -> tuple[DataFrame, str]:
    """Left join ``rows`` on ``key`` to the first column of ``lookup_df``, which must be unique.

    Returns the joined DataFrame and the name of a new struct column that holds the remaining lookup
    columns, or null for unmatched rows. ``size`` is the size of ``lookup_df`` as an equivalent
    number of narrow rows. If it is small enough to broadcast, ``rows`` is not shuffled.
    """
    key_col = unique_column_name(rows, "finding_key")
    struct_col = unique_column_name(rows, "finding")
    lookup_key, *value_cols = lookup_df.columns
    packed = lookup_df.select(
        F.col(lookup_key).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    joined = lookup(
        rows.withColumn(key_col, key), broadcast_if_small(packed, size), key_col
    )
    return joined.drop(key_col), struct_col


def dropped_documents(decisions: DataFrame) -> Pin:
    """Checkpoint each ``identity`` that has at least one row where ``kept`` is false."""
    keep_flags = decisions.groupBy("identity").agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    dropped = keep_flags.filter(~F.col("all_stay")).select("identity", "one_stays")
    return stage(dropped, repeated=F.count_if("one_stays"))


def exclude_documents(docs: DataFrame, dropped: Pin) -> DataFrame:
    """Filter out the rows identified by ``dropped_documents``, preserving all columns."""
    joined, match_col = join_as_struct(docs, identity(), dropped.frame, dropped.rows)
    retained = joined.filter(F.col(match_col).isNull())
    if dropped["repeated"]:
        duplicates = joined.filter(F.col(match_col)["one_stays"])
        retained = retained.unionByName(duplicates.dropDuplicates(["doc_id", "text"]))
    return retained.drop(match_col)
