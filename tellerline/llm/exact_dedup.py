"""Exact text deduplication with counting quotient filters.

Each partition counts its text fingerprints in one filter per fingerprint range, and the filters are
then merged by range. This shuffles only a few bytes per distinct text, and any number of copies
occupy two slots. A fingerprint with a count of one guarantees that its text is unique. Only the
remaining candidates are shuffled and compared byte for byte, so a fingerprint collision costs time
but never causes a false match.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.llm.arrays import run_offsets
from tellerline.llm.frames import (
    SPACE,
    bucket_count,
    dropped_documents,
    identity,
    stage,
    exclude_documents,
)
from tellerline.llm.quotient_filter import QuotientFilter
from tellerline.scale.joins import broadcast_if_small, lookup
from tellerline.scale.scratch import Pin, temporary_pins

Normaliser = Callable[[Column], Column]

# Maximum fingerprints that a task buffers before building filters, or expects in one range.
_BLOOM_FILTER_ITEMS = 1 << 20


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace (space and U+0009 to U+000D) from the text."""
    return F.regexp_replace(text, f"{SPACE}+", "")


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_white_space,
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Group rows with identical normalised text, treating null text as empty.

    Each group keeps the row with the longest original text in code points, breaking ties by lowest
    id. Fully identical rows all count towards the group size, but at most one is kept. Returns one
    row per input row with its ``doc_id``, the ``keep_id`` of the retained row, ``group_size``, a
    ``kept`` flag, and the ``text_sha256`` of its normalised text.
    """
    with temporary_pins() as retain:
        return retain(
            stage(_flag_duplicates(docs, normalise, fingerprint_bits).drop("identity"))
        ).frame


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_white_space,
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Deduplicate documents by the rules of ``find_exact_duplicates``, preserving all columns."""
    with temporary_pins() as retain:
        dropped = retain(
            dropped_documents(_flag_duplicates(docs, normalise, fingerprint_bits))
        )
    return exclude_documents(docs, dropped)


def _flag_duplicates(
    docs: DataFrame, normalise: Normaliser, fingerprint_bits: int
) -> DataFrame:
    if not 1 <= fingerprint_bits <= 64:
        raise ValueError("A fingerprint has from 1 to 64 bits")
    texts = docs.select(
        identity().alias("identity"), "doc_id", F.nvl("text", F.lit("")).alias("text")
    )
    normalised_text = F.nvl(normalise(F.col("text")), F.lit(""))
    hashed = texts.select(
        "identity", "doc_id", F.sha2(normalised_text, 256).alias("text_sha256")
    )
    fingerprint = F.shiftrightunsigned(F.xxhash64("text_sha256"), 64 - fingerprint_bits)
    fingerprints = stage(hashed.withColumn("fingerprint", fingerprint))

    duplicates = stage(
        _find_duplicate_fingerprints(fingerprints, fingerprint_bits),
        texts=F.sum("count"),
    )
    duplicate_keys = broadcast_if_small(
        duplicates.frame.select("fingerprint"), duplicates.rows
    )
    unique_docs = lookup(
        fingerprints.frame, duplicate_keys, "fingerprint", "left_anti"
    ).selectExpr(
        "identity",
        "doc_id",
        "doc_id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "text_sha256",
    )
    candidate_keys = lookup(
        fingerprints.frame, duplicate_keys, "fingerprint", "left_semi"
    ).select("identity")
    candidate_keys = broadcast_if_small(
        candidate_keys.distinct(), duplicates["texts"] or 0
    )
    candidates = lookup(texts, candidate_keys, "identity", "left_semi")
    return unique_docs.unionByName(_verify_duplicates(candidates, normalised_text))


def _find_duplicate_fingerprints(
    fingerprint_pin: Pin, fingerprint_bits: int
) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once, with its ``count``."""
    num_ranges = bucket_count(
        fingerprint_pin.frame.sparkSession, fingerprint_pin.rows, _BLOOM_FILTER_ITEMS
    )
    range_bits = min(max(math.ceil(math.log2(num_ranges)), 1), fingerprint_bits)
    suffix_bits = fingerprint_bits - range_bits

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints in _sorted_runs(batches):
            range_ids, suffixes = np.divmod(fingerprints, np.uint64(1 << suffix_bits))
            starts = run_offsets(range_ids)[:-1]
            filters = [
                QuotientFilter.of(
                    part, np.ones(len(part), np.int64), suffix_bits
                ).to_bytes()
                for part in np.split(suffixes, starts[1:])
            ]
            yield pa.record_batch(
                {"range": range_ids[starts].astype(np.int64), "filter": filters}
            )

    def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc, range_start = [], 0
        for batch in batches:
            batch_filters = map(QuotientFilter.from_bytes, batch["filter"].to_pylist())
            acc = [QuotientFilter.merged([*acc, *batch_filters], suffix_bits)]
            range_start = batch["range"][0].as_py() << suffix_bits
        suffixes, counts = acc[0].items()
        fingerprints = (suffixes[counts > 1] | np.uint64(range_start)).view(np.int64)
        yield pa.record_batch(
            {"fingerprint": fingerprints, "count": counts[counts > 1]}
        )

    filters = fingerprint_pin.frame.select("fingerprint").mapInArrow(
        build_filters, "range bigint, filter binary"
    )
    return filters.groupBy("range").applyInArrow(
        merge_filters, "fingerprint bigint, count bigint"
    )


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints in as few sorted arrays as the buffer limit allows."""
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        num_buffered += len(batch)
        if num_buffered >= _BLOOM_FILTER_ITEMS:
            yield np.sort(np.concatenate(buffer))
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.sort(np.concatenate(buffer))


def _verify_duplicates(candidates: DataFrame, normalised_text: Column) -> DataFrame:
    """Flag duplicates by their normalised bytes. Copies are combined map-side before grouping."""
    sort_key = F.struct(
        (-F.length("text")).alias("shortness"),
        "identity",
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
    )
    staged = stage(
        candidates.select(
            normalised_text.cast("binary").alias("bytes"), sort_key.alias("merit")
        )
    ).frame
    groups = staged.groupBy("bytes").agg(
        F.min("merit").alias("best"), F.count("*").alias("group_size")
    )
    return lookup(staged, groups, "bytes", "inner").select(
        "merit.identity",
        "merit.doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("merit.row") == F.col("best.row")).alias("kept"),
        F.sha2("bytes", 256).alias("text_sha256"),
    )
