"""Compute corpus-wide n-gram counts and join them back to blocks of documents.

The corpus is read once and stored as blocks of hashed words. Each block sends its distinct n-grams
and their local counts to hash-partitioned shards. Each shard sums the counts and returns the totals
in request order, so responses need no keys. Pre-aggregating within blocks keeps very frequent
words from skewing the shards. With very many blocks, requests are first merged within groups of
blocks (*cohorts*), which limits how many partial counts one task receives for an n-gram. The count
table stays distributed, so it has no size limit.

Words and n-grams are identified by 64-bit hashes. With a trillion distinct values, about one in
twenty million shares its count with another because of a hash collision.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.llm.arrays import (
    from_binary,
    hash_words,
    lengths_to_offsets,
    run_offsets,
    split_words,
    text_slices,
    to_binary,
)
from tellerline.llm.frames import bucket_count, stage
from tellerline.scale.joins import union_all
from tellerline.scale.scratch import Pin

# Bytes of text per block. A task needs about 50x this much memory. Larger blocks shuffle less.
BLOCK_BYTES = 2 << 20

_WORDS_PER_SHARD = 1_000_000
_ASKERS_PER_TASK = 100_000
_INDEX_BYTES = 4

# Most counts fit in one byte. Counts at or above this value are also stored at full width.
_LARGE_COUNT = 255

_COUNT_REQUEST_SCHEMA = (
    "shard bigint, block bigint, keys binary, small binary, large binary"
)
_COUNT_RESPONSE_SCHEMA = (
    "shard bigint, block bigint, small binary, large binary, total bigint, known bigint"
)


@dataclass(frozen=True)
class Block:
    """A batch of documents, with their non-text ``columns`` and their words as a ragged array.

    ``words`` are indices into ``vocabulary``, which holds the hash of each distinct word.
    """

    columns: pa.StructArray
    vocabulary: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, columns: pa.StructArray) -> Block:
        """Build a block from texts, lowercasing ASCII letters."""
        words, offsets = split_words(pc.ascii_lower(texts))
        return cls(columns, *hash_words(words), offsets)

    @classmethod
    def from_row(cls, rows: pa.RecordBatch | pa.Table, row_index: int) -> Block:
        """Deserialize the block stored at ``row_index``."""

        def read_array(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(rows[name][row_index].as_py(), dtype)

        words = (
            read_array("words", np.uint8)
            .reshape(_INDEX_BYTES, -1)
            .T.ravel()
            .view(np.int32)
        )
        vocabulary = read_array("vocabulary", np.uint64)
        offsets = read_array("offsets", np.int64)
        return cls(rows["columns"][row_index].values, vocabulary, words, offsets)

    def to_row(self) -> pa.RecordBatch:
        """Serialize to one row, byte-shuffling word indices so their high bytes compress well."""
        return pa.record_batch(
            {
                "columns": pa.ListArray.from_arrays(
                    [0, len(self.columns)], self.columns
                ),
                "vocabulary": [self.vocabulary.tobytes()],
                "words": [
                    self.words.view(np.uint8).reshape(-1, _INDEX_BYTES).T.tobytes()
                ],
                "offsets": [self.offsets.tobytes()],
                "size": [len(self.words) + len(self.columns)],
            }
        )


def build_word_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Pin:
    """Store the ``text`` of all rows in numbered blocks, along with their other columns."""
    df = docs.select("text", F.struct(*docs.drop("text").columns).alias("columns"))

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], block_bytes):
                yield Block.of(
                    batch["text"][row_slice], batch["columns"][row_slice]
                ).to_row()

    columns_ddl = f"columns array<{df.schema['columns'].dataType.simpleString()}>"
    schema = (
        f"{columns_ddl}, vocabulary binary, words binary, offsets binary, size bigint"
    )
    blocks = df.mapInArrow(to_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    return stage(blocks, size=F.sum("size"))


def aggregate_corpus_counts(
    blocks: Pin, count_fn: Callable[[Block], tuple[np.ndarray, np.ndarray]]
) -> Pin:
    """Sum per-block counts. ``count_fn`` returns a block's sorted distinct hashes and their counts.

    Pass the result to ``map_blocks_with_counts``. Its ``total`` metric is the sum of all counts,
    and ``known`` is the number of hashes with a nonzero count.
    """
    num_shards = bucket_count(
        blocks.frame.sparkSession, blocks["size"] or 0, _WORDS_PER_SHARD
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"]):
                keys, counts = count_fn(Block.from_row(batch, row_index))
                shard_ids = ((keys >> 32) * num_shards >> 32).astype(np.int64)
                offsets = run_offsets(shard_ids)
                yield pa.record_batch(
                    {
                        "shard": shard_ids[offsets[:-1]],
                        "block": pa.repeat(block_id, len(offsets) - 1),
                        "keys": to_binary(keys, offsets),
                        **_pack_counts(counts, offsets),
                    }
                )

    responses = _resolve_count_requests(
        blocks.frame.mapInArrow(build_requests, _COUNT_REQUEST_SCHEMA), blocks.rows
    )
    return stage(
        responses, **{name: F.nvl(F.sum(name), F.lit(0)) for name in ("total", "known")}
    )


def map_blocks_with_counts(
    blocks: Pin,
    counts: Sequence[Pin],
    map_fn: Callable[[Block, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each block and its keys' corpus-wide totals from each of ``counts``."""
    count_indices = range(len(counts))
    responses = union_all(
        counts[i].frame.drop("total", "known").withColumn("kind", F.lit(i))
        for i in count_indices
    )

    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        ordered = block_responses.sort_by("shard")
        totals = [
            _unpack_counts(ordered.filter(pc.equal(ordered["kind"], i)))
            for i in count_indices
        ]
        return map_fn(Block.from_row(block, 0), totals)

    cogrouped = blocks.frame.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(process_block, schema)


def _resolve_count_requests(requests_df: DataFrame, num_requesters: int) -> DataFrame:
    """Return the totals for each request, using tree aggregation if there are many requesters."""

    def resolve_shard(requests: pa.Table) -> pa.Table:
        _, inverse, totals = _sum_counts_by_key(requests)
        return _build_count_responses(
            requests, totals[inverse], totals.sum(), np.count_nonzero(totals)
        )

    if num_requesters <= _ASKERS_PER_TASK:
        return requests_df.groupBy("shard").applyInArrow(
            resolve_shard, _COUNT_RESPONSE_SCHEMA
        )

    def merge_requests(requests: pa.Table) -> pa.Table:
        keys, _, totals = _sum_counts_by_key(requests)
        group_key = {"shard": requests["shard"][:1], "block": requests["cohort"][:1]}
        offsets = lengths_to_offsets([len(keys)])
        return pa.table(
            {
                **group_key,
                "keys": to_binary(keys, offsets),
                **_pack_counts(totals, offsets),
            }
        )

    def split_response(requests: pa.Table, response: pa.Table) -> pa.Table:
        _, inverse, _ = _sum_counts_by_key(requests)
        metrics = (response[name][0].as_py() for name in ("total", "known"))
        return _build_count_responses(
            requests, _unpack_counts(response)[inverse], *metrics
        )

    num_cohorts = math.ceil(num_requesters / _ASKERS_PER_TASK)
    salted = stage(
        requests_df.withColumn(
            "cohort", F.pmod(F.xxhash64("block"), F.lit(num_cohorts))
        )
    )
    merged = salted.frame.groupBy("shard", "cohort").applyInArrow(
        merge_requests, _COUNT_REQUEST_SCHEMA
    )
    responses = stage(_resolve_count_requests(merged, num_cohorts)).frame.groupBy(
        "shard", "block"
    )
    return (
        salted.frame.groupBy("shard", "cohort")
        .cogroup(responses)
        .applyInArrow(split_response, _COUNT_RESPONSE_SCHEMA)
    )


def _sum_counts_by_key(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each input key's index into them, and the total count per key."""
    keys, inverse = np.unique(
        from_binary(requests["keys"], np.uint64)[0], return_inverse=True
    )
    return (
        keys,
        inverse,
        np.bincount(inverse, _unpack_counts(requests)).astype(np.int64),
    )


def _build_count_responses(
    requests: pa.Table, counts: np.ndarray, total: int, known: int
) -> pa.Table:
    """Split the counts into one response per request. Only the first holds the shard's metrics."""
    offsets = (
        lengths_to_offsets(pc.binary_length(requests["keys"]).to_numpy())
        // counts.itemsize
    )
    is_first = (np.arange(len(requests)) == 0).astype(np.int64)
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            **_pack_counts(counts, offsets),
            "total": is_first * total,
            "known": is_first * known,
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode ragged counts as the columns ``small`` (uint8) and ``large`` (int64 overflow)."""
    overflow = np.flatnonzero(counts >= _LARGE_COUNT)
    return {
        "small": to_binary(np.minimum(counts, _LARGE_COUNT).astype(np.uint8), offsets),
        "large": to_binary(
            counts[overflow].astype(np.int64), np.searchsorted(overflow, offsets)
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    """Decode the ``small`` and ``large`` columns into a flat array of counts."""
    counts = from_binary(rows["small"], np.uint8)[0].astype(np.int64)
    counts[counts == _LARGE_COUNT] = from_binary(rows["large"], np.int64)[0]
    return counts
