"""Convert documents to sets of word shingles, globally ordered with the rarest first.

A shingle unique to one document cannot be in any intersection, so it only counts towards the set
size. A document with too many unique shingles cannot reach the similarity threshold with any other,
so all its shingles are pruned. In most corpora, this applies to most documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.llm.arrays import mix, lengths_to_offsets, expand_ranges, run_offsets
from tellerline.llm.blocks import (
    Block,
    aggregate_corpus_counts,
    map_blocks_with_counts,
    build_word_blocks,
)
from tellerline.llm.frames import identity, stage
from tellerline.scale.scratch import Pin, temporary_pins

# A shingle's sort key is the bit length of its document frequency, followed by this many hash bits.
_HASH_BITS = 57

_SHINGLE_SET_SCHEMA = (
    "identity struct<id: bigint, text_hash: bigint>, doc_id bigint, size bigint, "
    "shared array<bigint>, signature binary"
)


def shingle_sets(docs: DataFrame, width: int, percent: int, block_bytes: int) -> Pin:
    """Build each row's shingle set, with its ``identity``, ``doc_id``, ``row`` id and ``size``.

    ``row`` is unique. ``shared`` holds the ordered sort keys of shingles that also occur in other
    rows, or null if they are less than ``percent`` of the set. Rows with the same ``signature``
    meet that similarity threshold with each other and have the same overlap with any other row.
    The signature is null if even a row with the same size and shared shingles would not meet it.
    """
    keyed_docs = docs.select(
        "text", identity().alias("identity"), F.col("doc_id").cast("bigint")
    )
    with temporary_pins() as retain:
        blocks = build_word_blocks(keyed_docs, block_bytes)
        frequencies = aggregate_corpus_counts(
            blocks, partial(_count_document_frequencies, width=width)
        )
        build_sets = partial(_build_ordered_sets, width=width, percent=percent)
        sets = map_blocks_with_counts(
            blocks, [frequencies], build_sets, _SHINGLE_SET_SCHEMA
        )
        return retain(stage(sets.withColumn("row", F.monotonically_increasing_id())))


def _index_shingles(
    block: Block, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingle hashes and distinct (document, shingle) index pairs."""
    lengths = np.diff(block.offsets)
    starts, doc_indices = expand_ranges(
        block.offsets[:-1], np.maximum(lengths - width + 1, lengths > 0)
    )
    word_hashes = block.vocabulary[block.words]
    doc_lengths = lengths[doc_indices]
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes = mix(
            hashes, word_hashes.take(starts + step, mode="clip") * (step < doc_lengths)
        )
    distinct_hashes, shingle_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(doc_indices << 32 | shingle_indices)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return distinct_hashes, pairs >> 32, pairs & 0xFFFFFFFF


def _count_document_frequencies(
    block: Block, width: int
) -> tuple[np.ndarray, np.ndarray]:
    distinct_hashes, _, shingle_indices = _index_shingles(block, width)
    return distinct_hashes, np.bincount(shingle_indices)


def _build_ordered_sets(
    block: Block, counts: list[np.ndarray], width: int, percent: int
) -> pa.Table:
    distinct_hashes, doc_indices, shingle_indices = _index_shingles(block, width)
    frequencies = counts[0][shingle_indices]
    sizes = np.bincount(doc_indices, minlength=len(block.columns))
    shared_counts = np.bincount(doc_indices[frequencies > 1], minlength=len(sizes))
    is_candidate = (100 * shared_counts >= percent * sizes) & (sizes > 0)
    has_signature = is_candidate & (
        100 * shared_counts >= percent * (2 * sizes - shared_counts)
    )

    is_retained = (frequencies > 1) & is_candidate[doc_indices]
    bit_lengths = np.frexp(frequencies[is_retained])[1].astype(np.int64)
    hashes = (
        distinct_hashes[shingle_indices[is_retained]] >> (64 - _HASH_BITS)
    ).astype(np.int64)
    sort_keys = bit_lengths << _HASH_BITS | hashes
    sort_keys = sort_keys[np.lexsort([sort_keys, doc_indices[is_retained]])]
    offsets = lengths_to_offsets(shared_counts * is_candidate)
    signatures = [None] * len(sizes)
    for row in np.flatnonzero(has_signature):
        row_keys = sort_keys[offsets[row] : offsets[row + 1]]
        signatures[row] = xxhash.xxh3_128_digest(
            row_keys.tobytes(), seed=int(sizes[row])
        )
    return pa.table(
        {
            "identity": block.columns.field("identity"),
            "doc_id": block.columns.field("doc_id"),
            "size": sizes,
            "shared": pa.ListArray.from_arrays(
                offsets, sort_keys, mask=pa.array(~is_candidate)
            ),
            "signature": pa.array(signatures, pa.binary()),
        }
    )
