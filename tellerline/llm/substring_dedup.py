"""Exact substring deduplication using super-k-mer partitioning.

The *minimiser* of a word window is its short n-gram with the lowest hash. Equal windows always
share a minimiser, and adjacent windows usually do. Each run of windows with the same minimiser, a
*super-k-mer*, is shuffled to that minimiser's bucket as one compressed string, so a word is
shuffled about three times rather than once per window. Each bucket sorts its windows to count them.
Hashes are used only for partitioning and sorting: equality is checked on the words themselves.

A passage shared by many documents would skew a bucket. To prevent this, strings are deduplicated
before the shuffle and again as a bucket fills, and windows with hot minimisers are partitioned by
their own hash. A passage deduplicated before the shuffle produces one span regardless of length.
Hot minimisers and the compression dictionary come from samples, which affect partition balance and
shuffle size but never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.llm.arrays import (
    search_sorted_keys,
    from_binary,
    hash_words,
    mix,
    expand_ranges,
    run_offsets,
    sliding_window_reduce,
    split_words,
    text_slices,
)
from tellerline.llm.frames import SPACE, WORD, bucket_count, identity
from tellerline.llm.spans import remove_spans, merged_spans

_SLICE_BYTES = 2 << 20
_MINIMISER_WORDS = 4

# Expected sample count of a hot minimiser. The list of hot minimisers is capped at 8 MB.
_SAMPLE_HITS = 16
_MAX_HOT_MINIMISERS = 1_000_000
_BYTES_PER_RUN = 100

_DICTIONARY_BYTES = 32 << 10
_DICTIONARY_SAMPLES = 2_000
_DICTIONARY_SAMPLE_BYTES = 400
_ZSTD_FRAME_FORMAT = zstandard.FORMAT_ZSTD1_MAGICLESS

_SPAN_COLUMNS = ["identity", "start", "stop"]
_SPAN_SCHEMA = "identity struct<id: bigint, text_hash: bigint>, start int, stop int"
_SUPER_KMER_SCHEMA = f"{_SPAN_SCHEMA}, bucket bigint, repeated boolean, packed binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Remove from each ``text`` all words covered by a window that occurs more than once.

    A window is ``window`` consecutive words of one document, compared exactly but ignoring the
    whitespace between them. Duplicates are detected on the original input, and all occurrences are
    removed, including the first and repeats within a document. Each word is removed with its
    trailing whitespace. ``removed`` lists the removed spans, and ``n_removed`` counts their words.

    All rows are returned. Texts that are null or shorter than a window are unchanged, and fully
    removed texts become empty. Duplicate rows are treated like any other duplicates. Each bucket
    receives the windows from about ``bucket_bytes`` of text.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = docs.select(identity().alias("identity"), "text")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = bucket_count(docs.sparkSession, total_bytes, bucket_bytes)
    plan = _PartitionPlan(
        window, num_buckets, 4 * bucket_bytes, _train_compression_dictionary(texts)
    )
    plan = replace(
        plan,
        hot=_find_hot_minimisers(
            texts, plan, total_bytes // num_buckets // _BYTES_PER_RUN
        ),
    )

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return plan.count(batches)

    # Row order determines which copy of a string is shuffled, so sort for deterministic retries.
    super_kmers = texts.sortWithinPartitions("identity").mapInArrow(
        plan.scatter, _SUPER_KMER_SCHEMA
    )
    spans = merged_spans(
        super_kmers.groupBy("bucket").applyInArrow(find_duplicate_spans, _SPAN_SCHEMA)
    )
    segments = F.regexp_extract_all("text", F.lit(f"(?:^{SPACE}++)?{WORD}{SPACE}*"), 0)
    return remove_spans(docs, spans, segments, "")


@dataclass(frozen=True)
class _PartitionPlan:
    """Partitioning and compression settings shared by the map and reduce tasks."""

    window: int
    buckets: int
    fold_bytes: int
    dictionary: bytes
    hot: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    def runs(self, words: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each super-k-mer's document index, start, exclusive stop and partition key."""
        vocabulary, word_ids = hash_words(words)
        hashes = vocabulary[word_ids]
        ngram_size = min(_MINIMISER_WORDS, self.window)
        starts, doc_indices = _find_window_starts(offsets, self.window)
        partition_keys = sliding_window_reduce(
            sliding_window_reduce(hashes, ngram_size, mix),
            self.window - ngram_size + 1,
            np.minimum,
        )[starts]
        if (is_hot := search_sorted_keys(self.hot, partition_keys)[0]).any():
            partition_keys[is_hot] = sliding_window_reduce(hashes, self.window, mix)[
                starts[is_hot]
            ]
        boundaries = run_offsets(doc_indices, partition_keys)
        first, last = boundaries[:-1], boundaries[1:] - 1
        return (
            doc_indices[first],
            starts[first],
            starts[last] + self.window,
            partition_keys[first],
        )

    def minimisers(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the minimiser of each super-k-mer."""
        for docs in _slice_batches(batches):
            *_, partition_keys = self.runs(*split_words(docs["text"]))
            yield pa.record_batch({"minimiser": partition_keys.view(np.int64)})

    def scatter(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the documents' compressed super-k-mers with their bucket assignments."""
        params = zstandard.ZstdCompressionParameters.from_level(
            1, format=_ZSTD_FRAME_FORMAT
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=self._dictionary(), compression_params=params
        )
        for docs in _slice_batches(batches):
            words, offsets = split_words(docs["text"])
            doc_indices, starts, stops, partition_keys = self.runs(words, offsets)
            delimited_words = pc.binary_join_element_wise(
                words.cast(pa.string()), "", " "
            )
            data, byte_offsets = from_binary(delimited_words, np.uint8)
            text, byte_ranges = data.tobytes(), zip(
                byte_offsets[starts].tolist(), (byte_offsets[stops] - 1).tolist()
            )
            compressed = [
                compressor.compress(text[start:stop]) for start, stop in byte_ranges
            ]
            super_kmers = {
                "identity": docs["identity"].take(doc_indices),
                "start": (starts - offsets[doc_indices]).astype(np.int32),
                "stop": (stops - offsets[doc_indices]).astype(np.int32),
                "bucket": (partition_keys % self.buckets).astype(np.int64),
                "repeated": np.zeros(len(doc_indices), bool),
                "packed": pa.array(compressed, pa.binary()),
            }
            yield _merge_resolved_runs(
                self._folded(pa.record_batch(super_kmers)), doc_indices
            )

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the word spans covered by duplicate windows in one bucket."""
        buffer = []
        buffer_bytes = 0
        limit = self.fold_bytes
        for batch in batches:
            resolved, pending = _split_resolved_spans(batch)
            yield resolved
            buffer = [*buffer, pending]
            buffer_bytes = buffer_bytes + pending.nbytes
            if buffer_bytes > limit:
                resolved, pending = _split_resolved_spans(
                    self._folded(pa.concat_batches(buffer))
                )
                yield resolved
                buffer = [pending]
                buffer_bytes = pending.nbytes
                limit = max(limit, 2 * pending.nbytes)
        resolved, distinct = _split_resolved_spans(
            self._folded(pa.concat_batches(buffer))
        )
        yield resolved
        yield pa.record_batch(self._repeated_spans(distinct), schema=resolved.schema)

    def _folded(self, super_kmers: pa.RecordBatch) -> pa.RecordBatch:
        """Flag duplicate strings as ``repeated`` and keep the payload only in the first copy.

        The other copies are already resolved, so they can pass through any bucket.
        """
        payload_ids = super_kmers["packed"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            payload_ids, return_index=True, return_counts=True
        )
        is_first = first_indices[payload_ids] == np.arange(len(payload_ids))
        key_parts = [
            super_kmers["identity"].field("id"),
            super_kmers["start"].cast(pa.int64()),
        ]
        rehashed_buckets = (
            mix(*(part.to_numpy().view(np.uint64) for part in key_parts)) % self.buckets
        )
        columns = dict(zip(super_kmers.column_names, super_kmers.columns))
        columns["bucket"] = pc.if_else(
            is_first, columns["bucket"], rehashed_buckets.view(np.int64)
        )
        columns["repeated"] = pc.or_(columns["repeated"], counts[payload_ids] > 1)
        columns["packed"] = pc.if_else(is_first, columns["packed"], None)
        return pa.record_batch(columns, schema=super_kmers.schema)

    def _repeated_spans(self, distinct: pa.RecordBatch) -> dict:
        """Return span columns for the runs of duplicate windows in distinct super-k-mers."""
        decompressor = zstandard.ZstdDecompressor(
            dict_data=self._dictionary(), format=_ZSTD_FRAME_FORMAT
        )
        strings = map(
            decompressor.decompress, distinct["packed"].to_numpy(zero_copy_only=False)
        )
        words, offsets = split_words(
            pa.array(list(strings), pa.binary()).view(pa.string())
        )
        starts, row_indices = _find_window_starts(offsets, self.window)
        is_duplicate = distinct["repeated"].to_numpy(zero_copy_only=False)[row_indices]
        is_duplicate |= _flag_duplicate_windows(
            words.dictionary_encode().indices.to_numpy(), starts, self.window
        )

        starts = starts[is_duplicate]
        row_indices = row_indices[is_duplicate]
        starts += distinct["start"].to_numpy()[row_indices] - offsets[row_indices]
        boundaries = run_offsets(row_indices, starts - np.arange(len(starts)))
        first, last = boundaries[:-1], boundaries[1:] - 1
        return {
            "identity": distinct["identity"].take(row_indices[first]),
            "start": starts[first],
            "stop": starts[last] + self.window,
        }

    def _dictionary(self) -> zstandard.ZstdCompressionDict:
        return zstandard.ZstdCompressionDict(self.dictionary)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in text_slices(batch["text"], _SLICE_BYTES)
        )


def _split_resolved_spans(
    super_kmers: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a batch into resolved spans and pending rows that still have a payload."""
    is_pending = super_kmers["packed"].is_valid()
    return super_kmers.select(_SPAN_COLUMNS).filter(
        pc.invert(is_pending)
    ), super_kmers.filter(is_pending)


def _merge_resolved_runs(
    super_kmers: pa.RecordBatch, doc_indices: np.ndarray
) -> pa.RecordBatch:
    """Merge consecutive resolved rows. The batch must hold all rows of each document, in order."""
    is_pending = super_kmers["packed"].is_valid().to_numpy(zero_copy_only=False)
    boundaries = run_offsets(
        doc_indices, np.where(is_pending, np.arange(len(doc_indices)), -1)
    )
    stop_field_index = super_kmers.schema.get_field_index("stop")
    merged = super_kmers.take(boundaries[:-1])
    return merged.set_column(
        stop_field_index, "stop", super_kmers["stop"].take(boundaries[1:] - 1)
    )


def _find_window_starts(
    offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start in the flattened word array and the index of its text."""
    return expand_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))


def _flag_duplicate_windows(
    words: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Flag duplicate windows of word ids by sorting on hash, then comparing ties word for word."""
    hashes = sliding_window_reduce(words.astype(np.uint64), window, mix)[starts]
    order = np.argsort(hashes)
    run_lengths = np.diff(run_offsets(hashes[order]))
    candidates = order[np.repeat(run_lengths > 1, run_lengths)]

    is_duplicate = np.zeros(len(starts), bool)
    if len(candidates):
        candidate_windows = np.lib.stride_tricks.sliding_window_view(words, window)[
            starts[candidates]
        ]
        keys = candidate_windows.view(f"V{window * words.itemsize}").ravel()
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_duplicate[candidates] = counts[inverse] > 1
    return is_duplicate


def _find_hot_minimisers(
    texts: DataFrame, plan: _PartitionPlan, runs_per_bucket: int
) -> np.ndarray:
    """Return sorted minimisers estimated to have at least ``runs_per_bucket`` super-k-mers each."""
    sample = texts.sample(_SAMPLE_HITS / max(runs_per_bucket, _SAMPLE_HITS), seed=0)
    counts = (
        sample.mapInArrow(plan.minimisers, "minimiser bigint")
        .groupBy("minimiser")
        .count()
    )
    hot_counts = counts.filter(F.col("count") >= _SAMPLE_HITS).orderBy(F.desc("count"))
    hot_minimisers = hot_counts.limit(_MAX_HOT_MINIMISERS).select("minimiser").toArrow()
    return np.sort(hot_minimisers["minimiser"].to_numpy().view(np.uint64))


def _train_compression_dictionary(texts: DataFrame) -> bytes:
    """Train a zstd dictionary for short strings. Return empty bytes if there is too little text."""
    prefix = F.substring(F.col("text").cast("binary"), 1, _DICTIONARY_SAMPLE_BYTES)
    rows = texts.filter(F.col("text") != "").select(prefix).take(_DICTIONARY_SAMPLES)
    samples = [b" ".join(bytes(row[0]).split()) for row in rows]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=64, d=6, level=1
        )
    except zstandard.ZstdError:
        return b""
    return dictionary.as_bytes()
