"""NumPy and Arrow helpers for code that runs on executors.

A *ragged* array is a flat array plus ``offsets``: row i is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Two odd multipliers from the SplitMix64 generator.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split texts into slices that exceed ``target_bytes`` by less than their last text's size."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    boundaries = run_offsets(starts // target_bytes).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words as a ragged array."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), lengths_to_offsets(
        words.value_lengths().fill_null(0).to_numpy()
    )


def hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the distinct words, and each input word's index into them."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes, encoded.indices.to_numpy()


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive 64-bit hashes."""
    mixed = first * _GOLDEN_RATIO_MULTIPLIER
    mixed += second
    mixed ^= mixed >> 31
    mixed *= _SPLITMIX_MULTIPLIER
    return mixed


def sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each window of ``width`` values by doubling. A value may be combined twice."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the ranges, and the range index of each value."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
        range_ids,
    )


def search_sorted_keys(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values found in ``sorted_keys``, and the key index of each match."""
    indices = np.searchsorted(sorted_keys, values)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == values[found]
    return found, indices[found]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize a ragged array to one binary value per row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize binary or string values to a ragged array. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[column.offset :][
        : len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
