"""A counting quotient filter with bulk build, merge and read operations.

The high bits of a fingerprint, its *quotient*, select a home slot, and only the *remainder* is
stored. Remainders with the same quotient form a sorted run, which starts at the home slot unless
earlier runs shift it right. A count above one is stored in the slot after its remainder. Three
bitmaps mark home slots, run ends and count slots, so every fingerprint can be fully reconstructed
and filters of any size merge losslessly (Pandey, Bender, Johnson and Patro, "A
general-purpose counting filter", 2017).
"""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tellerline.llm.arrays import lengths_to_offsets, expand_ranges, run_offsets

# Fingerprint bits, remainder bits, bytes per slot and number of slots.
_HEADER_FORMAT = "<BBBI"


@dataclass(frozen=True)
class QuotientFilter:
    """A counting quotient filter for fingerprints that are ``bits`` wide."""

    bits: int
    remainder_bits: int
    slots: np.ndarray
    is_home: np.ndarray
    ends_run: np.ndarray
    is_count: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        """Build a filter from sorted fingerprints, summing the counts of duplicates."""
        first_indices = run_offsets(fingerprints)[:-1]
        fingerprints = fingerprints[first_indices]
        counts = np.add.reduceat(counts, first_indices)
        has_count_slot = counts > 1
        packed_offsets = lengths_to_offsets(1 + has_count_slot)
        quotient_bits = min(max(int(packed_offsets[-1]).bit_length(), 1), bits)
        remainder_bits = bits - quotient_bits

        quotients = (fingerprints >> remainder_bits).astype(np.int64)
        positions = packed_offsets[:-1] + np.maximum.accumulate(
            quotients - packed_offsets[:-1]
        )
        last_positions = positions + has_count_slot
        num_slots = max(1 << quotient_bits, int(last_positions.max(initial=0)) + 1)
        slots = np.zeros(num_slots, np.uint64)
        slots[positions] = fingerprints & np.uint64((1 << remainder_bits) - 1)
        slots[last_positions[has_count_slot]] = counts[has_count_slot]

        is_home, ends_run, is_count = np.zeros((3, num_slots), bool)
        is_home[quotients] = True
        ends_run[last_positions[run_offsets(quotients)[1:] - 1]] = True
        is_count[last_positions[has_count_slot]] = True
        return cls(bits, remainder_bits, slots, is_home, ends_run, is_count)

    @classmethod
    def merged(cls, filters: Iterable[QuotientFilter], bits: int) -> QuotientFilter:
        """Merge filters, summing counts. Each is already sorted, so the sort only merges runs."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        order = np.argsort(fingerprints, kind="stable")
        return cls.of(fingerprints[order], counts[order], bits)

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        """Deserialise a filter written by ``to_bytes``."""
        bits, remainder_bits, slot_bytes, num_slots = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        slots = np.zeros((num_slots, 8), np.uint8)
        slots[:, :slot_bytes] = body[: num_slots * slot_bytes].reshape(
            num_slots, slot_bytes
        )
        bitmaps = (
            np.unpackbits(body[num_slots * slot_bytes :], count=3 * num_slots)
            .view(bool)
            .reshape(3, num_slots)
        )
        return cls(bits, remainder_bits, slots.view("<u8").ravel(), *bitmaps)

    def to_bytes(self) -> bytes:
        """Serialise the filter using the minimum number of bytes per slot."""
        slot_bytes = -(-int(self.slots.max()).bit_length() // 8)
        header = struct.pack(
            _HEADER_FORMAT, self.bits, self.remainder_bits, slot_bytes, len(self.slots)
        )
        slots = self.slots.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :slot_bytes]
        bitmaps = np.packbits([self.is_home, self.ends_run, self.is_count])
        return header + slots.tobytes() + bitmaps.tobytes()

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct fingerprints and their counts."""
        quotients = np.flatnonzero(self.is_home)
        stops = np.flatnonzero(self.ends_run) + 1
        starts = np.maximum(quotients, np.append(0, stops)[:-1])
        positions, run_indices = expand_ranges(starts, stops - starts)
        is_count = self.is_count[positions]
        values = self.slots[positions]
        fingerprints = (
            quotients[run_indices].astype(np.uint64) << self.remainder_bits | values
        )
        counts = np.where(np.roll(is_count, -1), np.roll(values, -1), 1)
        return fingerprints[~is_count], counts[~is_count].astype(np.int64)
