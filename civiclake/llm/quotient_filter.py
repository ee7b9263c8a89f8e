"""A counting quotient filter with vectorised construction and decoding.

The high bits of a fingerprint (the quotient) select its home slot, and only the low bits (the remainder) are stored.
Remainders with the same quotient form a sorted run that starts at the home slot or right after the previous run.
Three metadata bits per slot mark occupied quotients, run ends, and slots that hold counter digits.
Scanning the runs in order recovers the sorted fingerprints, so filters of any size can be merged losslessly.
"""

import struct
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from civiclake.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts

_MAX_LOAD_FACTOR = 0.9
_HEADER_FORMAT = "<BQ"


@dataclass(frozen=True)
class CountingQuotientFilter:
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_end: np.ndarray
    is_digit: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> Self:
        """Build a filter from a non-empty, ascending array of distinct fingerprints and their counts."""
        quotient_bits = min(
            int(len(fingerprints) / _MAX_LOAD_FACTOR).bit_length(), fingerprint_bits - 1
        )
        remainder_bits = fingerprint_bits - quotient_bits
        mask = (1 << remainder_bits) - 1
        quotients = fingerprints >> remainder_bits
        # A count of one needs no extra slot; larger counts are stored after the remainder as the digits of count - 1.
        n_digits = -(-np.frexp(counts - 1)[1].astype(np.int64) // remainder_bits)
        packed_offsets = lengths_to_offsets(1 + n_digits)[:-1]
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)

        slots = np.zeros(
            max(1 << quotient_bits, positions[-1] + n_digits[-1] + 1), np.int64
        )
        occupied, run_end, is_digit = np.zeros((3, len(slots)), bool)
        digit_positions = concat_ranges(positions + 1, n_digits)
        slots[positions] = fingerprints & mask
        slots[digit_positions] = (
            np.repeat(counts - 1, n_digits)
            >> remainder_bits * concat_ranges(0, n_digits)
            & mask
        )
        occupied[quotients] = is_digit[digit_positions] = True
        run_end[(positions + n_digits)[find_run_starts(quotients) - 1]] = True
        return cls(remainder_bits, slots, occupied, run_end, is_digit)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_end) + 1
        starts = np.maximum(quotients, np.append(0, ends[:-1]))
        used_slots = concat_ranges(starts, ends - starts)
        values = self.slots[used_slots]
        is_digit = self.is_digit[used_slots]
        entry_starts = np.flatnonzero(~is_digit)
        exponents = np.maximum(
            concat_ranges(-1, np.diff(entry_starts, append=len(used_slots))), 0
        )
        counts = np.add.reduceat(
            np.where(is_digit, values << self.remainder_bits * exponents, 1),
            entry_starts,
        )
        return (
            np.repeat(quotients, ends - starts)[entry_starts] << self.remainder_bits
            | values[entry_starts],
            counts,
        )

    def to_bytes(self) -> bytes:
        slot_bytes = self.slots.astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(
            slot_bytes, axis=1, count=self.remainder_bits, bitorder="little"
        )
        table = np.column_stack([self.occupied, self.run_end, self.is_digit, bits])
        return (
            struct.pack(_HEADER_FORMAT, self.remainder_bits, len(self.slots))
            + np.packbits(table).tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        remainder_bits, n_slots = struct.unpack_from(_HEADER_FORMAT, data)
        packed = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        table = np.zeros((n_slots, 3 + 64), bool)
        table[:, : 3 + remainder_bits] = np.unpackbits(
            packed, count=n_slots * (3 + remainder_bits)
        ).reshape(n_slots, -1)
        slots = np.packbits(table[:, 3:], bitorder="little").view("<i8")
        return cls(remainder_bits, slots, *table[:, :3].T)


def merge_entries(
    filters: Iterable[CountingQuotientFilter],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the entries of filters with the same fingerprint width, summing the counts per fingerprint."""
    fingerprints, counts = map(
        np.concatenate, zip(*(cqf.entries() for cqf in filters), strict=True)
    )
    # The stable sort detects the already sorted runs and merges them.
    order = np.argsort(fingerprints, kind="stable")
    starts = find_run_starts(fingerprints[order])
    return fingerprints[order[starts]], np.add.reduceat(counts[order], starts)
