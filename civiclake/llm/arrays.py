"""NumPy views of Arrow batches, and array utilities shared across tasks.

A batch of texts is represented as one byte array plus the offsets at which each text starts and ends.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def flatten(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and zero-based offsets of a binary array. The array must not contain nulls."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``items``, with one value per pair of adjacent offsets."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * items.itemsize).cast(
        pa.int32()
    )
    data = pa.py_buffer(np.ascontiguousarray(items).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_bytes`` bytes each, without splitting any text."""
    starts = flatten(texts)[1][:-1]
    for start, end in pairwise(
        [*find_run_starts(starts // target_bytes).tolist(), len(texts)]
    ):
        yield slice(start, end)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


class Groups:
    """A group-by over an array, with distinct keys in ascending order and per-group reductions."""

    def __init__(self, values: np.ndarray):
        self._order = np.argsort(values)
        sorted_values = values[self._order]
        self._starts = find_run_starts(sorted_values)
        self.keys = sorted_values[self._starts]
        self.sizes = np.diff(self._starts, append=len(values))

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values[self._order], self._starts)

    def differ(self, values: np.ndarray) -> np.ndarray:
        """Check whether each group contains more than one distinct value."""
        grouped_values = values[self._order]
        return np.minimum.reduceat(grouped_values, self._starts) != np.maximum.reduceat(
            grouped_values, self._starts
        )

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Map each group's value back to its items, in their original order."""
        item_values = np.empty(
            (len(self._order), *group_values.shape[1:]), group_values.dtype
        )
        item_values[self._order] = np.repeat(group_values, self.sizes, axis=0)
        return item_values

    def members(self, group_indices: np.ndarray) -> np.ndarray:
        """Return the item indices of the given groups, concatenated group by group."""
        return self._order[
            concat_ranges(self._starts[group_indices], self.sizes[group_indices])
        ]


def records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array from one column per field of ``dtype``."""
    packed = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        packed[name] = column
    return packed


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(
    uint64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute 64-bit hashes of non-empty byte spans in a ``sliding_uint64`` view."""
    hashes = mix(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_spans] - 1) // 8
    block_offsets = 8 * concat_ranges(1, block_counts)
    blocks = uint64_view[np.repeat(starts[long_spans], block_counts) + block_offsets]
    blocks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_spans], block_counts) - block_offsets, 8)
    ]
    hashes[long_spans] += np.add.reduceat(
        mix(blocks + block_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(block_counts)[:-1],
    )
    return hashes


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute 64-bit hashes of non-empty binary values."""
    data, offsets = flatten(values)
    return hash_spans(sliding_uint64(data), offsets[:-1], np.diff(offsets))


def hash_windows(
    uint64_view: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute 64-bit hashes of fixed-length spans. ``length`` must be at least 8 bytes."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = mix(hashes + uint64_view[offset:][starts] + GOLDEN_RATIO_64)
    return hashes
