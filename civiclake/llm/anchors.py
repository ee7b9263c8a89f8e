"""Content-defined anchors: each sliding window selects a substring, and identical windows select the same one.

Anchors are mod-minimizers. Each window finds the short seed with the minimum hash, then selects the anchor at
that seed's offset modulo the number of possible anchor positions. Adjacent windows usually share an anchor,
so 50-byte windows need one 29-byte anchor for about every 15 positions.
"""

from typing import NamedTuple

import numpy as np

from civiclake.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_windows,
    mix,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

MIN_WINDOW, MAX_WINDOW = 8, 4096

# A seed's hash and its position within a block are packed into 32 bits.
_POSITION_BITS = 16


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor, in text order."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    # Hash of the previous segment's anchor and the distance to it; 0 for the first segment of a text.
    approach: np.ndarray


def count_anchor_positions(window_size: int) -> int:
    """Return the number of byte offsets at which an anchor can start within a window."""
    return (window_size - 6) // 2


def find_segments(
    uint64_view: np.ndarray, starts: np.ndarray, ends: np.ndarray, window_size: int
) -> Segments:
    """Find the segments of the texts delimited by ``starts`` and ``ends`` in a ``sliding_uint64`` view."""
    run_starts, anchor_positions = _find_anchor_changes(uint64_view, window_size)
    eligible_texts = np.flatnonzero(ends - starts >= window_size)
    first_runs = np.searchsorted(run_starts, starts[eligible_texts], "right") - 1
    run_counts = (
        np.searchsorted(run_starts, ends[eligible_texts] - window_size, "right")
        - first_runs
    )
    run_idx = concat_ranges(first_runs, run_counts)
    text_idx = np.repeat(eligible_texts, run_counts)

    segment_starts = np.maximum(run_starts[run_idx], starts[text_idx])
    segment_ends = np.minimum(
        np.append(run_starts, len(uint64_view))[run_idx + 1],
        ends[text_idx] - window_size + 1,
    )
    anchor_hashes = hash_windows(
        uint64_view,
        anchor_positions[run_idx],
        window_size - count_anchor_positions(window_size) + 1,
    )
    predecessor_hashes = mix(
        np.roll(anchor_hashes, 1)
        + np.diff(anchor_positions[run_idx], prepend=0).astype(np.uint64)
    )
    predecessor_hashes[lengths_to_offsets(run_counts)[:-1]] = 0
    return Segments(
        text_idx,
        segment_starts,
        segment_ends - segment_starts,
        anchor_hashes,
        predecessor_hashes,
    )


def _find_anchor_changes(
    uint64_view: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of windows whose anchor differs from the previous window's, and those anchors' positions."""
    num_positions = count_anchor_positions(window_size)
    num_seeds = 2 * num_positions
    seed_bytes = window_size + 1 - 2 * num_positions
    block_size = (1 << _POSITION_BITS) - num_seeds
    position_mask = np.uint32((1 << _POSITION_BITS) - 1)
    multiplier = GOLDEN_RATIO_64 << np.uint64(64 - 8 * seed_bytes)
    positions = np.arange(1 << _POSITION_BITS, dtype=np.uint32)
    run_starts = [np.empty(0, np.int64)]
    anchor_positions = [np.empty(0, np.int64)]
    for block_start in range(0, len(uint64_view) - window_size + 1, block_size):
        size = (
            min(block_size, len(uint64_view) - window_size + 1 - block_start)
            + num_seeds
            - 1
        )
        minimizers = (
            uint64_view[block_start : block_start + size] * multiplier >> 32
        ).astype(np.uint32) & ~position_mask | positions[:size]
        covered = 1
        while covered < num_seeds:
            step = min(covered, num_seeds - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        minimizers &= position_mask
        minimizers -= (
            minimizers - positions[: len(minimizers)] >= num_positions
        ) * np.uint32(num_positions)
        change_idx = find_run_starts(minimizers)
        run_starts.append(change_idx + block_start)
        anchor_positions.append(minimizers[change_idx].astype(np.int64) + block_start)
    run_starts = np.concatenate(run_starts)
    anchor_positions = np.concatenate(anchor_positions)
    change_idx = find_run_starts(anchor_positions)
    return run_starts[change_idx], anchor_positions[change_idx]
