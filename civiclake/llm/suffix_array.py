"""Maximal repeat detection using a suffix array and its longest common prefix (LCP) array.

Suffixes that share a prefix form an LCP interval. These intervals nest into a tree, which is traversed bottom-up
in one stack-based scan. An interval's prefix is right-maximal. If the bytes preceding its suffixes also differ
(it is left-diverse), the prefix is a maximal repeat and the interval lists all its occurrences.
"""

from collections.abc import Sequence
from itertools import pairwise

# Sentinel for the preceding byte of a suffix at the start of its text, or of a left-diverse interval.
DIVERSE = -1


def build_suffix_array(suffixes: Sequence[bytes]) -> tuple[list[int], list[int]]:
    """Return the suffix array and each entry's LCP length with the next entry (0 for the last)."""
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    return order, [
        _common_prefix_length(left, right)
        for left, right in pairwise([*map(suffixes.__getitem__, order), b""])
    ]


def find_maximal_repeats(
    lcp: Sequence[int], preceding_bytes: Sequence[int], min_length: int
) -> list[tuple[int, int, int]]:
    """Return the length, start and exclusive end of each left-diverse interval with an LCP of at least ``min_length``.

    ``preceding_bytes`` holds the byte before each suffix, in suffix array order.
    """
    repeats = []
    # Open intervals, outermost first, as [depth, start index, common preceding byte or DIVERSE].
    stack = [[0, 0, DIVERSE]]
    for index, (next_depth, left_byte) in enumerate(
        zip(lcp, preceding_bytes, strict=True)
    ):
        start = index
        while stack[-1][0] > next_depth:
            depth, start, interval_byte = stack.pop()
            if interval_byte != left_byte:
                left_byte = DIVERSE
            if left_byte == DIVERSE and depth >= min_length:
                repeats.append((depth, start, index + 1))
        if stack[-1][0] < next_depth:
            stack.append([next_depth, start, left_byte])
        elif stack[-1][2] != left_byte:
            stack[-1][2] = DIVERSE
    return repeats


def _common_prefix_length(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
    return min_length - (diff_bits.bit_length() + 7) // 8
