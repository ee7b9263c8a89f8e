"""64-bit hashes of the words and word shingles in a batch of texts.

Words are split on ASCII whitespace and ASCII-lowercased.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from civiclake.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    flatten,
    hash_spans,
    mix,
    lengths_to_offsets,
)


class Words:
    """The words of all texts, flattened in order. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = flatten(texts)
        is_word_byte = (data != ord(" ")) & (
            data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
        )
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lowercased = data + (data - np.uint8(ord("A")) < 26) * np.uint8(
            ord("a") - ord("A")
        )

        self.lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        self.hashes = hash_spans(sliding_uint64(lowercased), starts, self.lengths)
        self.offsets = np.searchsorted(starts, text_offsets)

    def shingles(self, width: int) -> Iterator[np.ndarray]:
        """Yield each text's sorted ``width``-word shingle hashes, including duplicates.

        A text with at least one but fewer than ``width`` words is padded to a single shingle.
        """
        counts = np.diff(self.offsets)
        pad_counts = np.where(counts > 0, np.maximum(width - counts, 0), 0)
        padded = np.insert(self.hashes, np.repeat(self.offsets[1:], pad_counts), 0)
        shingle_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
        for offset in range(width):
            shingle_hashes *= GOLDEN_RATIO_64
            shingle_hashes += padded[offset : offset + len(shingle_hashes)]
        shingle_hashes = mix(shingle_hashes)
        for start, end in pairwise(lengths_to_offsets(counts + pad_counts).tolist()):
            yield np.sort(shingle_hashes[start : max(start, end - width + 1)])
