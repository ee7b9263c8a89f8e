"""Byte-level BPE encoding and decoding as Spark column expressions, using a two-tier lookup.

Pre-tokens that are in the vocabulary are resolved by a vectorized minimal perfect hash lookup. The rest
fall back to pairwise merging, using a heap over a linked list of their bytes. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    binary_array,
    hash_values,
    lengths_to_offsets,
    concat_ranges,
    slices,
)
from civiclake.llm.chunks import SLICE_BYTES, ChunkEncoder
from civiclake.llm.corpus import to_utf8_bytes
from civiclake.llm.perfect_hash import find_seeds, lookup_slots

# Pre-tokenization regex of the public byte-level vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is broadcast, so its size is capped.
MAX_VOCABULARY = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE rank file with one Base64-encoded token and its id per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class BytePairCodec:
    """BPE column functions for a vocabulary, which must contain all 256 single-byte tokens.

    Null and empty texts encode to an empty array, and null and empty arrays decode to empty bytes. Texts are
    never truncated, and special tokens are treated as ordinary text. Rows are processed independently, so
    duplicate rows and other columns do not affect the result.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 bytes")
        if max(len(ranks), *ranks.values()) >= MAX_VOCABULARY:
            raise ValueError(f"ids must be below {MAX_VOCABULARY}")
        seeds = find_seeds(hash_values(pa.array(list(ranks), pa.binary())))
        # Python workers reuse broadcast values across tasks, so the empty dict acts as a per-worker cache.
        self._shared = spark.sparkContext.broadcast((dict(ranks), seeds, {}))

    def encode(self, text: Column | str) -> Column:
        """Encode a text column into token ids."""
        vocab_broadcast = self._shared

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from _Vocabulary(*vocab_broadcast.value).encode(batches)

        return F.arrow_udf(encode, "array<int>")(to_utf8_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids into bytes, returning null if any id is null or unknown."""
        vocab_broadcast = self._shared

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_Vocabulary(*vocab_broadcast.value).decode, batches)

        return F.arrow_udf(decode, "binary")(F.coalesce(ids, F.array()))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode a text in a single UDF call, returning a struct of ``ids`` and ``decoded`` bytes."""
        vocab_broadcast = self._shared

        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _Vocabulary(*vocab_broadcast.value)
            for ids in vocabulary.encode(batches):
                yield pa.StructArray.from_arrays(
                    [ids, vocabulary.decode(ids)], ["ids", "decoded"]
                )

        return F.arrow_udf(round_trip, "ids array<int>, decoded binary")(
            to_utf8_bytes(text)
        )


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair (leftmost on ties) until no merge applies, and return the token ids."""
    size = len(piece)
    get_rank = ranks.get
    push = heapq.heappush
    # Segments are indexed by start offset. An end of 0 marks a segment that was merged into its left neighbour.
    ends = list(range(1, size + 2))
    previous = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := get_rank(piece[previous[start] : end])) is not None:
            push(heap, (rank, previous[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            push(heap, (rank, start, ends[end]))
    return [ranks[piece[start : ends[start]]] for start in range(size) if ends[start]]


class _Vocabulary:
    """Per-task lookup tables for encoding and decoding."""

    def __init__(self, ranks: dict[bytes, int], seeds: np.ndarray, cache: dict):
        self._ranks = ranks
        self._seeds = seeds
        self._memory = cache
        self._split = regex.compile(SPLIT_PATTERN).findall
        tokens = pa.array(list(ranks), pa.binary())
        ids = np.fromiter(ranks.values(), np.int32)
        slot_order = np.argsort(lookup_slots(hash_values(tokens), seeds, len(ranks)))
        self._slot_tokens = tokens.take(slot_order)
        self._slot_ids = ids[slot_order]
        # The extra trailing entry is a null sentinel for out-of-range ids.
        self._id_tokens = tokens.take(
            pc.index_in(np.arange(ids.max() + 2, dtype=np.int32), pa.array(ids))
        )

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        encoder = ChunkEncoder(self._encode_chunks, self._memory)
        for texts in batches:
            for batch_slice in slices(texts, SLICE_BYTES):
                ids, offsets = encoder.encode(texts[batch_slice])
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._id_tokens) - 1
        tokens = self._id_tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                pc.subtract(id_lists.offsets, id_lists.offsets[0]), tokens
            ),
            b"",
        )

    def _encode_chunks(self, chunks: list[bytes]) -> pa.Array:
        chunk_pieces = [
            self._split(chunk.decode("utf-8", "surrogateescape")) for chunk in chunks
        ]
        pieces = [
            piece.encode("utf-8", "surrogateescape")
            for piece in chain.from_iterable(chunk_pieces)
        ]
        lookup_keys = pa.array(pieces, pa.binary())
        slots = lookup_slots(hash_values(lookup_keys), self._seeds, len(self._ranks))
        misses = np.flatnonzero(
            pc.not_equal(self._slot_tokens.take(slots), lookup_keys)
        )
        merged = [merge_bytes(pieces[miss], self._ranks) for miss in misses.tolist()]

        counts = np.ones(len(pieces), np.int64)
        counts[misses] = list(map(len, merged))
        ids = np.repeat(self._slot_ids[slots], counts)
        offsets = lengths_to_offsets(counts)
        ids[concat_ranges(offsets[misses], counts[misses])] = list(
            chain.from_iterable(merged)
        )
        return binary_array(
            ids, offsets[lengths_to_offsets(list(map(len, chunk_pieces)))]
        )
