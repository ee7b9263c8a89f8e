"""Chunk-level deduplication and caching for tokenization, to avoid re-encoding repeated words.

Byte-level BPE splits a text into pre-tokens with a regex and never merges across them. Regardless of context,
a pre-token ends where whitespace follows non-whitespace, and where punctuation follows a letter. Splitting at
these two boundaries needs no regex and does not change the token ids.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civiclake.llm.arrays import binary_array, flatten, hash_values

# Larger slices benefit more from chunk deduplication.
SLICE_BYTES = 2 << 20
MAX_CACHED_CHUNKS = 1_000_000
MAX_CACHED_CHUNK_BYTES = 32

_LETTER = 1
_PUNCTUATION = 2
_SPACE = 3
_SPACE_LEAD = 4
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[[byte for byte in range(128) if chr(byte).isalpha()]] = _LETTER
_BYTE_CLASSES[list(b'!"#$%&),.*:;?')] = _PUNCTUATION
_BYTE_CLASSES[list(b"\t\n\v\f\r ")] = _SPACE
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_BYTE_CLASSES[[0x80, 0x81, 0x9A, 0xC2]] = _SPACE_LEAD


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


class ChunkEncoder:
    """Caching text encoder that calls ``encode_fn`` only for uncached chunks.

    ``encode_fn`` returns each chunk's token ids as a binary value of packed 32-bit integers. The ``cache`` dict
    may outlive the encoder. It holds flat arrays of about 50 bytes per chunk and stops accepting entries once full.
    """

    def __init__(self, encode_fn: Callable[[list[bytes]], pa.Array], cache: dict):
        self._encode, self._memory = encode_fn, cache
        if not cache:
            empty = pa.array([], pa.binary())
            cache.update(
                chunks=empty,
                ids=empty,
                sorted_hashes=np.empty(0, np.uint64),
                places=np.empty(0, np.int32),
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = flatten(texts)
        boundaries = _find_chunk_boundaries(data, offsets)
        chunks = binary_array(data, boundaries).dictionary_encode()
        hashes = hash_values(chunks.dictionary)
        hash_order = np.argsort(hashes)
        cache_indices = self._recall(
            chunks.dictionary.take(hash_order), hashes[hash_order]
        )
        hits = hash_order[cache_indices >= 0]
        misses = hash_order[cache_indices < 0]

        encoded = [self._memory["ids"].take(cache_indices[cache_indices >= 0])]
        if len(misses):
            uncached_chunks = chunks.dictionary.take(misses)
            encoded.append(
                self._encode(uncached_chunks.to_numpy(zero_copy_only=False).tolist())
            )
            self._remember(uncached_chunks, hashes[misses], encoded[-1])
        inverse_order = np.argsort(np.concatenate([hits, misses]))
        ids, byte_offsets = flatten(
            pa.concat_arrays(encoded).take(inverse_order[chunks.indices.to_numpy()])
        )
        return ids.view("<i4"), byte_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _recall(self, chunks: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the cache index of each chunk, or -1 on a cache miss."""
        cached_hashes = self._memory["sorted_hashes"]
        if len(cached_hashes) == 0:
            return np.full(len(chunks), -1)
        cache_indices = self._memory["places"].take(
            np.searchsorted(cached_hashes, hashes), mode="clip"
        )
        return np.where(
            pc.equal(self._memory["chunks"].take(cache_indices), chunks),
            cache_indices,
            -1,
        )

    def _remember(
        self, chunks: pa.Array, sorted_hashes: np.ndarray, ids: pa.Array
    ) -> None:
        cache = self._memory
        cache_size = len(self._memory["chunks"])
        cacheable = np.flatnonzero(
            pc.binary_length(chunks).to_numpy() <= MAX_CACHED_CHUNK_BYTES
        )
        if len(to_cache := cacheable[: MAX_CACHED_CHUNKS - cache_size]):
            insert_positions = np.searchsorted(
                cache["sorted_hashes"], sorted_hashes[to_cache]
            )
            cache.update(
                chunks=pa.concat_arrays([cache["chunks"], chunks.take(to_cache)]),
                ids=pa.concat_arrays([cache["ids"], ids.take(to_cache)]),
                sorted_hashes=np.insert(
                    cache["sorted_hashes"], insert_positions, sorted_hashes[to_cache]
                ),
                places=np.insert(
                    cache["places"],
                    insert_positions,
                    np.arange(cache_size, cache_size + len(to_cache)),
                ),
            )


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8)
    is_space = classes == _SPACE
    may_end_space = is_space.copy()
    may_end_space[1:] |= (data[1:] >= 0x80) & (classes[:-1] == _SPACE_LEAD)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~may_end_space[:-1]) | (
        (classes[1:] == _PUNCTUATION) & (classes[:-1] == _LETTER)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
