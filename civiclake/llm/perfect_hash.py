"""Minimal perfect hashing using hash-and-displace: ``n`` known keys map one-to-one onto ``range(n)``.

Keys are hashed into small buckets, which are processed largest first. Each bucket gets the first seed that maps
all its keys to free slots. A single-key bucket is assigned a remaining slot directly, encoded as a negative seed.
"""

import itertools

import numpy as np

from civiclake.llm.arrays import GOLDEN_RATIO_64, mix

_KEYS_PER_BUCKET = 2
_SEEDS_PER_TRY = 64


def find_seeds(hashes: np.ndarray) -> np.ndarray:
    """Return the per-bucket seeds that define a perfect hash for these distinct 64-bit keys."""
    num_slots = len(hashes)
    if len(np.unique(hashes)) < num_slots:
        raise ValueError("a perfect hash needs distinct keys")
    seeds = np.zeros(num_slots // _KEYS_PER_BUCKET + 1, np.int32)
    buckets: list[list[int]] = [[] for _ in seeds]
    for key in hashes.tolist():
        buckets[key % len(seeds)].append(key)

    free_slots = set(range(num_slots))
    for bucket, keys in sorted(enumerate(buckets), key=lambda entry: -len(entry[1])):
        if len(keys) > 1:
            seeds[bucket] = _claim_slots(
                np.array(keys, np.uint64), free_slots, num_slots
            )
        elif keys:
            seeds[bucket] = ~free_slots.pop()
    return seeds


def lookup_slots(hashes: np.ndarray, seeds: np.ndarray, num_slots: int) -> np.ndarray:
    """Return the slot for each key. Unknown keys also map to a slot, so callers must check the stored key."""
    key_seeds = seeds[hashes % np.uint64(len(seeds))]
    return np.where(key_seeds < 0, ~key_seeds, _displace(hashes, key_seeds, num_slots))


def _claim_slots(keys: np.ndarray, free_slots: set[int], num_slots: int) -> int:
    for first_seed in itertools.count(0, _SEEDS_PER_TRY):
        candidate_slots = _displace(
            keys, np.arange(first_seed, first_seed + _SEEDS_PER_TRY)[:, None], num_slots
        )
        for seed, slots in enumerate(candidate_slots.tolist(), first_seed):
            if free_slots.issuperset(slots) and len(set(slots)) == len(slots):
                free_slots.difference_update(slots)
                return seed


def _displace(hashes: np.ndarray, seeds: np.ndarray, num_slots: int) -> np.ndarray:
    return (
        mix(hashes + seeds.astype(np.uint64) * GOLDEN_RATIO_64) % np.uint64(num_slots)
    ).astype(np.int64)
