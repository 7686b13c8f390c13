"""A minimal perfect hash function built with the hash-and-displace algorithm.

Maps n distinct 64-bit keys onto 0 to n - 1 with no collisions or gaps. Keys are hashed into small
buckets, and each bucket stores a pilot: the seed that hashes its keys to free slots. A single-key
bucket stores the bitwise complement of its slot instead. The pilots take 16 bits per key.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from docfill.llm.ragged import lengths_to_offsets

PILOT = np.dtype("<i4")

_KEYS_PER_BUCKET = 2

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def bucket_count(key_count: int) -> int:
    return key_count // _KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, key_count: int) -> np.ndarray:
    return _hash_to_range(keys, 0, bucket_count(key_count))


def compute_slots(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. Unknown keys map to an arbitrary slot."""
    return np.where(pilots < 0, ~pilots, _hash_to_range(keys, pilots, key_count))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a collision-free pilot for each bucket.

    The largest buckets are placed first, while most slots are free. Buckets of the same size are
    processed as one batch.
    """
    if len(np.unique(keys)) < len(keys):
        raise ValueError("the keys of a perfect hash function must differ")
    buckets = compute_buckets(keys, len(keys))
    sizes = np.bincount(buckets, minlength=bucket_count(len(keys)))
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT)
    occupied = np.zeros(len(keys), bool)

    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        for pilot in count(1):
            if not len(pending):
                break
            slots = _hash_to_range(
                keys_by_bucket[offsets[pending, None] + np.arange(size)],
                pilot,
                len(keys),
            )
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            collision_free = (
                is_first_occurrence.reshape(slots.shape) & ~occupied[slots]
            ).all(axis=1)
            occupied[slots[collision_free]] = True
            pilots[pending[collision_free]] = pilot
            pending = pending[~collision_free]

    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def _hash_to_range(
    keys: np.ndarray, seeds: np.ndarray | int, range_size: int
) -> np.ndarray:
    mixed = keys + np.atleast_1d(seeds).astype(np.uint64) * np.uint64(_STEP)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_FIRST)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_SECOND)
    return ((mixed ^ (mixed >> 31)) % np.uint64(range_size)).astype(np.int64)
