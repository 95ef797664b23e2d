"""A minimal perfect hash with vectorized construction and lookup."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import xxhash

_SEED_MIXER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_MIXER = np.uint64(0xBF58476D1CE4E5B9)


class PerfectHash:
    """Maps n distinct byte strings one-to-one onto slots 0 to n - 1 using hash-and-displace.

    Keys are hashed into n buckets. A multi-key bucket stores a seed that maps all its keys to free
    slots, and a single-key bucket stores the bitwise complement of its slot. Unknown keys also map
    to a slot, so callers must compare the lookup key with the key stored in that slot.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = _hash(keys)
        if not 0 < len(np.unique(hashes)) == len(keys):
            raise ValueError("there must be keys, and they must be distinct")
        self._size = np.uint64(len(keys))
        self._entries = np.zeros(len(keys), np.int32)
        buckets = self._bucket(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(len(keys), bool)
        for size in range(bucket_sizes.max(), 1, -1):
            self._place(hashes[bucket_sizes == size], occupied)
        self._entries[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        hashes = _hash(keys)
        entries = self._entries[self._bucket(hashes)]
        return np.where(entries < 0, ~entries, self._displace(hashes, entries))

    def _place(self, hashes: np.ndarray, occupied: np.ndarray) -> None:
        """Try successive seeds on all pending buckets, storing each one's first collision-free seed."""
        seeds = itertools.count()
        while len(hashes):
            buckets = self._bucket(hashes)
            self._entries[buckets] = next(seeds)
            slots = self._displace(hashes, self._entries[buckets])
            collisions = occupied[slots] | (np.bincount(slots)[slots] > 1)
            needs_retry = np.isin(buckets, buckets[collisions])
            occupied[slots[~needs_retry]] = True
            hashes = hashes[needs_retry]

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self._size).astype(np.int64)

    def _displace(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (seeds.astype(np.uint64) * _SEED_MIXER)) * _SLOT_MIXER
        return ((mixed >> np.uint64(32)) % self._size).astype(np.int64)


def _hash(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
