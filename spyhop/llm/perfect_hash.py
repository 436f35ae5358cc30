"""Minimal perfect hashing, based on Belazzougui et al., *Hash, Displace, and Compress* (2009)."""

from __future__ import annotations

import itertools

import numpy as np

from spyhop.llm.arrays import HASH_MULTIPLIER, mix


class PerfectHash:
    """Maps n distinct 64-bit keys to unique slots 0 to n - 1. Unknown keys get an arbitrary slot.

    Keys are hashed into n buckets. A multi-key bucket stores the first displacement that maps all
    its keys to free slots. A single-key bucket stores the bitwise complement of a remaining slot.
    """

    def __init__(self, keys: np.ndarray) -> None:
        if not 0 < len(keys) == len(np.unique(keys)):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._size = np.uint64(len(keys))
        self._displacements = np.zeros(len(keys), np.int64)
        buckets = self._buckets(keys)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(len(keys), bool)
        for size in range(bucket_sizes.max(), 1, -1):
            self._displace(keys[bucket_sizes == size], occupied)
        self._displacements[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        entries = self._displacements[self._buckets(keys)]
        return np.where(entries < 0, ~entries, self._displaced(keys, entries))

    def _displace(self, keys: np.ndarray, occupied: np.ndarray) -> None:
        """Try displacements 0, 1, 2, ... for these keys' buckets until all are placed.

        When buckets collide on a free slot, the lowest bucket index takes priority.
        """
        for displacement in itertools.count():
            if not len(keys):
                return
            buckets = self._buckets(keys)
            slots = self._displaced(keys, np.full(len(keys), displacement))
            order = np.lexsort((buckets, slots))
            has_collision = occupied[slots]
            has_collision[order[1:]] |= slots[order[1:]] == slots[order[:-1]]
            placed = ~np.isin(buckets, buckets[has_collision])
            occupied[slots[placed]] = True
            self._displacements[buckets[placed]] = displacement
            keys = keys[~placed]

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (mix(~keys) % self._size).astype(np.int64)

    def _displaced(self, keys: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        displaced_keys = keys + displacements.astype(np.uint64) * HASH_MULTIPLIER
        return (mix(displaced_keys) % self._size).astype(np.int64)
