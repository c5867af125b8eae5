"""A minimal perfect hash table, built with hash-and-displace (Belazzougui et al., 2009)."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHashTable:
    """An immutable map of n byte strings to values in exactly n slots, with single-probe lookups.

    A first hash selects a bucket. The bucket's displacement is either the seed of a second hash that
    places its keys without collisions or, for a single-key bucket, the bitwise complement of the slot.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        size = max(len(entries), 1)
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in entries:
            buckets[xxh3_64_intdigest(key) % size].append(key)

        self._displacements = [0] * size
        self._keys: list[bytes | None] = [None] * size
        free_slots = (slot for slot in range(size) if self._keys[slot] is None)
        # Place the largest buckets first, while most slots are still free.
        for bucket, keys in sorted(
            enumerate(buckets), key=lambda entry: -len(entry[1])
        ):
            if len(keys) > 1:
                self._displacements[bucket] = next(
                    seed for seed in count(1) if self._fits(keys, seed)
                )
            elif keys:
                self._displacements[bucket] = ~next(free_slots)
            for key in keys:
                self._keys[self.slot(key)] = key
        self._values = [entries.get(key) for key in self._keys]

    def slot(self, key: bytes) -> int:
        """Return the only slot that can hold `key`."""
        size = len(self._keys)
        displacement = self._displacements[xxh3_64_intdigest(key) % size]
        return (
            ~displacement
            if displacement < 0
            else xxh3_64_intdigest(key, displacement) % size
        )

    def get(self, key: bytes) -> int | None:
        """Return the value for `key`, or None if it is not in the table."""
        slot = self.slot(key)
        return self._values[slot] if self._keys[slot] == key else None

    def _fits(self, keys: list[bytes], seed: int) -> bool:
        slots = {xxh3_64_intdigest(key, seed) % len(self._keys) for key in keys}
        return len(slots) == len(keys) and all(
            self._keys[slot] is None for slot in slots
        )
