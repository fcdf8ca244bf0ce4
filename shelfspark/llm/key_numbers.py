"""Numbers for 64-bit keys, looked up a whole array at a time."""

from __future__ import annotations

import numpy as np


class KeyNumbers:
    """Gives distinct keys the numbers 0, 1, 2, ... in the order they come.

    An open-addressing table in two arrays: twelve bytes a slot, at least two
    slots a key, whatever the keys stand for. Keys must be well mixed hashes,
    as their lower bits choose the slot.
    """

    def __init__(self, capacity: int):
        slots = 1 << max(4, (2 * capacity - 1).bit_length())
        self.capacity = slots // 2
        self.size = 0
        self._last = np.uint64(slots - 1)
        self._keys = np.zeros(slots, np.uint64)
        self._numbers = np.full(slots, -1, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys never added."""
        slot = (keys & self._last).astype(np.int64)
        found = self._numbers[slot]
        rest = np.flatnonzero((found >= 0) & (self._keys[slot] != keys))
        while len(rest):
            slot[rest] = (slot[rest] + 1) & int(self._last)
            found[rest] = self._numbers[slot[rest]]
            rest = rest[(found[rest] >= 0) & (self._keys[slot[rest]] != keys[rest])]
        return found

    def add(self, keys: np.ndarray) -> None:
        """Number distinct keys that are not in the table yet; there must be room for them."""
        if self.size + len(keys) > self.capacity:
            raise ValueError("more keys than the table has room for")
        numbers = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        slot = (keys & self._last).astype(np.int64)
        rest = np.arange(len(keys))
        while len(rest):
            free = rest[self._numbers[slot[rest]] < 0]
            self._numbers[slot[free]] = numbers[free]  # of keys that want the same slot, one gets it
            placed = free[self._numbers[slot[free]] == numbers[free]]
            self._keys[slot[placed]] = keys[placed]
            rest = rest[self._numbers[slot[rest]] != numbers[rest]]
            slot[rest] = (slot[rest] + 1) & int(self._last)
        self.size += len(keys)
