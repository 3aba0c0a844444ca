"""A hash table that maps pairs of small integers to integers, with vectorized lookups."""

from collections.abc import Mapping

import numpy as np

MISSING = np.iinfo(np.int32).max

_EMPTY_SLOT = -1
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class PairHashTable:
    """Open-addressing hash table with linear probing and a load factor of at most 0.25.

    Keys are pairs of non-negative int32 values.
    """

    def __init__(self, entries: Mapping[tuple[int, int], int]) -> None:
        self._bits = (4 * len(entries) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._values = np.full(1 << self._bits, MISSING, np.int32)
        keys = np.array([left << 32 | right for left, right in entries], np.int64)
        values = np.array(list(entries.values()), np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            is_inserted = self._keys[slots] == keys
            self._values[slots[is_inserted]] = values[is_inserted]
            keys = keys[~is_inserted]
            values = values[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self._keys)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or ``MISSING`` if absent, in an array shaped like the inputs."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(keys)
        collisions = np.flatnonzero(self._holds_another(slots, keys))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            collisions = collisions[
                self._holds_another(slots[collisions], keys[collisions])
            ]
        return self._values[slots].reshape(left.shape)

    def get_one(self, left: int, right: int) -> int:
        """Look up a single pair without the array overhead of ``get``."""
        key = left << 32 | right
        slot = key * _GOLDEN_RATIO % (1 << 64) >> 64 - self._bits
        while self._keys.item(slot) not in (key, _EMPTY_SLOT):
            slot = (slot + 1) % len(self._keys)
        return self._values.item(slot)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _GOLDEN_RATIO >> 64 - self._bits).view(np.int64)

    def _holds_another(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self._keys[slots]
        return (stored_keys != keys) & (stored_keys != _EMPTY_SLOT)
