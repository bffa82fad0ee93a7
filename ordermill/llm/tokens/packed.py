"""Packed token ids, passed between operators as one binary value of little-endian uint32s per text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.batches import to_binary_array, unpack
from ordermill.llm.words import hash_strings

ID = np.dtype("<u4")


class IdCache:
    """Direct-mapped cache of packed token ids by word, backed by flat arrays and cleared when full.

    Each word hashes to a single slot. Lookups compare the stored word to detect hash collisions.
    """

    def __init__(self, capacity: int = 1_500_000):
        self._slots = np.zeros(4 * capacity, np.int32)
        self._words = _BinaryPool(capacity, 14 * capacity)
        self._ids = _BinaryPool(capacity, 22 * capacity)

    def ids(
        self,
        vocabulary: pa.Array,
        codes: np.ndarray,
        encode: Callable[[list[str]], Sequence[bytes]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``vocabulary[codes]`` and each word's offset."""
        slots = hash_strings(vocabulary) % np.uint64(len(self._slots))
        entries = self._slots[slots]
        words = vocabulary.cast(pa.large_binary())
        cache_misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        new_words = vocabulary.take(cache_misses)
        encoded = encode(new_words.to_numpy(zero_copy_only=False).tolist())
        new_ids = pa.array(encoded, pa.large_binary())

        indices = np.arange(len(words))
        indices[cache_misses] = len(words) + np.arange(len(cache_misses))
        packed = pa.concat_arrays([self._ids.take(entries), new_ids]).take(
            indices[codes]
        )
        self._remember(slots[cache_misses], new_words, new_ids)
        return unpack(packed, ID)

    def _remember(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        if self._words.has_room(words) and self._ids.has_room(ids):
            self._slots[slots] = self._words.count + np.arange(len(words))
            self._words.extend(words)
            self._ids.extend(ids)
        else:
            self._slots[:] = 0
            self._words.count = self._ids.count = 1


class _BinaryPool:
    """Fixed-capacity buffer of binary values. Entry 0 is an empty sentinel for unused slots."""

    def __init__(self, max_values: int, max_bytes: int):
        self._data = np.empty(max_bytes, np.uint8)
        self._offsets = np.zeros(max_values + 2, np.int64)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        return to_binary_array(self._data, self._offsets[: self.count + 1]).take(
            indices
        )

    def has_room(self, values: pa.Array) -> bool:
        required_bytes = self._offsets[self.count] + len(unpack(values)[0])
        return self.count + len(values) < len(self._offsets) and required_bytes <= len(
            self._data
        )

    def extend(self, values: pa.Array) -> None:
        (data, offsets), start = unpack(values), self._offsets[self.count]
        self._data[start : start + len(data)] = data
        self._offsets[self.count : self.count + len(offsets)] = start + offsets
        self.count += len(values)
