"""A minimal perfect hash of 64-bit keys (Limasset et al., 2017), using about 3.3 bits per key.

Keys are hashed into a bitmap with two bits per key. Keys without a collision set their bit;
colliding keys are rehashed into a smaller bitmap. A key's slot is the number of set bits before its
own, and a lookup probes 1.6 bitmaps on average, regardless of the number of keys.
"""

from typing import BinaryIO

import numpy as np

from casewire.llm.arrays import mix_hash64, sizes_to_offsets

_WORD_DTYPE = np.dtype("<u8")


class PerfectHash:
    """Maps each of the n keys it was built from to a unique slot from 0 to n - 1."""

    def __init__(self, level_words: np.ndarray, bitmaps: np.ndarray):
        self._level_words = level_words
        self._bitmaps = bitmaps
        self._bits_before = sizes_to_offsets(np.bitwise_count(bitmaps))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        keys = np.unique(keys)
        while len(keys):
            n_words = -(-2 * len(keys) // 64)
            bit_positions = _hash_to_bit_positions(keys, len(levels), n_words)
            has_single_key = np.bincount(bit_positions, minlength=64 * n_words) == 1
            levels.append(
                np.packbits(has_single_key, bitorder="little").view(_WORD_DTYPE)
            )
            keys = keys[~has_single_key[bit_positions]]
        level_words = np.array([len(level) for level in levels], _WORD_DTYPE)
        return cls(level_words, np.concatenate([np.empty(0, _WORD_DTYPE), *levels]))

    @classmethod
    def read(cls, stream: BinaryIO) -> "PerfectHash":
        """Deserialize a hash written by `to_bytes`, leaving `stream` positioned just after it."""

        def read_words(count: int) -> np.ndarray:
            return np.frombuffer(
                stream.read(_WORD_DTYPE.itemsize * int(count)), _WORD_DTYPE
            )

        level_words = read_words(read_words(1)[0])
        return cls(level_words, read_words(level_words.sum()))

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bitmaps as little-endian 64-bit words."""
        n_levels = np.array([len(self._level_words)], _WORD_DTYPE)
        return np.concatenate([n_levels, self._level_words, self._bitmaps]).tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending, level_offset = np.arange(len(keys)), 0
        for level, n_words in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            bit_positions = _hash_to_bit_positions(keys[pending], level, n_words)
            word_index = level_offset + bit_positions // 64
            prefix_bits = self._bitmaps[word_index] << (63 - bit_positions % 64).astype(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._bits_before[word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_words
        return slots


def _hash_to_bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix_hash64(keys, level + 1) % np.uint64(64 * n_words)).astype(np.int64)
