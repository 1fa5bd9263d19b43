"""A minimal perfect hash function: maps n distinct keys to 0..n - 1 in under four bits per key.

Keys are hashed into a bit array. Collision-free keys set their bit, and the rest are rehashed into
a smaller array. A key's index is the number of set bits before its own. A lookup probes 1.7 arrays
on average, regardless of n. See Limasset et al., "Fast and Scalable Minimal Perfect Hashing" (2017).
"""

import numpy as np

from shelftrace.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2
_WORD_DTYPE = np.dtype("<u8")


def _hash_to_bit_index(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix64(keys, level) % np.uint64(64 * n_words)).astype(np.int64)


class PerfectHash:
    """A multi-level perfect hash, where ``sizes`` gives the number of 64-bit ``words`` per level."""

    def __init__(self, sizes: list[int], words: np.ndarray):
        self.sizes, self.words = sizes, words
        self._bits_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        keys, levels = np.unique(keys), []
        while len(keys):
            n_words = -(-_BITS_PER_KEY * len(keys) // 64)
            bit_indices = _hash_to_bit_index(keys, len(levels), n_words)
            has_single_key = np.bincount(bit_indices, minlength=64 * n_words) == 1
            levels.append(
                np.packbits(has_single_key, bitorder="little").view(_WORD_DTYPE)
            )
            keys = keys[~has_single_key[bit_indices]]
        return cls(
            [len(level) for level in levels],
            np.concatenate([np.zeros(0, _WORD_DTYPE), *levels]),
        )

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. Keys outside the build set get -1 or another key's index."""
        indices = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        word_offset = 0
        for level, size in enumerate(self.sizes):
            if not len(unresolved):
                break
            word, bit = np.divmod(
                _hash_to_bit_index(keys[unresolved], level, size) + 64 * word_offset, 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self.words[word] & mask > 0
            ranks = self._bits_before[word] + np.bitwise_count(
                self.words[word] & (mask - 1)
            )
            indices[unresolved[is_set]] = ranks[is_set]
            unresolved = unresolved[~is_set]
            word_offset = word_offset + size
        return indices

    def to_bytes(self) -> bytes:
        return (
            np.array([len(self.sizes), *self.sizes], _WORD_DTYPE).tobytes()
            + self.words.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        values = np.frombuffer(data, _WORD_DTYPE)
        header_end = 1 + int(values[0])
        return cls(values[1:header_end].tolist(), values[header_end:])
