"""Vectorized word tokenization and hashing for batches of texts.

A word is a run of letters, digits and combining marks, compared case-insensitively. In scripts
written without spaces, each character is treated as a word.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shelftrace.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    compute_rolling_hashes,
)

SHINGLE_WORDS = 5

SEPARATOR, LOWER, UPPER, DIGIT, UNSPACED = range(5)

# Code point ranges for Thai and Lao, kana, and three blocks of Han characters.
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x0EFF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)

# Characters processed per block, so the working arrays fit in the CPU cache for any text length.
_BLOCK_SIZE = 2**16


class Words(NamedTuple):
    """A tokenized batch of texts. Text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    starts: np.ndarray
    """The start offset of each word within its text, in code points."""
    lengths: np.ndarray
    initials: np.ndarray
    """The class of each word's first character."""
    hashes: np.ndarray
    prefixes: list[np.ndarray]
    """Word prefix hashes, one array per requested prefix length."""
    codes: np.ndarray
    """The concatenated code points of all texts, with a newline after each text."""
    places: np.ndarray
    """The start offset of each word within ``codes``."""

    def followers(self) -> np.ndarray:
        """Return the code point immediately after each word."""
        return self.codes[self.places + self.lengths]

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def _classify_code_point(code: int) -> int:
    category = unicodedata.category(chr(code))
    if category[0] not in "LMN":
        return SEPARATOR
    if any(first <= code <= last for first, last in _UNSPACED_SCRIPTS):
        return UNSPACED
    return DIGIT if category[0] == "N" else UPPER if category in ("Lu", "Lt") else LOWER


def _build_char_tables(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build character class and case-insensitive hash lookup tables for ``codes``."""
    is_present = np.zeros(max(128, int(codes.max()) + 1), bool)
    is_present[:128] = is_present[codes[codes >= 128]] = True
    used_codes = np.flatnonzero(is_present).tolist()
    classes = np.zeros(len(is_present), np.uint8)
    hashes = np.zeros(len(is_present), np.uint64)
    classes[used_codes] = [_classify_code_point(code) for code in used_codes]
    hashes[used_codes] = mix64(
        np.array([ord(chr(code).lower()[0]) for code in used_codes])
    )
    return classes, hashes


def _find_word_bounds(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = classes != SEPARATOR
    is_joinable = in_word & (classes != UNSPACED)
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = ~(is_joinable[:-1] & is_joinable[1:])
    return (
        np.flatnonzero(in_word & is_boundary[:-1]),
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
    )


def split_words(texts: Sequence[str], prefixes: Sequence[int] = ()) -> Words:
    """Tokenize ``texts`` into hashed words. Words longer than 65,536 characters are split."""
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), "<u4")
    class_table, hash_table = _build_char_tables(codes)
    # Polynomial hashing: a substring's hash is a difference of prefix sums, rescaled to its start.
    powers, inverses = (
        np.cumprod(np.full(min(_BLOCK_SIZE, len(codes)), base, np.uint64))
        for base in (GOLDEN_GAMMA, pow(int(GOLDEN_GAMMA), -1, 2**64))
    )
    parts, position = [], 0
    while position < len(codes):
        block = codes[position : position + _BLOCK_SIZE].astype(np.intp)
        classes = class_table[block]
        starts, ends = _find_word_bounds(classes)
        consumed = len(block)
        if len(starts) and ends[-1] == consumed and starts[-1] > 0:
            consumed, starts, ends = starts[-1], starts[:-1], ends[:-1]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(hash_table[block] * powers[: len(block)], out=sums[1:])
        start_sums, scale = sums[starts], inverses[starts]
        stops = [ends, *(np.minimum(ends, starts + length) for length in prefixes)]
        hashes = [(sums[stop] - start_sums) * scale for stop in stops]
        parts.append([starts + position, ends - starts, classes[starts], *hashes])
        position += consumed
    global_starts, lengths, initials, hashes, *prefix_hashes = map(
        np.concatenate, zip(*parts)
    )
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(global_starts, text_starts)
    starts = global_starts - np.repeat(text_starts[:-1], np.diff(offsets))
    return Words(
        offsets, starts, lengths, initials, hashes, prefix_hashes, codes, global_starts
    )


def shingles(
    texts: Sequence[str], width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return all ``width``-word shingle hashes, including duplicates, and their per-text offsets.

    A shorter text yields one shingle of all its words, and a text without words yields none.
    """
    words = split_words(texts)
    return shingle_word_hashes(words.hashes, np.diff(words.offsets), width)


def shingle_word_hashes(
    word_hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute :func:`shingles` from concatenated ``word_hashes`` and per-text word ``counts``."""
    # Pad after each text to complete short shingles and prevent shingles from spanning texts.
    offsets = lengths_to_offsets(counts + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = word_hashes
    sizes = np.maximum(counts - width + 1, counts > 0)
    return compute_rolling_hashes(padded, width)[
        concat_ranges(offsets[:-1], sizes)
    ], lengths_to_offsets(sizes)
