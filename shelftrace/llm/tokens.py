"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelftrace.llm.arrays import to_binary_array, get_binary_buffers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 4 * 2**20

_MAX_CACHED_BYTES = 20 * 2**20
_WORDS_PER_CALL = 128

# Split patterns for which no token spans a boundary found by :func:`_find_word_ends`.
_WORD_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def _get_component_configs(component, sequence_key: str) -> list[dict]:
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get(sequence_key, [config])


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether splitting a text at :func:`_find_word_ends` is known to preserve its ids."""

    def preserves_words(step: dict) -> bool:
        collapse_whitespace = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        return (
            step["type"] in ("NFC", "NFD", "Lowercase") or step == collapse_whitespace
        )

    def splits_words(step: dict) -> bool:
        if step["type"] == "Split":
            return (
                step["pattern"].get("Regex") in _WORD_PATTERNS
                and step["behavior"] == "Removed"
            )
        return (
            step["type"] == "ByteLevel"
            and step["use_regex"]
            and not step["add_prefix_space"]
        )

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        all(
            map(
                preserves_words,
                _get_component_configs(tokenizer.normalizer, "normalizers"),
            )
        )
        and any(
            map(
                splits_words,
                _get_component_configs(tokenizer.pre_tokenizer, "pretokenizers")[:1],
            )
        )
        and not any(
            token.rstrip or set(token.content) & set(" .,") for token in added_tokens
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries for ``data[3:]``.

    A boundary is a space after a visible character, or a period or comma after an ASCII letter.
    """
    prev3 = data[:-3]
    prev2 = data[1:-2]
    prev1 = data[2:-1]
    current = data[3:]
    after_letter = (prev1 | 0x20 >= ord("a")) & (prev1 | 0x20 <= ord("z"))
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    after_visible = (prev1 > 0x20) & (prev1 < 0x7F)
    after_visible |= (prev2 > 0xC2) & (prev2 < 0xE0) | (prev3 == 0xE0) | (prev3 > 0xE3)
    is_punctuation = (current == ord(".")) | (current == ord(","))
    return after_letter & is_punctuation | after_visible & (current == ord(" "))


def _get_word_boundary_flags(tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the token ids that start a word (byte-level space) and that end a word."""
    vocab = [
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    ]
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    starts_word = [not suffix and token.startswith("Ġ") for token in vocab]
    ends_word = [bool(suffix) and token.endswith(suffix) for token in vocab]
    return np.array(starts_word), np.array(ends_word)


class Encoder:
    """Equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` with ``end_id`` appended.

    Most words in a corpus repeat. If the tokenizer supports it, each distinct word is encoded once
    and cached, which is several times faster.
    """

    def __init__(self, definition: str, end_id: int):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = _supports_per_word_encoding(self._tokenizer)
        self._opens, self._closes = _get_word_boundary_flags(self._tokenizer)
        self._end_id = end_id
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text."""
        data, offsets = get_binary_buffers(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._word_by_word:
            is_split[3:-1] = _find_word_ends(data)
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        words = to_binary_array(data, split_points).dictionary_encode()
        ids, word_offsets = get_binary_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        bounds = (
            word_offsets[np.searchsorted(split_points, offsets)] // ID_TYPE.itemsize
        )
        terminated_ids = np.insert(ids.view(ID_TYPE), bounds[1:], self._end_id)
        return terminated_ids, bounds + np.arange(len(bounds))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``words`` as bytes, encoding cache misses."""
        word_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(self._words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        is_alphabetic = pc.match_substring_regex(
            words.take(misses).cast(pa.large_string()), r"^ \pL+$"
        )
        can_concat = is_alphabetic.to_numpy(zero_copy_only=False) & self._word_by_word
        groups = [misses[can_concat], misses[~can_concat]]
        new_ids = []
        for group, encode in zip(groups, [self._encode_together, self._encode_apart]):
            uncached_words = words.take(group).to_pylist()
            for start in range(0, len(uncached_words), _WORDS_PER_CALL):
                new_ids += encode(uncached_words[start : start + _WORDS_PER_CALL])

        misses = np.concatenate(groups)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, pa.array(new_ids, pa.large_binary())])
        if self._words.nbytes + ids.nbytes < _MAX_CACHED_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_indices[:-1])

    def _encode_apart(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        """Encode ``words`` as one concatenated text, at half the cost, and split the ids by word.

        Each word must be a space followed by letters. Adjacent words always have a boundary between
        them, so the split is correct if it yields one segment per word. Otherwise, fall back to
        encoding each word separately.
        """
        (data,) = self._encode_apart([b"".join(words)])
        ids = np.frombuffer(data, ID_TYPE)
        split_points = np.flatnonzero(self._closes[ids[:-1]] | self._opens[ids[1:]]) + 1
        if len(split_points) + 1 != len(words):
            return self._encode_apart(words)
        bounds = [0, *(split_points * ID_TYPE.itemsize).tolist(), len(data)]
        return [data[start:end] for start, end in zip(bounds, bounds[1:])]


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer definition and return a function that tasks call to get an encoder.

    Executors do not need a copy of the tokenizer file. Workers reuse broadcast values across tasks,
    so the encoder's word cache is reused as well.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"], end_id)
        return worker_state["encoder"]

    return get_encoder
