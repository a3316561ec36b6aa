"""Tokenization with a cache, so each distinct word is encoded once per executor process."""

import json
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelcast.functions.text import WHITE_SPACE
from panelcast.llm.arrays import iter_chunks, lengths_to_offsets

ENCODE_BYTES = 4 << 20
MAX_CACHE_BYTES = 48 << 20
_CALL_BYTES = 64 << 10

# The split pattern and normalizers used by BPE tokenizers with end-of-word markers. None of them
# depends on context across whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDS = [
    int.from_bytes(c.encode()[-2:]) for c in WHITE_SPACE if not c.isascii()
]


class Encoder:
    """Encodes texts with a ``tokenizers`` vocabulary, adding no special token except ``end_id``.

    If no token can span a word and its trailing whitespace, texts are split at word ends and only
    uncached segments are tokenized. Otherwise each text is encoded as a single segment.
    Broadcast the encoder so that tasks in the same process share its cache.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        if not 0 <= end_id < 1 << 32:
            raise ValueError("end_id must fit an unsigned 32-bit integer")
        self.end_id = end_id
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.max_id = max(
            end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self._by_words = _can_split_at_whitespace(json.loads(self._definition))
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, with ``end_id`` after each text."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_words:
            is_boundary[_word_ends(np.frombuffer(data, np.uint8))] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = _binary_array(data, segment_offsets).dictionary_encode()
        encoded = self._look_up(segments.dictionary).take(segments.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(segment_offsets, text_offsets)
        ]
        ids = np.insert(encoded.values.to_numpy(), token_offsets[1:], self.end_id)
        # Arrow's memory pool would otherwise retain old cache buffers that are too small to reuse.
        pa.default_memory_pool().release_unused()
        return ids, token_offsets + np.arange(len(token_offsets))

    def _look_up(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments, tokenizing and caching any misses.

        A full cache evicts its newer half, since older entries tend to be the more common words.
        """
        segment_indices = (
            pc.index_in(self._pieces, value_set=segments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(segment_indices >= 0)
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices[hits]] = hits
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))

        chunks = iter_chunks(pc.binary_length(misses).to_numpy(), _CALL_BYTES)
        self._ids = pa.concat_arrays(
            [self._ids, *(self._tokenize(misses[c]) for c in chunks)]
        )
        self._pieces = pa.concat_arrays([self._pieces, misses])
        ids = self._ids.take(cache_indices)
        while self._pieces.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        return ids

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        texts = [segment.decode(errors="replace") for segment in segments.to_pylist()]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        ids = pa.array(encoding.ids, pa.uint32())
        return pa.LargeListArray.from_arrays(lengths_to_offsets(counts), ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def to_binary_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each token id sequence as little-endian unsigned 32-bit integers."""
    return _binary_array(ids.astype("<u4", copy=False), 4 * offsets)


def _binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces and newlines that follow a non-whitespace character."""
    is_separator = (data[2:] == ord(" ")) | (data[2:] == ord("\n"))
    ends = np.flatnonzero(is_separator & (data[1:-1] > ord(" "))) + 2
    last_two_bytes = data[ends - 2].astype(np.uint16) << 8 | data[ends - 1]
    return ends[~np.isin(last_two_bytes, _WIDE_SPACE_ENDS)]


def _can_split_at_whitespace(config: dict) -> bool:
    """Return whether splitting a text at its ``_word_ends`` is known to preserve its token ids."""
    if config["model"].get("dropout"):
        return False
    for token in config["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
        ):
            return False
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *split_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        return False
    if split_steps:
        return split_steps == [_WORD_SPLIT] and all(
            step in _WORD_NORMALIZERS for step in normalizers
        )
    return last_step.get("use_regex", True) and not normalizers
