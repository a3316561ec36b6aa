"""Word tokenization that is consistent across Spark SQL, Python and NumPy.

Only A to Z are lowercased. A word is a run of ASCII letters, digits and non-ASCII characters.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.llm.arrays import mix64, lengths_to_offsets, concat_ranges

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACE = ord(" ")
# Maps each UTF-8 byte to its lowercase form if it is part of a word, otherwise to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else _SPACE for b in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# An odd multiplier (2**64 divided by the golden ratio) that makes a sum of hashes order-dependent.
STRIDE = 0x9E3779B97F4A7C15


class HashedWords(NamedTuple):
    """Each word's 64-bit hash and eight-byte prefix, plus each text's offset into those arrays."""

    hashes: np.ndarray
    heads: np.ndarray
    offsets: np.ndarray


def extract_words(text: Column) -> Column:
    """Split a text column into an array of normalized words."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowercased, _SEPARATORS), "")


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into normalized words."""
    return text.translate(_NORMALIZATION_TABLE).split()


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    return _bounds(text.translate(_NORMALIZATION_TABLE))


def hash_words(texts: Sequence[bytes]) -> HashedWords:
    """Hash the words in a batch of texts, vectorized over eight-byte chunks."""
    normalized = b" ".join([*texts, bytes(8)]).translate(_NORMALIZATION_TABLE)
    starts, ends = _bounds(normalized)
    lengths = ends - starts
    windows = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))
    prefixes = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes)

    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        windows[starts[word_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        mix64(mix64(chunks) + chunk_offsets.astype(np.uint64) * STRIDE),
    )
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return HashedWords(hashes, prefixes, np.searchsorted(starts, text_starts))


def _bounds(normalized: bytes) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
