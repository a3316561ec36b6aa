"""Shingling, MinHash signatures, Bayesian candidate pruning and exact Jaccard similarity."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import xxhash

from panelcast.llm.arrays import mix64, concat_ranges, run_offsets
from panelcast.llm.words import STRIDE, hash_words

NUM_HASHES = 128
_HASHES_PER_STEP = 32
_MULTIPLIERS = (
    mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64) * STRIDE) | 1
).astype(np.uint32)
_PAIR_BATCH_SIZE = 1 << 14
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Similarity:
    """Settings for near-duplicate detection.

    Two texts are similar if the Jaccard similarity of their ``shingle_words``-word shingles is at
    least ``threshold``. A pair is pruned once the probability of that falls below ``tolerance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.tolerance < 1
        ):
            raise ValueError(
                "shingles need a word, and threshold and tolerance lie in 0 to 1"
            )
        if self.miss_chance(1) > self.tolerance:
            raise ValueError(
                f"{NUM_HASHES} hashes cannot meet this tolerance at this threshold"
            )

    def miss_chance(self, band_width: int) -> float:
        """Return the probability that a pair at the threshold collides in no LSH band."""
        return (1 - self.threshold**band_width) ** (NUM_HASHES // band_width)

    @cached_property
    def band_type(self) -> np.dtype:
        """The integer dtype that holds the widest band of 16-bit hashes meeting the tolerance."""
        width = next(
            width for width in (4, 2, 1) if self.miss_chance(width) <= self.tolerance
        )
        return np.dtype(f"<u{2 * width}")

    def posteriors(self, num_compared: int) -> list[float]:
        """Return P(similarity >= threshold) for each match count from 0 to ``num_compared``.

        Under a uniform prior, the similarity after m matches in n hashes is Beta(m + 1, n - m + 1).
        Its upper tail equals the probability of at most m successes in n + 1 trials (Satuluri and
        Parthasarathy, VLDB 2012).
        """
        trials, p = num_compared + 1, self.threshold
        pmf = (
            math.comb(trials, m) * p**m * (1 - p) ** (trials - m) for m in range(trials)
        )
        return list(accumulate(pmf))

    @cached_property
    def matches_needed(self) -> list[int]:
        """The minimum number of matching hashes after each step for a pair to stay a candidate."""
        return [
            sum(
                posterior < self.tolerance
                for posterior in self.posteriors(num_compared)
            )
            for num_compared in range(
                _HASHES_PER_STEP, NUM_HASHES + 1, _HASHES_PER_STEP
            )
        ]


def compute_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    A text shorter than ``shingle_words`` yields a single shingle of all its words. A text with no
    words yields a single hash of its raw bytes.
    """
    hashes, _, word_offsets = hash_words(texts)
    lengths = np.diff(word_offsets)
    # Zero-pad between texts so that a short text's shingle does not overlap the next text.
    starts = word_offsets[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(hashes) + shingle_words * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = hashes
    rolling_hashes = padded[:-shingle_words].copy()
    for shift in range(1, shingle_words):
        rolling_hashes *= STRIDE
        rolling_hashes += padded[shift : shift - shingle_words]

    counts = np.maximum(lengths - shingle_words + 1, 1)
    shingles = mix64(rolling_hashes[concat_ranges(starts, counts)])
    offsets = np.cumsum(counts) - counts
    for row in np.flatnonzero(lengths == 0):
        shingles[offsets[row]] = xxhash.xxh3_64_intdigest(texts[row])
    for offset, count in zip(offsets.tolist(), counts.tolist()):
        shingles[offset : offset + count].sort()
    run_bounds = run_offsets(shingles, np.repeat(offsets, counts))
    return shingles[run_bounds[:-1]], np.searchsorted(
        run_bounds, np.append(offsets, len(shingles))
    )


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return MinHash signatures: 16 bits of each set's minimum for ``NUM_HASHES`` permutations."""
    odd_hashes = (shingles >> 32).astype(np.uint32) | 1
    permuted = np.empty_like(odd_hashes)
    min_hashes = [
        np.minimum.reduceat(
            np.multiply(odd_hashes, multiplier, out=permuted), offsets[:-1]
        )
        for multiplier in _MULTIPLIERS
    ]
    return (np.stack(min_hashes, axis=1) >> 1).astype("<u2")


def prune_candidates(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, config: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally, dropping pairs whose posterior falls below tolerance."""
    matches = np.zeros(len(left), np.int16)
    for step, min_matches in enumerate(config.matches_needed):
        hashes = signatures[:, step * _HASHES_PER_STEP : (step + 1) * _HASHES_PER_STEP]
        matches += (hashes[left] == hashes[right]).sum(axis=1, dtype=np.int16)
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def jaccard(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact Jaccard similarity from bitmaps of shingles in two or more sets."""
    sizes = np.diff(offsets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    batch_ids, bits = np.divmod(
        np.repeat(np.arange(len(doc_freqs)), doc_freqs), _SHINGLE_BATCH_SIZE
    )

    intersection_sizes = np.zeros(len(left), np.int64)
    for start, stop in pairwise(run_offsets(batch_ids)):
        membership = np.zeros((len(sizes), 64 * (bits[stop - 1] // 64 + 1)), bool)
        membership[set_ids[start:stop], bits[start:stop]] = True
        bitmaps = np.packbits(membership, axis=1).view(np.uint64)
        for pair_start in range(0, len(left), _PAIR_BATCH_SIZE):
            pairs = slice(pair_start, pair_start + _PAIR_BATCH_SIZE)
            intersection = bitmaps[left[pairs]] & bitmaps[right[pairs]]
            intersection_sizes[pairs] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
