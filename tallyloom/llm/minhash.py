"""Word shingling, MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyloom.llm.workers import to_binary_array, flatten_bytes, is_space

# The odd number nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text produces one shingle; a text without words produces none.
        min_percent: Minimum Jaccard similarity between two shingle sets, as a percentage.
        miss_probability: Maximum false negative probability for a pair at the threshold; it is much lower for
            more similar pairs. This error budget is split evenly between banding and pruning.
        band_rows: Hashes per LSH band. The number of bands is derived from ``miss_probability``.
        batch_hashes: Hashes compared at each step of the Bayesian test.
        batches: Number of test steps. The test uses different hashes from the bands to avoid selection bias.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-4
    band_rows: int = 7
    batch_hashes: int = 32
    batches: int = 8
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_percent must lie between 0 and 100, and miss_probability between 0 and 1"
            )
        if min(self.shingle_words, self.band_rows, self.batch_hashes, self.batches) < 1:
            raise ValueError("shingles, bands and batches cannot be empty")

    @property
    def bands(self) -> int:
        """Minimum number of bands that meets the false negative budget for a pair at the threshold."""
        return ceil(
            log(self.miss_probability / 2)
            / log(1 - (self.min_percent / 100) ** self.band_rows)
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum cumulative hash matches a pair needs after each batch to avoid being pruned.

        Under a uniform prior, m matches in n hashes give the similarity a Beta(m + 1, n - m + 1) posterior, whose
        mass above t is P(Binomial(n + 1, t) <= m). A pair of similarity t has m or fewer matches with at most
        1 / (1 - t) times that probability, so the bound below keeps the total error across steps within budget.
        """
        t = self.min_percent / 100
        bound = self.miss_probability / 2 * (1 - t) / self.batches
        min_matches = []
        for n in range(
            self.batch_hashes, self.batch_hashes * self.batches + 1, self.batch_hashes
        ):
            posterior = np.cumsum(
                [comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n + 1)]
            )
            min_matches.append(int(np.searchsorted(posterior, bound)))
        return min_matches

    def band_keys(self, shingles: Shingles) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each text and band."""
        min_hashes = shingles.min_hashes(self.bands * self.band_rows, [self.seed, 0])
        keys = np.tile(
            np.arange(self.bands, dtype=np.uint64) * HASH_MULTIPLIER,
            (len(min_hashes), 1),
        )
        for row in range(self.band_rows):
            keys = _mix_bits(keys + min_hashes[:, row :: self.band_rows])
        return keys.view(np.int64)

    def signatures(self, shingles: Shingles) -> np.ndarray:
        """Return each text's signature for the Bayesian test, one byte per hash. Collisions only reduce pruning."""
        return (
            shingles.min_hashes(self.batch_hashes * self.batches, [self.seed, 1]) >> 1
        ).astype(np.uint8, order="C")

    def survivors(
        self, signatures: np.ndarray, query_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that pass the Bayesian test for ``query_idx``. Pruned pairs skip later batches."""
        matches = np.zeros(len(candidates), np.int64)
        for step, min_matches in enumerate(self.least_matches):
            batch = signatures[
                :, step * self.batch_hashes : (step + 1) * self.batch_hashes
            ]
            matches += (batch[candidates] == batch[query_idx]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                break
        return candidates

    def is_reached(
        self,
        intersection_sizes: np.ndarray,
        query_size: int,
        candidate_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, given its intersection and set sizes."""
        return 100 * intersection_sizes >= self.min_percent * (
            query_size + candidate_sizes - intersection_sizes
        )


class Shingles:
    """Shingles for a batch of texts, as sequences of word ids. Lowercasing and whitespace splitting are ASCII-only."""

    def __init__(self, texts: pa.Array, width: int):
        words, word_counts = _words(texts)
        self._vocabulary = words.dictionary
        # Pad texts with fewer than ``width`` words to one full shingle, using word id 0.
        padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
        self._numbers = np.insert(
            words.indices.to_numpy() + 1, np.repeat(np.cumsum(word_counts), padding), 0
        )
        lengths = word_counts + padding
        self._counts = np.maximum(lengths - width + 1, 0)
        self._owners = np.repeat(np.arange(len(texts)), self._counts)
        skipped = lengths - self._counts
        self._starts = (
            np.arange(len(self._owners)) + (np.cumsum(skipped) - skipped)[self._owners]
        )
        self._width = width

    def sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as collision-free codes, comparable only within this batch."""
        base = len(self._vocabulary) + 1
        codes = np.zeros(len(self._starts), np.int64)
        for offset in range(self._width):
            if (int(codes.max(initial=0)) + 1) * base >= 2**63:
                codes = np.unique(codes, return_inverse=True)[1]
            codes = codes * base + self._numbers[self._starts + offset]
        sorted_codes = map(np.sort, np.split(codes, np.cumsum(self._counts)[:-1]))
        return [
            np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]])
            for arr in sorted_codes
        ]

    def min_hashes(self, num_hashes: int, seed: list[int]) -> np.ndarray:
        """Return ``num_hashes`` MinHash values per text, or zeros for a text without shingles."""
        multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=num_hashes, dtype=np.uint32
            )
            | 1
        )
        non_empty = np.flatnonzero(self._counts)
        offsets = (np.cumsum(self._counts) - self._counts)[non_empty]
        minima = np.zeros((num_hashes, len(self._counts)), np.uint32)
        permuted = np.empty_like(self._odd_hashes)
        for row, multiplier in zip(minima, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(self._odd_hashes, multiplier, out=permuted), offsets
            )
        return minima.T

    @cached_property
    def _odd_hashes(self) -> np.ndarray:
        """A well-mixed odd 32-bit hash per shingle. Multiplying by an odd number permutes the hash space."""
        words = self._vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.array([0, *map(xxh3_64_intdigest, words)], np.uint64)[
            self._numbers
        ]
        hashes = np.zeros(len(self._starts), np.uint64)
        for offset in range(self._width):
            hashes = _mix_bits(hashes + word_hashes[self._starts + offset])
        return hashes.astype(np.uint32) | 1


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the lowercased, dictionary-encoded words of all texts in order, and the word count per text."""
    data, text_offsets = flatten_bytes(texts)
    in_word = ~is_space(data)
    follows_boundary = np.concatenate([[True], ~in_word])
    follows_boundary[text_offsets] = True
    is_word_start = in_word & follows_boundary[:-1]
    word_bytes = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    return to_binary_array(word_bytes, word_offsets).dictionary_encode(), np.diff(
        np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))
