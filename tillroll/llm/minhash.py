"""Shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012), using the variant that verifies the remaining pairs exactly.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import xxhash

from tillroll.llm import batches
from tillroll.llm.hashing import mix64
from tillroll.llm.words import WordSplitter

NUM_HASHES = 126
HASHES_PER_STEP = 18
MAX_BANDS = 63


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have Jaccard similarity >= `threshold`.

    `tolerance` is the false negative probability allowed at each probabilistic step.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6

    def banding(self) -> tuple[int, int, int]:
        """Return the hashes per band, number of bands and minimum bands a similar pair shares."""
        for width in (3, 2, 1):
            num_bands = min(MAX_BANDS, NUM_HASHES // width)
            if min_shared_bands := self._fewest_successes(
                num_bands, self.threshold**width
            ):
                return width, num_bands, min_shared_bands
        raise ValueError(
            f"a threshold of {self.threshold} is too low for this tolerance"
        )

    def matches_needed(self, num_compared: int) -> int:
        """Return the minimum number of matching hashes needed to keep a candidate pair.

        With fewer, the posterior probability of similarity is below `tolerance`. Given m matches
        out of n and a uniform prior, that probability is an upper tail of the beta distribution,
        and equals the probability of at most m successes in n + 1 trials.
        """
        return min(
            num_compared, self._fewest_successes(num_compared + 1, self.threshold)
        )

    def _fewest_successes(self, trials: int, probability: float) -> int:
        pmf = (
            math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
            for k in range(trials + 1)
        )
        return sum(cdf < self.tolerance for cdf in accumulate(pmf))


def shingle_sets(
    splitter: WordSplitter, texts: list[str], shingle_size: int
) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Too-short texts count as one shingle."""
    words = splitter(texts)
    ngrams = words.ngrams(shingle_size)
    sets = []
    for text, (start, stop) in zip(
        texts, pairwise(words.offsets.tolist()), strict=True
    ):
        if start == stop:
            sets.append(np.array([xxhash.xxh3_64_intdigest(text.encode())], np.uint64))
        else:
            sorted_hashes = np.sort(
                ngrams[start : max(start + 1, stop - shingle_size + 1)]
            )
            sets.append(sorted_hashes[batches.find_run_starts(sorted_hashes)])
    return sets


def compute_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return one MinHash signature per set, using `NUM_HASHES` multiplicative hashes mod 2**32."""
    hashes = np.concatenate(sets).astype(np.uint32) | 1
    starts = batches.lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
    factors = mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
    return np.column_stack(
        [np.minimum.reduceat(hashes * factor, starts) for factor in factors]
    )


def band_keys(signatures: np.ndarray, width: int, num_bands: int) -> np.ndarray:
    """Return LSH band hashes, with one row per band and one column per signature."""
    keys = np.zeros((num_bands, len(signatures)), np.uint64)
    for offset in range(width):
        keys = mix64(keys + signatures[:, offset : width * num_bands : width].T)
    return np.ascontiguousarray(keys)


def prune_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally, dropping pairs with too few matches after each step."""
    matches = np.zeros(len(left), np.int64)
    for num_compared in range(HASHES_PER_STEP, NUM_HASHES + 1, HASHES_PER_STEP):
        step_hashes = signatures[:, num_compared - HASHES_PER_STEP : num_compared]
        matches += np.count_nonzero(step_hashes[left] == step_hashes[right], axis=1)
        is_candidate = matches >= similarity.matches_needed(num_compared)
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def jaccard(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each pair's exact Jaccard similarity. Pairs with the same left set must be adjacent."""
    scores = np.empty(len(left))
    for start, stop in pairwise([*batches.find_run_starts(left).tolist(), len(left)]):
        left_set = sets[left[start]]
        right_sets = [sets[index] for index in right[start:stop].tolist()]
        right_sizes = np.fromiter(map(len, right_sets), np.int64)
        right_shingles = np.concatenate(right_sets)
        is_shared = (
            left_set.take(left_set.searchsorted(right_shingles), mode="clip")
            == right_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, right_sizes.cumsum() - right_sizes
        )
        scores[start:stop] = intersection_sizes / (
            len(left_set) + right_sizes - intersection_sizes
        )
    return scores
