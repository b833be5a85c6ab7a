"""Vectorised 64-bit substring hashing and sliding-window minimizer sampling."""

import numpy as np

HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` words along the first axis."""
    num_ngrams = max(0, len(words) - ngram_size + 1)
    hashes = words[:num_ngrams].astype(np.uint64)
    for offset in range(1, ngram_size):
        hashes *= np.uint64(HASH_BASE)
        hashes += words[offset : offset + num_ngrams]
    return mix64(hashes)


def might_be_in(hashes: np.ndarray, reference_hashes: np.ndarray) -> np.ndarray:
    """Test `hashes` for membership in `reference_hashes`: few false positives, no false negatives."""
    bits = min(len(reference_hashes).bit_length() + 7, 24)
    table = np.zeros(2**bits, bool)
    table[reference_hashes >> (32 - bits)] = True
    return table.take(hashes >> (32 - bits))


class SubstringHasher:
    """Compute polynomial hashes of arbitrary substrings from a single prefix-sum pass."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, symbols: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        size = len(symbols) + 1
        if size > len(self._powers):
            self._powers = np.cumprod(np.full(size + size // 4, HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(size + size // 4, pow(HASH_BASE, -1, 2**64), np.uint64)
            )
        prefix_sums = np.zeros(size, np.uint64)
        np.multiply(symbols, self._powers[1:size], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        hashes = prefix_sums[stops] - prefix_sums[starts]
        hashes *= self._inverses[:size][starts]
        return hashes


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of `width` hashes, by their upper 32 bits.

    The result depends only on a window's contents, so identical windows select the same element.
    """
    minima = hashes & np.uint64(0xFFFFFFFF00000000)
    minima |= np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)
