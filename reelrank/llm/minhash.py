"""MinHash signatures of word shingles, bucketed by multi-index hashing or LSH banding."""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from reelrank.llm.words import GOLDEN, mix_uint64

SYMBOL_DTYPE = np.dtype("<u2")
# The low bits of a bucket key store its index among the scheme's keys.
KEY_NUMBER_MASK = (1 << 10) - 1


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the percentage must be 1 to 100"
            )

    def holds(self, shared: np.ndarray, union: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * union


@dataclass(frozen=True)
class KeyScheme:
    """Signature layout and the symbol positions that form each bucket key.

    A signature has ``symbols`` MinHash values, each truncated to ``bits`` bits. Two signatures are
    a candidate pair if they share a key and their Hamming distance is at most ``max_distance``.
    """

    symbols: int
    bits: int
    keys: tuple[tuple[int, ...], ...]
    max_distance: int

    def __post_init__(self):
        if not 1 <= self.bits <= 8 * SYMBOL_DTYPE.itemsize:
            raise ValueError("A symbol has 1 to 16 bits")
        if not 1 <= len(self.keys) <= KEY_NUMBER_MASK + 1 or not all(self.keys):
            raise ValueError("A scheme has 1 to 1,024 keys of at least one symbol")

    def sign(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute a signature for each segment of shingle hashes. Empty segments get zeros."""
        non_empty = bounds[:-1] < bounds[1:]
        starts = bounds[:-1][non_empty]
        values = (shingles >> 32).astype(np.uint32) | 1
        multipliers = mix_uint64(
            np.arange(1, self.symbols + 1, dtype=np.uint64) * GOLDEN
        ).astype(np.uint32)
        min_hashes = np.zeros((self.symbols, len(non_empty)), np.uint64)
        for row, multiplier in zip(min_hashes, multipliers | 1):
            row[non_empty] = np.minimum.reduceat(values * multiplier, starts)
        return np.ascontiguousarray(
            (mix_uint64(min_hashes) >> (64 - self.bits)).T, SYMBOL_DTYPE
        )

    def bucket_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of bucket keys per signature."""
        key_numbers = np.arange(len(self.keys), dtype=np.uint64)
        hashes = key_numbers * GOLDEN
        for positions in np.array(self.keys).T:
            hashes = mix_uint64(hashes + signatures[:, positions])
        return (hashes & ~np.uint64(KEY_NUMBER_MASK) | key_numbers).astype(np.int64)


def build_multi_index_scheme(
    num_chunks: int = 20, chunk_symbols: int = 4, chunk_errors: int = 1, bits: int = 16
) -> KeyScheme:
    """Build a multi-index hashing scheme (Norouzi, Punjani and Fleet, 2012).

    No pair within the distance limit is missed. By the pigeonhole principle, signatures that differ
    in fewer than ``num_chunks * (chunk_errors + 1)`` symbols have a chunk with at most
    ``chunk_errors`` differences. There is a key for every way to omit that many symbols from a
    chunk, so such signatures always share a key.

    The defaults allow 39 differences in 80 symbols. A pair with a similarity of exactly 0.75
    exceeds that with a probability of about one in a million, and closer pairs far more rarely.
    """
    num_symbols = num_chunks * chunk_symbols
    keys = [
        positions
        for start in range(0, num_symbols, chunk_symbols)
        for positions in combinations(
            range(start, start + chunk_symbols), chunk_symbols - chunk_errors
        )
    ]
    return KeyScheme(
        num_symbols, bits, tuple(keys), num_chunks * (chunk_errors + 1) - 1
    )


def tune_lsh_bands(
    similarity: JaccardSimilarity, recall: float = 0.997, max_symbols: int = 64
) -> KeyScheme:
    """Choose the longest (most selective) LSH bands that reach ``recall`` at the similarity threshold.

    The Hamming distance limit only draws on the false negative budget left over after banding.
    """
    match_prob = similarity.percent / 100
    for band_size in range(max_symbols, 0, -1):
        for num_bands in range(1, max_symbols // band_size + 1):
            miss_budget = 1 - recall - (1 - match_prob**band_size) ** num_bands
            if miss_budget > 0:
                num_symbols = band_size * num_bands
                keys = tuple(
                    tuple(range(start, start + band_size))
                    for start in range(0, num_symbols, band_size)
                )
                return KeyScheme(
                    num_symbols,
                    16,
                    keys,
                    _max_hamming_distance(num_symbols, match_prob, miss_budget / 10),
                )
    raise ValueError(f"{max_symbols} symbols cannot reach a recall of {recall}")


def _max_hamming_distance(
    num_symbols: int, match_prob: float, max_miss_rate: float
) -> int:
    tail_prob = 0.0
    for distance in range(num_symbols, 0, -1):
        num_combinations = math.comb(num_symbols, distance)
        tail_prob += (
            num_combinations
            * (1 - match_prob) ** distance
            * match_prob ** (num_symbols - distance)
        )
        if tail_prob > max_miss_rate:
            return distance
    return 0
