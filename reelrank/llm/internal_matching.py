"""Internal pattern matching: finding where a block of a sequence recurs within that sequence.

The suffixes that start with a block form one interval of the suffix array, so the block's next
occurrence is the smallest entry of that interval after its own position. A wavelet tree over the
suffix array answers such *range successor* queries (Keller, Kopelowitz, Landau Feibish and
Lewenstein, "Generalized Substring Compression", 2014).
"""

from typing import NamedTuple

import numpy as np

from reelrank.llm.batches import run_bounds
from reelrank.llm.fm_index import RankBitVector

NOT_FOUND = -1
QUERIES_PER_STEP = 1 << 14


class Blocks(NamedTuple):
    """Blocks of a sequence, each with the suffix array interval of the suffixes it prefixes."""

    places: np.ndarray
    lengths: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class SuccessorTree:
    """A wavelet tree, in matrix layout, over a permutation of ``0 .. n - 1``."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(len(values).bit_length())):
            is_set = values & (1 << bit) != 0
            self._levels.append((bit, RankBitVector(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def successors(
        self, lows: np.ndarray, highs: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= the threshold in each ``[low, high)``, or ``NOT_FOUND``.

        Thresholds must be at most ``n``. A single descent follows the threshold's bits. Whenever it
        takes the zero branch, a non-empty one branch becomes the *fallback* range, which then
        descends towards its own minimum.
        """
        exact = np.stack([lows, highs])
        fallback = np.zeros_like(exact)
        fallback_value = np.zeros_like(thresholds)
        for bit, level in self._levels:
            ranks = level.rank(fallback)
            all_ones = fallback[1] - fallback[0] == ranks[1] - ranks[0]
            fallback = np.where(all_ones, level.zeros + ranks, fallback - ranks)

            ranks = level.rank(exact)
            is_set = thresholds >> bit & 1 == 1
            has_new_fallback = ~is_set & (ranks[0] < ranks[1])
            fallback = np.where(has_new_fallback, level.zeros + ranks, fallback)
            fallback_value = np.where(
                has_new_fallback, thresholds >> bit | 1, fallback_value << 1 | all_ones
            )
            exact = np.where(is_set, level.zeros + ranks, exact - ranks)
        return np.select(
            [exact[0] < exact[1], fallback[0] < fallback[1]],
            [thresholds, fallback_value],
            NOT_FOUND,
        )


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, Blocks]:
    """Return the suffix array and the repeated dyadic blocks, ordered by length and position.

    A dyadic block has a length of 2, 4, 8 and so on, and starts at a multiple of half its length.
    The sort uses prefix doubling and continues only with suffixes that are still tied, so it yields
    those blocks and their intervals as a by-product.
    """
    size, length, keys = len(symbols), 1, symbols
    suffixes = np.arange(size)
    pending = np.arange(size)
    ranks = np.full(size + 1, -1)
    blocks = [np.empty((4, 0), np.int64)]
    while len(pending):
        order = np.argsort(keys)
        suffixes[pending] = positions = suffixes[pending[order]]
        bounds = run_bounds(keys[order])
        sizes = np.diff(bounds)
        ranks[positions] = lows = np.repeat(pending[bounds[:-1]], sizes)
        sizes = np.repeat(sizes, sizes)
        tied = np.flatnonzero(sizes > 1)
        pending = pending[tied]
        positions = positions[tied]
        lows = lows[tied]
        sizes = sizes[tied]
        if length > 1:
            aligned = np.flatnonzero(positions & (length // 2 - 1) == 0)
            aligned = aligned[np.argsort(positions[aligned])]
            interval = lows[aligned], lows[aligned] + sizes[aligned]
            blocks.append(
                np.stack([positions[aligned], np.full(len(aligned), length), *interval])
            )
        keys = lows * (size + 1) + ranks[positions + length]
        length = 2 * length
    return suffixes.astype(np.int32), Blocks(*np.hstack(blocks))


def find_next_occurrences(symbols: np.ndarray) -> tuple[Blocks, np.ndarray]:
    """Return the repeated dyadic blocks and each one's next position, or ``NOT_FOUND``."""
    suffixes, blocks = sort_suffixes(symbols)
    tree = SuccessorTree(suffixes)
    next_positions = np.empty_like(blocks.places)
    for start in range(0, len(next_positions), QUERIES_PER_STEP):
        positions, _, lows, highs = (
            field[start : start + QUERIES_PER_STEP] for field in blocks
        )
        next_positions[start : start + len(positions)] = tree.successors(
            lows, highs, positions + 1
        )
    return blocks, next_positions
