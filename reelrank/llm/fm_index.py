"""An FM-index (Ferragina and Manzini, 2000) over one shard's words, with batched phrase search."""

import numpy as np

SAMPLE_RATE = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - np.count_nonzero(bits)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )

    def follow(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions through a stable partition that moves all zeros before all ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletTree:
    """Symbol rank queries using one bit vector per level (Claude and Navarro's wavelet matrix)."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in reversed(range(alphabet_size.bit_length())):
            is_set = symbols & (1 << bit) != 0
            self._levels.append((bit, RankBitVector(is_set)))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        leaf_offsets = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, level in self._levels:
            positions = level.follow(positions, symbols >> bit & 1)
        return positions - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            bits = level.at(positions)
            symbols = symbols << 1 | bits
            positions = level.follow(positions, bits)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """An index over a sequence of non-negative symbols that must end in a unique sentinel."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        suffixes = _build_suffix_array(symbols)
        self._counts = np.bincount(symbols)
        self._smaller = np.cumsum(self._counts) - self._counts
        self._preceding = WaveletTree(symbols[suffixes - 1], len(self._counts))
        is_sampled = suffixes % sample_rate == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the start and end row of each phrase ``symbols[start:end]`` by backward search.

        A negative symbol marks one that is not in the sequence. Absent phrases get an empty range.
        """
        rows = np.zeros((2, len(starts)), np.int64)
        missing_counts = np.append(0, np.cumsum(symbols < 0))
        active = np.flatnonzero(missing_counts[starts] == missing_counts[ends])
        cursor = ends[active] - 1
        rows[0, active] = self._smaller[symbols[cursor]]
        rows[1, active] = rows[0, active] + self._counts[symbols[cursor]]
        while (
            can_extend := (cursor > starts[active])
            & (rows[0, active] < rows[1, active])
        ).any():
            active = active[can_extend]
            cursor = cursor[can_extend] - 1
            symbol = symbols[cursor]
            for bound in rows:
                bound[active] = self._smaller[symbol] + self._preceding.rank(
                    symbol, bound[active]
                )
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start of each row's suffix, by LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._smaller[symbols] + ranks
            steps = steps + 1
        return positions


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:]
    suffixes = np.arange(size)
    rows = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(rows):
        order = np.argsort(keys)
        keys, suffixes[rows] = keys[order], suffixes[rows[order]]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes[rows]] = np.maximum.accumulate(rows * is_boundary[:-1])
        rows = rows[~(is_boundary[:-1] & is_boundary[1:])]
        keys = ranks[suffixes[rows]] * size + ranks[suffixes[rows] + prefix_length]
        prefix_length *= 2
    return suffixes
