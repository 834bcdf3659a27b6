"""Vectorized word tokenization and n-gram hashing for a batch of texts."""

import string
from collections.abc import Container

import numpy as np
import pyarrow as pa

from reelrank.llm.batches import (
    lengths_to_bounds,
    find_segment_indices,
    concat_ranges,
    segment_sums,
)

SPACE_BYTE = ord(" ")
WHITESPACE_BYTES = string.whitespace.encode()
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIXER, SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def build_translation_table(
    separators: Container[int], fold_case: bool = True
) -> bytes:
    """Build a byte table that maps ``separators`` to spaces and, by default, lowercases A-Z."""
    table = bytes(SPACE_BYTE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


WHITESPACE_TRANSLATION = build_translation_table(WHITESPACE_BYTES)
# Keeps letters and digits. All non-ASCII bytes are treated as letters.
ALPHANUMERIC_TRANSLATION = build_translation_table(
    {byte for byte in range(128) if not chr(byte).isalnum()}
)


def mix_uint64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * FIRST_MIXER
    values = (values ^ (values >> 27)) * SECOND_MIXER
    return values ^ (values >> 31)


def concat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the bounds of each value."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes() if data else b"", bounds - bounds[
        0
    ]


class TokenizedTexts:
    """The words of a batch of texts, stored in flat arrays.

    ``starts`` and ``ends`` are each word's byte offsets in ``raw``. Text ``i`` covers the bytes
    ``byte_bounds[i]:byte_bounds[i + 1]`` and the words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, rule: bytes = WHITESPACE_TRANSLATION):
        self.raw, self.byte_bounds = concat_bytes(texts)
        self._folded = self.raw.translate(rule)
        in_word = np.frombuffer(b" " + self._folded + b" ", np.uint8) != SPACE_BYTE
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.ends = np.flatnonzero(is_boundary & in_word[:-1])
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def spelled(self) -> pa.Array:
        """Return the normalized words as a binary array."""
        offsets = lengths_to_bounds(self.ends - self.starts).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self._folded.translate(None, b" ")),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.starts), buffers)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        encoded = self.spelled().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashed(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        remaining = np.repeat(lengths, chunk_counts) - 8 * concat_ranges(
            0, chunk_counts
        )
        windows = np.ndarray(
            len(self._folded), "<u8", self._folded + bytes(8), strides=1
        )
        chunks = windows[np.repeat(self.ends, chunk_counts) - remaining]
        chunks <<= (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        prefix_sums = np.cumsum(mix_uint64(chunks + remaining.view(np.uint64) * GOLDEN))
        return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each word range's text index and its start and end character offsets there."""
        text_indices = find_segment_indices(self.bounds, starts)
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.raw, np.uint8) & 0xC0 == 0x80
        )
        text_start, start, end = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                self.byte_bounds[text_indices],
                self.starts[starts],
                self.ends[ends - 1],
            )
        )
        return text_indices, start - text_start, end - text_start


class RollingHasher:
    """Hashes any word range in constant time, as a difference of polynomial prefix sums."""

    def __init__(self, word_hashes: np.ndarray, base: np.uint64 = GOLDEN):
        count = len(word_hashes)
        powers = np.cumprod(np.full(count, base))
        self._sums = np.append(np.uint64(0), np.cumsum(word_hashes * powers))
        self._inverses = np.cumprod(
            np.full(count + 1, pow(int(base), -1, 1 << 64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_uint64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )


def get_shingle_spans(
    range_starts: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each shingle's start and end word index, and the bounds of each range's shingles.

    A range of fewer than ``width`` words yields one shingle, and an empty range yields none.
    """
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(range_starts, shingle_counts)
    return (
        starts,
        starts + np.repeat(np.minimum(word_counts, width), shingle_counts),
        lengths_to_bounds(shingle_counts),
    )


def count_distinct_per_segment(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the distinct values in each segment. Sorts the segments in place."""
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    return segment_sums(is_first[:-1], bounds)
