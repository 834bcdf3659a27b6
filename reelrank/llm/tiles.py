"""Task-side processing of *tiles*, the bounded-size partitions of signature buckets.

Input rows are sorted by ``tile``. Two rows in a tile are compared unless they share a ``label``
(already connected) or a non-zero ``side`` (compared in another tile).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.batches import (
    lengths_to_bounds,
    find_segment_indices,
    concat_ranges,
    run_bounds,
    runs,
    segment_sums,
)
from reelrank.llm.minhash import SYMBOL_DTYPE, KeyScheme, JaccardSimilarity
from reelrank.llm.words import TokenizedTexts, concat_bytes, get_shingle_spans

# Sentinel ``key_number`` for a tile that covers multiple buckets.
ANY_KEY = -1


def with_candidates(batches: Iterable[pa.RecordBatch], scheme: KeyScheme) -> Iterator:
    """Yield the rows that belong to a candidate pair and therefore need their text loaded."""
    for batch in _rebatch_by_tile(batches):
        is_candidate = np.zeros(len(batch), bool)
        for pairs in _find_candidate_pairs(batch, scheme):
            is_candidate[pairs] = True
        yield batch.filter(is_candidate)


def confirmed_links(
    batches: Iterable[pa.RecordBatch], scheme: KeyScheme, similarity: JaccardSimilarity
) -> Iterator[tuple]:
    """Yield ``left, right`` ids of verified pairs: a spanning forest of each tile's similar rows."""
    for batch in _rebatch_by_tile(batches):
        tile_bounds = run_bounds(batch["tile"].to_numpy())
        tile_bytes = segment_sums(
            pc.binary_length(batch["text"]).to_numpy(), tile_bounds
        )
        for start, end in runs(tile_bytes, 2 << 20):
            chunk = batch[tile_bounds[start] : tile_bounds[end]]
            yield tuple(
                chunk["id"].to_numpy()[_find_spanning_links(chunk, scheme, similarity)]
            )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = run_bounds(combined["tile"].to_numpy())[-2]
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending


def _find_candidate_pairs(
    batch: pa.RecordBatch, scheme: KeyScheme
) -> Iterator[np.ndarray]:
    """Yield row index pairs with similar signatures, each only under its first shared key."""
    tile_sizes = np.diff(run_bounds(batch["tile"].to_numpy()))
    tile_sizes = np.repeat(tile_sizes, tile_sizes)
    # Sort the largest tiles first, so the rows to compare at each ``offset`` form a prefix.
    order = np.argsort(-tile_sizes, kind="stable")
    tile, label, side, key_number = (
        batch[name].to_numpy()[order]
        for name in ("tile", "label", "side", "key_number")
    )
    signatures = np.frombuffer(
        concat_bytes(batch["signature"])[0], SYMBOL_DTYPE
    ).reshape(len(batch), -1)
    symbols = np.ascontiguousarray(signatures[order].T)
    keys = np.array(scheme.keys)
    for offset in range(1, tile_sizes.max()):
        prefix_length = np.count_nonzero(tile_sizes > offset)
        left = slice(0, prefix_length - offset)
        right = slice(offset, prefix_length)
        is_equal = symbols[:, left] == symbols[:, right]
        candidates = np.flatnonzero(
            (tile[left] == tile[right])
            & (label[left] != label[right])
            & ((side[left] != side[right]) | (side[left] == 0))
            & (
                is_equal.sum(axis=0, dtype=np.int16)
                >= scheme.symbols - scheme.max_distance
            )
        )
        key_matches = is_equal.take(candidates, axis=1)[keys].all(axis=1)
        tile_key = key_number[candidates]
        candidates = candidates[
            np.where(
                tile_key == ANY_KEY,
                key_matches.any(0),
                key_matches.argmax(0) == tile_key,
            )
        ]
        yield np.stack([order[candidates], order[candidates + offset]])


def _find_spanning_links(
    batch: pa.RecordBatch, scheme: KeyScheme, similarity: JaccardSimilarity
) -> np.ndarray:
    pairs = np.hstack(
        [np.empty((2, 0), np.int64), *_find_candidate_pairs(batch, scheme)]
    )
    left_rows, right_rows = pairs[:, np.argsort(pairs[0], kind="stable")]
    shingles, bounds = _build_shingle_sets(batch["text"], similarity.shingle_words)
    set_sizes = np.diff(bounds)
    in_left_set = np.zeros(shingles.max(initial=0) + 1, bool)
    tile_bounds = run_bounds(batch["tile"].to_numpy())
    labels = batch["label"].to_numpy().copy()
    left_bounds = run_bounds(left_rows)
    links = []
    for start, end, tile in zip(
        left_bounds[:-1],
        left_bounds[1:],
        find_segment_indices(tile_bounds, left_rows[left_bounds[:-1]]),
    ):
        left = left_rows[start]
        candidates = right_rows[start:end]
        candidates = candidates[labels[candidates] != labels[left]]
        if not len(candidates):
            continue
        left_shingles = shingles[bounds[left] : bounds[left + 1]]
        lengths = set_sizes[candidates]
        in_left_set[left_shingles] = True
        overlap = segment_sums(
            in_left_set[shingles[concat_ranges(bounds[candidates], lengths)]],
            lengths_to_bounds(lengths),
        )
        in_left_set[left_shingles] = False
        tile_labels = labels[tile_bounds[tile] : tile_bounds[tile + 1]]
        for right in candidates[
            similarity.holds(overlap, len(left_shingles) + lengths - overlap)
        ]:
            if labels[right] != labels[left]:
                tile_labels[tile_labels == labels[right]] = labels[left]
                links.append((left, right))
    return np.array(links, np.int64).reshape(-1, 2).T


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as exact ids (not hashes), and the per-text bounds."""
    words = TokenizedTexts(texts)
    word_ids, vocabulary = words.numbered()
    word_ids = np.append(word_ids + 1, np.zeros(width, np.int32))
    radix = len(vocabulary) + 1
    starts, ends, bounds = get_shingle_spans(words.bounds[:-1], words.counts, width)
    codes = np.zeros(len(starts), np.int64)
    for offset in range(width):
        if (int(codes.max(initial=0)) + 1) * radix >= 1 << 63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * radix + word_ids[starts + offset] * (starts + offset < ends)
    codes = np.unique(codes, return_inverse=True)[1]
    text_shingles = np.sort(
        np.repeat(np.arange(len(texts)), np.diff(bounds)) << 32 | codes
    )
    text_shingles = text_shingles[run_bounds(text_shingles)[:-1]]
    return text_shingles & 0xFFFFFFFF, np.searchsorted(
        text_shingles, np.arange(len(texts) + 1) << 32
    )
