"""Detect and collapse consecutively repeated word sequences in text.

A *run* of period ``q`` is a maximal span in which words ``q`` positions apart are equal, where ``q``
is the smallest such period. Runs typically come from broken scrapers and looping text generators.

For each dyadic block of words, we look for further occurrences in the window of the same length
that follows its start. These form an arithmetic progression whose step is a candidate period. A run
of four periods always contains a block of one to two periods together with its next occurrence, so
no run is missed. Adjacent blocks with the same step are chained and extended to the run boundaries.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct

from reelrank.llm.batches import (
    lengths_to_bounds,
    find_segment_indices,
    map_text_column,
    concat_ranges,
    segment_sums,
)
from reelrank.llm.internal_matching import find_next_occurrences
from reelrank.llm.tables import unwrap_with_columns
from reelrank.llm.words import WHITESPACE_BYTES, TokenizedTexts, build_translation_table
from reelrank.models.arrays import pack_lists

CASE_SENSITIVE_WORD_RULE = build_translation_table(WHITESPACE_BYTES, fold_case=False)
RUN_TYPE = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
FINDINGS_TYPE = pa.struct(
    {"runs": pa.list_(RUN_TYPE), "n_dropped": pa.int64(), "collapsed": pa.string()}
)


@dataclass(frozen=True)
class RunRule:
    """Thresholds for reporting a run: at least ``min_words`` words and ``min_repeats`` periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 4:
            raise ValueError(
                "Dyadic blocks are only sure to find runs of four repeats or more"
            )


def detect_periodic_runs(rule: RunRule = RunRule(), column: str = "text") -> Column:
    """Return a struct column of each text's ``runs``, ``n_dropped`` words and ``collapsed`` text.

    ``collapsed`` is null if no words are dropped. Words are split on ASCII whitespace and compared
    case-sensitively. Each run is ``start, length, period``, measured in words and zero-indexed.
    Runs may overlap or nest, and are sorted by start and then by period.
    """
    return map_text_column(partial(_compute_findings, rule=rule), FINDINGS_TYPE, column)


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse each run in ``text`` to its first period, preserving all rows and columns.

    A word is removed, along with its leading whitespace, if it lies in any run after that run's
    first period. Adds ``runs`` and ``n_dropped`` from ``detect_periodic_runs``, overwriting any
    columns with those names.

    Null and empty texts have no runs and are left unchanged. Long texts are not truncated, so memory
    use grows with word count. Rows are processed independently without a shuffle, so ids, duplicate
    rows and other columns do not affect the result. Empty input returns no rows.
    """
    annotated = docs.select(
        struct("*").alias("row"), detect_periodic_runs(rule).alias("found")
    )
    text = coalesce("found.collapsed", "row.text")
    return unwrap_with_columns(
        annotated.withColumn("row", col("row").withField("text", text)),
        runs=col("found.runs"),
        n_dropped=col("found.n_dropped"),
    )


def find_runs(symbols: np.ndarray, rule: RunRule = RunRule()) -> tuple[np.ndarray, ...]:
    """Return the starts, lengths and periods of runs in non-negative ``symbols``, sorted by start."""
    blocks, next_positions = find_next_occurrences(symbols)
    steps = next_positions - blocks.places
    # Only the shortest blocks that span a period handle it, so each run is found once.
    min_step = np.where(blocks.lengths == 2, 1, blocks.lengths // 2 + 1)
    in_range = (min_step <= steps) & (steps <= blocks.lengths)
    positions = blocks.places[in_range]
    strides = blocks.lengths[in_range] // 2
    steps = steps[in_range]

    is_chain_start = (np.diff(steps, prepend=0) != 0) | (
        np.diff(positions, prepend=0) != strides
    )
    periods = steps[is_chain_start]
    strides = strides[is_chain_start]
    starts = positions[is_chain_start]
    ends = positions[np.roll(is_chain_start, -1)] + 2 * strides
    padded = np.append(symbols, -1)
    starts = starts - _periodic_match_lengths(
        padded, starts - 1, periods, strides, direction=-1
    )
    ends = (
        ends
        + _periodic_match_lengths(padded, ends, periods, strides, direction=1)
        + periods
    )

    lengths = ends - starts
    selected = np.flatnonzero(
        lengths >= np.maximum(rule.min_words, rule.min_repeats * periods)
    )
    selected = selected[np.lexsort((periods[selected], starts[selected]))]
    return starts[selected], lengths[selected], periods[selected]


def _periodic_match_lengths(
    padded: np.ndarray,
    origins: np.ndarray,
    periods: np.ndarray,
    scan_lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count the consecutive symbols from each origin that equal the symbol one period later.

    A mismatch always occurs within ``scan_lengths``; otherwise the next block would be in the chain.
    """
    positions = np.repeat(origins, scan_lengths) + direction * concat_ranges(
        0, scan_lengths
    )
    current, shifted = (
        padded[indices.clip(-1, len(padded) - 1)]
        for indices in (positions, positions + np.repeat(periods, scan_lengths))
    )
    mismatches = np.flatnonzero(current != shifted)
    scan_starts = lengths_to_bounds(scan_lengths)[:-1]
    return mismatches[np.searchsorted(mismatches, scan_starts)] - scan_starts


def _compute_findings(texts: pa.Array, rule: RunRule) -> pa.Array:
    words = TokenizedTexts(texts, CASE_SENSITIVE_WORD_RULE)
    word_ids, vocabulary = words.numbered()
    # Give each text a disjoint range of symbols so that nothing matches across texts.
    symbols = (
        np.repeat(np.arange(len(texts)) * len(vocabulary), words.counts) + word_ids
    )
    starts, lengths, periods = find_runs(symbols, rule)

    size = len(symbols) + 1
    start_counts, end_counts = (
        np.bincount(starts + offsets, minlength=size) for offsets in (periods, lengths)
    )
    drop_mask = np.cumsum(start_counts - end_counts)[:-1] > 0
    text_indices = find_segment_indices(words.bounds, starts)
    runs = pa.StructArray.from_arrays(
        [starts - words.bounds[text_indices], lengths, periods], RUN_TYPE.names
    )
    columns = (
        pack_lists(np.bincount(text_indices, minlength=len(texts)), runs),
        segment_sums(drop_mask, words.bounds),
        _remove_words(words, drop_mask),
    )
    return pa.StructArray.from_arrays(columns, FINDINGS_TYPE.names)


def _remove_words(words: TokenizedTexts, drop_mask: np.ndarray) -> pa.Array:
    """Return each text with masked words removed, or null if unchanged. First words must be unmasked."""
    starts, ends = (
        np.flatnonzero(np.diff(drop_mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    drop_spans = np.column_stack([words.ends[starts - 1], words.ends[ends - 1]])
    span_bounds = np.searchsorted(starts, words.bounds)
    texts = [None] * len(words.counts)
    for row in np.flatnonzero(np.diff(span_bounds)).tolist():
        cut_offsets = (
            drop_spans[span_bounds[row] : span_bounds[row + 1]].ravel().tolist()
        )
        offsets = [words.byte_bounds[row], *cut_offsets, words.byte_bounds[row + 1]]
        texts[row] = b"".join(
            words.raw[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
    return pa.array(texts, pa.binary()).view(pa.string())
