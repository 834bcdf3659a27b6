"""Tests for periodic run detection against a brute-force search of every period and position."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.internal_matching import NOT_FOUND, SuccessorTree, sort_suffixes
from reelrank.llm.periodic_runs import RunRule, collapse_runs, find_runs
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents

# Generates sequences of repeated blocks, where each block can itself contain repeats.
NESTED_REPEATS_STRATEGY = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 6)), max_size=3).map(
        lambda parts: [
            symbol for block, repeats in parts for symbol in block * repeats
        ][:600]
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_runs(words: list, rule: RunRule = RunRule()) -> list[tuple]:
    """Return ``(start, length, period)`` for each run, keeping only its smallest period."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        match_boundaries = np.diff(
            symbols[period:] == symbols[:-period], prepend=False, append=False
        )
        for start, end in np.flatnonzero(match_boundaries).reshape(-1, 2).tolist():
            if end + period - start >= max(rule.min_words, rule.min_repeats * period):
                periods.setdefault((start, end + period - start), period)
    runs = [(start, length, period) for (start, length), period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_runs(words: list[str], runs: list[tuple]) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


@given(NESTED_REPEATS_STRATEGY)
def test_suffix_array_is_sorted_and_block_ranges_match_occurrences(symbols):
    suffixes, blocks = sort_suffixes(np.array(symbols, np.int64))
    assert suffixes.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])
    for start, length, low, high in list(zip(*blocks))[::25]:
        block = symbols[start : start + length]
        occurrences = [
            i for i in range(len(symbols)) if symbols[i : i + length] == block
        ]
        assert sorted(suffixes[low:high]) == occurrences


@pytest.mark.parametrize("size", [1, 2, 63, 64, 300])
def test_range_successors_match_linear_scan(size):
    rng = np.random.default_rng(size)
    values = rng.permutation(size)
    min_values = rng.integers(0, size + 1, 500)
    lows, highs = np.sort(rng.integers(0, size + 1, (2, 500)), axis=0)
    assert SuccessorTree(values).successors(lows, highs, min_values).tolist() == [
        min(
            (value for value in values[low:high] if value >= min_value),
            default=NOT_FOUND,
        )
        for low, high, min_value in zip(lows, highs, min_values)
    ]


@settings(max_examples=500, deadline=None)
@given(
    NESTED_REPEATS_STRATEGY, st.builds(RunRule, st.integers(1, 12), st.integers(4, 5))
)
def test_finds_all_nested_and_overlapping_runs(symbols, rule):
    assert list(zip(*find_runs(np.array(symbols, np.int64), rule))) == brute_force_runs(
        symbols, rule
    )


def test_finds_minimum_length_run_for_every_period_and_offset():
    for period in range(1, 35):
        for offset in range(35):
            length = max(6, 4 * period)
            symbols = np.append(100 + np.arange(offset), np.arange(length) % period)
            assert list(zip(*find_runs(symbols))) == [(offset, length, period)]
            assert not len(find_runs(symbols[:-1])[0])


def test_collapses_runs_in_each_document_independently(spark):
    def generate_repetitive_text(seed: int) -> str:
        rng = random.Random(seed)
        phrases = [
            rng.choices(["ha", "Ha", "hé"], k=rng.randint(1, 3))
            for _ in range(seed % 6)
        ]
        words = [word for phrase in phrases for word in phrase * rng.randint(1, 7)]
        words *= rng.randint(1, 5)
        return "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)

    rows = [(seed, generate_repetitive_text(seed)) for seed in range(200)]
    collapsed_df = collapse_runs(documents(spark, rows).select("doc_id", "text"))
    for doc_id, text, runs, n_dropped in collect_sorted_rows(collapsed_df):
        words = split_words(rows[doc_id][1])
        assert runs == brute_force_runs(words)
        assert split_words(text) == remove_repeated_runs(words, runs)
        assert n_dropped == len(words) - len(split_words(text))


def test_collapse_preserves_surrounding_whitespace_and_avoids_shuffle(spark):
    docs_df = spark.createDataFrame(
        [(" Menu:\n\n" + "buy  now\t" * 5 + "\nEnd. ",)], "text string"
    )
    assert collect_sorted_rows(collapse_runs(docs_df)) == [
        (" Menu:\n\nbuy  now\t\nEnd. ", [(1, 10, 2)], 8)
    ]
    assert "Exchange" not in get_physical_plan(collapse_runs(docs_df))


def test_edge_case_rows_and_extra_columns_pass_through(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    collapsed_df = collapse_runs(docs_df.withColumn("runs", docs_df["key"]))
    assert collapsed_df.columns == [*docs_df.columns, "runs", "n_dropped"]
    assert_same_rows(
        collapsed_df, [(*row, [], 0) for row in collect_sorted_rows(docs_df)]
    )
    assert collapse_runs(docs_df.limit(0)).count() == 0


def test_collapses_very_long_period_and_very_long_run(spark):
    docs_df = documents(spark, [(1, f"{LONG_TEXT} " * 4), (2, "na " * 300_000)])
    assert_same_rows(
        collapse_runs(docs_df).select("text", "runs"),
        [(f"{LONG_TEXT} ", [(0, 1_000_000, 250_000)]), ("na ", [(0, 300_000, 1)])],
    )


def test_rejects_min_repeats_below_four():
    with pytest.raises(ValueError, match="four repeats"):
        RunRule(min_repeats=3)
