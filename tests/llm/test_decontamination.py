import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.decontamination import (
    PhraseSearch,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from reelrank.llm.fm_index import FMIndex
from reelrank.sources.tables import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_text,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = words(40, 30)
BENCHMARK = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:15])),
    (10, " ".join(QUESTION[5:15])),
    (3, "Why, oh WHY?"),
    (4, LONG_TEXT[-200:]),
    (5, generate_text(3)[:100]),
    (6, generate_text(2)[:100]),
    (7, None),
    (8, "?!"),
    (None, "nameless item"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (
        1,
        f"🎬 {' - '.join(QUESTION[3:20])}; {generate_text(41)} {' '.join(QUESTION[:9])}",
    ),
    (2, "why oh why oh why, then a nameless item and why oh"),
    (3, "why " + " ".join(QUESTION[9:18])),
]


def find_words(text: str | None) -> list[re.Match]:
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(doc_id: int | None, text: str | None) -> tuple:
    ngram_index = {}
    for item_id, item_text in BENCHMARK:
        tokens = [match[0] for match in find_words(item_text)]
        for start in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    tokens = tuple(match[0] for match in find_words(text))
    hit_positions = set()
    matched_items = set()
    for ngram_size in set(map(len, ngram_index)):
        for start in range(len(tokens) - ngram_size + 1):
            if item_ids := ngram_index.get(tokens[start : start + ngram_size]):
                hit_positions.update(range(start, start + ngram_size))
                matched_items.update(str(item_id) for item_id in item_ids - {None})
    return doc_id, len(tokens), len(hit_positions), sorted(matched_items)


@given(
    st.lists(st.integers(0, 2), max_size=60),
    st.lists(st.integers(0, 2), min_size=1, max_size=4),
    st.sampled_from([1, 3, 16]),
)
@settings(deadline=None, database=None)
def test_fm_index_locates_all_occurrences(text, phrase, sample_rate):
    index = FMIndex(np.array([*text, 3], np.int32), sample_rate)
    symbols = np.array([symbol if symbol in text else -1 for symbol in phrase])
    (start,), (end,) = index.search(symbols, np.array([0]), np.array([len(phrase)]))
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(start, end))) == expected


@pytest.mark.parametrize(
    "search",
    [PhraseSearch(), PhraseSearch(shard_bytes=500, block_bytes=500)],
    ids=["one block", "small shards and blocks"],
)
def test_contamination_matches_brute_force(spark, search):
    docs = documents(spark, ROWS)
    benchmark_df = create_small_df(spark, BENCHMARK, ITEMS_SCHEMA)
    expected = [brute_force_contamination(*row) for row in ROWS]
    assert [row[2:] for row in expected[-3:]] == [
        (17, ["10", "2"]),
        (7, ["3"]),
        (0, []),
    ]
    assert_same_rows(
        find_contamination(docs, benchmark_df, search).drop("spans"), expected
    )
    clean_rows = [row for row, result in zip(ROWS, expected) if not result[2]]
    assert_same_rows(
        drop_contaminated(docs, benchmark_df, search), documents(spark, clean_rows)
    )


def test_merges_and_removes_contaminated_spans(spark):
    rows = [
        (1, "É🎬: Why oh why, OH why? No. Nameless item"),
        (2, None),
        (3, "why not"),
    ]
    cleaned_df = remove_contaminated_spans(
        documents(spark, rows), create_small_df(spark, BENCHMARK, ITEMS_SCHEMA)
    )
    assert_same_rows(cleaned_df, [(1, "É🎬: ? No. "), *rows[1:]])


def test_removes_spans_per_row_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "A nameless item."),
        (1, "A clean text."),
        (1, "So why oh why?"),
        (1, None),
    ]
    rows += [(None, "Nameless item!")] * 2
    cleaned_df = remove_contaminated_spans(
        documents(spark, rows), create_small_df(spark, BENCHMARK, ITEMS_SCHEMA)
    )
    assert_same_rows(
        cleaned_df,
        [(1, "A ."), rows[1], (1, "So ?"), rows[3], (None, "!"), (None, "!")],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    empty_benchmark_df = create_small_df(spark, [], ITEMS_SCHEMA)
    assert find_contamination(
        documents(spark, []), create_small_df(spark, BENCHMARK, ITEMS_SCHEMA)
    ).isEmpty()
    assert_same_rows(
        find_contamination(
            documents(spark, [(1, "two words"), (2, None)]), empty_benchmark_df
        ),
        [(1, 2, 0, [], []), (2, 0, 0, [], [])],
    )
