"""Detection of benchmark phrases in training documents, using an FM-index per document shard.

Each task indexes its own documents one shard at a time, so texts are never shuffled. The benchmark
is sent to the tasks in blocks sized by measured bytes, and each block costs one pass over the data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from reelrank.llm.batches import (
    lengths_to_bounds,
    find_segment_indices,
    map_text_column,
    concat_ranges,
    run_bounds,
    text_or_empty,
)
from reelrank.llm.fm_index import FMIndex
from reelrank.llm.spans import merge_spans, replace_spans
from reelrank.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedTexts,
    get_shingle_spans,
)
from reelrank.models.arrays import pack_lists
from reelrank.scratch import materialize, materialize_measured

SPAN_TYPE = pa.struct(
    {name: pa.int32() for name in ("start", "end", "first_word", "end_word")}
)
HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class PhraseSearch:
    """Configuration for the benchmark phrase search.

    A phrase is any ``window_words`` consecutive words of an item, or all of a shorter item.
    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    ``shard_bytes`` of documents are indexed at a time, against ``block_bytes`` of benchmark.
    """

    window_words: int = 10
    shard_bytes: int = 4 << 20
    block_bytes: int = 16 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: PhraseSearch = PhraseSearch()
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids`` for every row of ``docs``.

    ``spans`` are the merged matches of phrases from the benchmark (``item_id, text``), and
    ``n_hit`` counts the words in them. ``item_ids`` lists matched ids as sorted, distinct strings.

    Null and empty texts in either input have no words. An item with a null id still matches but is
    not listed. Duplicate rows each get the same result, and rows with a null id are searched like
    any other. An empty benchmark matches nothing, and an empty ``docs`` returns no rows. Very long
    texts are indexed and searched without being split.
    """
    return (
        _find_hits_by_row(docs, benchmark, config).select("row.doc_id", "*").drop("row")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, config: PhraseSearch = PhraseSearch()
) -> DataFrame:
    """Return ``doc_id, text`` for every row, with its ``find_contamination`` spans removed."""
    matches = _find_hits_by_row(docs, benchmark, config).filter("n_hit > 0")
    matches = materialize(matches.select("row", "spans").distinct())
    cleaned_text = replace_spans(col("text"), col("spans")).alias("text")
    return (
        docs.select(_row_key(), "text")
        .join(matches, "row", "left")
        .select("row.doc_id", cleaned_text)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: PhraseSearch = PhraseSearch()
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, keeping all their columns."""
    for block_index, hits in enumerate(_find_hits_by_block(benchmark, config)):
        docs = (materialize(docs) if block_index else docs).filter(
            size(hits["spans"]) == 0
        )
    return docs


def _row_key() -> Column:
    """Build a join key from the id and text hash, since ids may be null or non-unique."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row")


def _find_hits_by_row(
    docs: DataFrame, benchmark: DataFrame, config: PhraseSearch
) -> DataFrame:
    block_results = [
        materialize(docs.select(_row_key(), hits.alias("hits")).select("row", "hits.*"))
        for hits in _find_hits_by_block(benchmark, config)
    ]
    matches = (
        reduce(DataFrame.union, block_results)
        .filter(size("spans") > 0)
        .drop("n_words")
        .distinct()
    )
    word_count = (F.max("end_word") - F.min("first_word")).alias("words")
    spans = merge_spans(
        matches.select("row", inline("spans")), ["row"], word_count
    ).groupBy("row")
    spans = spans.agg(
        F.sum("words").alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )
    item_ids = sort_array(
        array_distinct(array_compact(flatten(collect_list("item_ids"))))
    )
    matches = materialize(
        spans.join(matches.groupBy("row").agg(item_ids.alias("item_ids")), "row")
    )
    return (
        block_results[0]
        .select("row", "n_words")
        .join(matches, "row", "left")
        .select(
            "row",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def _find_hits_by_block(benchmark: DataFrame, config: PhraseSearch) -> Iterator[Column]:
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 8
    items, metrics = materialize_measured(items, size=F.sum(item_bytes))
    num_blocks = math.ceil((metrics["size"] or 1) / config.block_bytes)
    for block_index in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_index
        ).toArrow()
        phrase_index = _PhraseIndex(block_items, config.window_words)
        yield map_text_column(
            phrase_index.hits_in, HITS_TYPE, most_bytes=config.shard_bytes
        )


class _PhraseIndex:
    """The phrases of one block of the benchmark."""

    def __init__(self, items: pa.Table, width: int):
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC_TRANSLATION)
        self.item_ids = items["item_id"].combine_chunks()
        self.numbers, self.vocabulary = words.numbered()
        self.firsts, self.ends, self.bounds = get_shingle_spans(
            words.bounds[:-1], words.counts, width
        )

    def hits_in(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, ALPHANUMERIC_TRANSLATION)
        num_texts = len(texts)
        word_ids, vocabulary = words.numbered()
        # Terminate each text with a unique sentinel so that no match crosses a text boundary.
        sentinels = np.arange(num_texts, dtype=np.int32) + len(vocabulary)
        index = FMIndex(np.insert(word_ids, words.bounds[1:], sentinels))
        symbols = (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self.numbers]
        )
        start_rows, end_rows = index.search(symbols, self.firsts, self.ends)

        # Phrases with the same start row and length are identical, so locate each group only once.
        phrases = np.flatnonzero(start_rows < end_rows)
        lengths = self.ends - self.firsts
        phrase_keys = start_rows[phrases] << 32 | lengths[phrases]
        phrases = phrases[np.argsort(phrase_keys)]
        group_bounds = run_bounds(np.sort(phrase_keys))
        unique_phrases = phrases[group_bounds[:-1]]
        match_counts = (end_rows - start_rows)[unique_phrases]
        positions = index.locate(
            concat_ranges(start_rows[unique_phrases], match_counts)
        )
        text_indices = find_segment_indices(
            lengths_to_bounds(words.counts + 1), positions
        )
        group_ids = np.repeat(np.arange(len(unique_phrases)), match_counts)

        spans = _merge_word_spans(
            words, positions - text_indices, lengths[unique_phrases][group_ids]
        )
        text_indices, group_ids = np.divmod(
            np.unique(text_indices << 32 | group_ids), 1 << 32
        )
        group_sizes = np.diff(group_bounds)[group_ids]
        item_indices = find_segment_indices(
            self.bounds, phrases[concat_ranges(group_bounds[group_ids], group_sizes)]
        )
        text_indices, item_indices = np.divmod(
            np.unique(np.repeat(text_indices, group_sizes) << 32 | item_indices),
            1 << 32,
        )
        item_ids = pack_lists(
            np.bincount(text_indices, minlength=num_texts),
            self.item_ids.take(item_indices),
        )
        return pa.StructArray.from_arrays(
            [words.counts, spans, item_ids], fields=list(HITS_TYPE)
        )


def _merge_word_spans(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Merge overlapping word ranges and return a list of spans for each text."""
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    is_span_start = starts >= np.append(0, max_ends)[:-1]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    text_indices, *text_offsets = words.spans(starts, ends)
    word_offsets = (
        starts - words.bounds[text_indices],
        ends - words.bounds[text_indices],
    )
    columns = [column.astype(np.int32) for column in (*text_offsets, *word_offsets)]
    spans = pa.StructArray.from_arrays(columns, fields=list(SPAN_TYPE))
    return pack_lists(np.bincount(text_indices, minlength=len(words.counts)), spans)
