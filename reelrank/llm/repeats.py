"""Detect passages repeated across documents using MinHash LSH on paragraphs.

A paragraph is a line or a block of short lines; blocks are invariant to line wrapping. Paragraphs
with an LSH band collision are verified on their full shingle sets. The connected components of the
verified pairs form clusters, in which only the first document keeps its copy. Lines of any length
are matched, and the minimum length applies to a run of lines aligned with one earlier text. A
single edit can make a short line dissimilar, so a run with gaps is also compared as a whole.

Paragraph matching misses passages embedded in a paragraph or split across short ones. To find
these, *windows* are also sampled from each text at positions chosen by the minimum shingle hash.
Copies of a passage yield the same windows, which are clustered in the same way. A window is only a
seed that represents its surrounding context. Where the context differs between copies, every
minimum-length n-gram in it is matched separately to find the exact boundaries of the repeat.
Among copies with identical context, only the first and last documents need this step.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reelrank.llm.batches import (
    map_batches,
    find_segment_indices,
    concat_ranges,
    run_bounds,
    slice_text_batches,
    text_or_empty,
)
from reelrank.llm.collisions import find_duplicate_key_records
from reelrank.llm.linking import cluster_similar_items, signatures_to_binary
from reelrank.llm.minhash import KeyScheme, JaccardSimilarity, tune_lsh_bands
from reelrank.llm.spans import merge_spans, replace_spans
from reelrank.llm.tables import materialize_bucketed, releasing_shuffles
from reelrank.llm.words import (
    FIRST_MIXER,
    RollingHasher,
    TokenizedTexts,
    mix_uint64,
    get_shingle_spans,
)
from reelrank.models.arrays import pack_lists
from reelrank.scratch import TempTableGroup, materialize, materialize_measured

# ``key`` and ``check`` form a 96-bit digest of the unit's words.
# A window's span includes its surrounding context, and ``around`` is the digest of that span.
UNITS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "word": pa.int32(),
        "n_words": pa.int32(),
        "key": pa.int64(),
        "check": pa.int32(),
        "around": pa.int64(),
    }
)
PARAGRAPHS_SCHEMA = UNITS_SCHEMA.append(pa.field("signature", pa.binary()))
# Composite key: a span belongs to one text, but several texts may share a ``doc_id``.
TEXT_KEY = ["doc_id", "text_hash"]
# ``start`` and ``end`` are character offsets; ``word`` is the word offset of the span's start.
SPAN_COLUMNS = (*TEXT_KEY, "start", "end", "word", "n_words")
# ``is_between`` is true if both an earlier and a later document have a copy with the same context.
COPY_TYPE = pa.struct(
    [
        *map(UNITS_SCHEMA.field, SPAN_COLUMNS),
        ("id", pa.int64()),
        ("is_between", pa.bool_()),
    ]
)
# Aggregates per group of identical units: min paragraph id (null for windows), min and max
# ``doc_id``, and min and max ``around``.
GROUP_AGGREGATES = {
    "original": F.min,
    "first": F.min,
    "last": F.max,
    "low": F.min,
    "high": F.max,
}
GROUPS_SCHEMA = pa.schema(
    [
        UNITS_SCHEMA.field("key"),
        UNITS_SCHEMA.field("check"),
        ("copies", pa.list_(COPY_TYPE)),
    ]
    + [(name, pa.int64()) for name in GROUP_AGGREGATES]
)


@dataclass(frozen=True)
class RepeatRule:
    """Thresholds for detecting repeated passages.

    Similar paragraphs are found with probability at least ``recall``, and are reported when a run
    of them from one text has at least ``min_words`` words. Every exact repeat of that length is
    found in full, regardless of position. Shorter spans are never reported; ``window_words`` only
    affects performance. Lines from one shingle to ``wrap_words`` long may be hard-wrapped text.
    """

    min_words: int = 50
    window_words: int = 35
    similarity: JaccardSimilarity = JaccardSimilarity()
    recall: float = 0.997
    wrap_words: int = 25

    def __post_init__(self):
        min_window_words = max(self.similarity.shingle_words, self.min_words / 2)
        if not min_window_words <= self.window_words < self.min_words:
            raise ValueError(
                "A window must hold a shingle and half of min_words, but not all"
            )


def find_repeated_spans(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Return merged spans repeated across documents as ``doc_id, text_hash, removed, start, end``.

    ``removed`` is false for the document with the lowest id in each cluster. Words are split on
    ASCII whitespace, with A-Z lowercased. Repeats within one id, including duplicate rows, are
    ignored. Texts sharing an id get separate spans, identified by ``text_hash`` (``xxhash64``).
    Null, empty and short texts, rows with a null id, and empty inputs produce no spans. Very long
    texts are searched without truncation.
    """
    return _search(docs, rule)[0]


def remove_repeats(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Return ``doc_id, has_repeats, n_removed_chars, removed_spans, text`` for every row.

    Spans that ``find_repeated_spans`` marks as removed are deleted from ``text``; nulls stay null.
    ``has_repeats`` is also true for a document that keeps the only remaining copy of a passage.
    """
    spans, texts = _search(docs, rule)
    removed_span = when(col("removed"), struct("start", "end"))
    spans_by_text = spans.groupBy(*TEXT_KEY).agg(
        sort_array(collect_list(removed_span)).alias("spans"),
        F.sum(removed_span["end"] - removed_span["start"]).alias("chars"),
    )
    null_id_docs = docs.select(col("doc_id").cast("long"), "text").filter(
        isnull("doc_id")
    )
    joined = texts.join(spans_by_text, TEXT_KEY, "left")
    return joined.unionByName(null_id_docs, allowMissingColumns=True).select(
        "doc_id",
        col("spans").isNotNull().alias("has_repeats"),
        coalesce("chars", lit(0)).alias("n_removed_chars"),
        coalesce("spans", array()).alias("removed_spans"),
        replace_spans(col("text"), col("spans")).alias("text"),
    )


def _search(docs: DataFrame, rule: RepeatRule) -> tuple[DataFrame, DataFrame]:
    """Return the repeated spans and the texts with non-null ids, both partitioned by ``TEXT_KEY``.

    The texts are shuffled once into a bucketed table, so later joins only shuffle the spans.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    texts = texts.filter(isnotnull("doc_id"))
    spark = docs.sparkSession
    scheme = tune_lsh_bands(rule.similarity, rule.recall)

    with releasing_shuffles(spark):
        unit_tables = TempTableGroup(spark)
        cluster_tables = TempTableGroup(spark)
        with unit_tables.collecting():
            paragraphs, windows = _extract_paragraphs_and_windows(
                texts.withColumn("text", text_or_empty()), rule, scheme
            )
        groups = _group_exact_duplicates(
            paragraphs.unionByName(windows, allowMissingColumns=True)
        )
        exact_copies = _explode_copies(groups.filter(isnotnull("original")))
        duplicates = exact_copies.filter(col("id") != col("original"))
        paragraphs = paragraphs.select("id", *SPAN_COLUMNS, "signature")
        with cluster_tables.collecting():
            paragraphs = materialize_bucketed(
                paragraphs.join(duplicates, "id", "left_anti"), "id"
            )
        unit_tables.remove()

        texts = materialize_bucketed(texts, *TEXT_KEY)
        with_text = partial(_with_span_text, texts=texts)
        with cluster_tables.collecting():
            components = cluster_similar_items(
                paragraphs, with_text, scheme, rule.similarity
            )
        lines = _find_clustered_lines(paragraphs, exact_copies, components)
        cluster_tables.remove()
        passages = _find_aligned_passages(lines, texts, rule)
        exact_repeats = _find_exact_repeats(
            groups.filter("original IS NULL AND first < last"), texts, rule
        )
    long_lines = _select_cross_document_spans(
        lines.filter(col("n_words") >= rule.min_words)
    )
    merged = _merge_adjacent_spans(
        long_lines.union(passages).union(exact_repeats).repartition(*TEXT_KEY),
        "removed",
    )
    return merged.select(*TEXT_KEY, "removed", "start", "end"), texts


def _extract_paragraphs_and_windows(
    texts: DataFrame, rule: RepeatRule, scheme: KeyScheme
) -> tuple[DataFrame, DataFrame]:
    """Materialize all paragraphs, each with a unique ``id``, and the duplicated windows."""
    paragraphs = map_batches(
        texts,
        partial(_emit_paragraph_units, rule=rule, scheme=scheme),
        PARAGRAPHS_SCHEMA,
    )
    paragraphs = paragraphs.withColumn("id", monotonically_increasing_id())
    paragraphs, metrics = materialize_measured(
        paragraphs, words=zeroifnull(F.sum("n_words"))
    )
    estimated_windows = 2 * metrics["words"] // (1 + rule.min_words - rule.window_words)
    return paragraphs, find_duplicate_key_records(
        texts, partial(_emit_window_units, rule=rule), UNITS_SCHEMA, estimated_windows
    )


def _find_clustered_lines(
    paragraphs: DataFrame, exact_copies: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the paragraphs in cross-document clusters.

    Each row has its cluster's ``source`` span and its ``first`` and ``last`` document ids.
    """
    similar = paragraphs.join(components, "id").select(*SPAN_COLUMNS, "component")
    exact_copies = exact_copies.join(
        components.withColumnRenamed("id", "original"), "original", "left"
    )
    clustered = materialize(
        similar.union(
            exact_copies.select(*SPAN_COLUMNS, coalesce("component", "original"))
        )
    )
    aggregates = F.min(struct(*SPAN_COLUMNS)).alias("source"), F.max("doc_id").alias(
        "last"
    )
    clusters = materialize(
        clustered.groupBy("component").agg(*aggregates).filter("source.doc_id < last")
    )
    return clustered.join(clusters, "component").withColumn(
        "first", col("source.doc_id")
    )


def _with_span_text(spans: DataFrame, texts: DataFrame) -> DataFrame:
    span_text = col("text").substr(col("start") + 1, col("end") - col("start"))
    return spans.join(texts, TEXT_KEY).withColumn("text", span_text)


def _explode_copies(groups: DataFrame) -> DataFrame:
    return groups.select(*GROUP_AGGREGATES, inline("copies"))


def _select_cross_document_spans(spans: DataFrame) -> DataFrame:
    return spans.filter("first < last").selectExpr(
        *SPAN_COLUMNS, "doc_id > first AS removed"
    )


def _merge_adjacent_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge spans within a text that overlap or are separated only by whitespace."""
    word_spans = spans.withColumnsRenamed({"start": "left", "end": "right"})
    word_spans = word_spans.withColumns(
        {"start": col("word"), "end": expr("word + n_words")}
    )
    char_bounds = F.min("left").alias("left"), F.max("right").alias("right")
    merged = merge_spans(word_spans, [*TEXT_KEY, *keys], *char_bounds)
    return merged.selectExpr(
        *TEXT_KEY, "left", "right", "start", "end - start", *keys
    ).toDF(*SPAN_COLUMNS, *keys)


def _find_aligned_passages(
    lines: DataFrame, texts: DataFrame, rule: RepeatRule
) -> DataFrame:
    """Return the source and copy spans of passages whose lines match one earlier text in order.

    A passage containing unmatched lines must also be similar as a whole. A common line that first
    appeared in a different text counts as unmatched. A gap of ``min_words`` or more is a separate
    passage and ends the run.
    """
    matches = lines.filter("doc_id > first").repartition(*TEXT_KEY)
    matches = matches.dropDuplicates([*TEXT_KEY, "word", "n_words"]).select(
        *TEXT_KEY,
        struct(*SPAN_COLUMNS).alias("copy"),
        "source",
        col("n_words").alias("matched"),
    )
    contiguous_runs = materialize(_merge_nearby_matches(matches, 1, rule.min_words))
    length = col("copy.n_words")
    gapped_runs = _merge_nearby_matches(
        contiguous_runs, rule.min_words, rule.min_words
    ).filter(length > col("matched"))
    candidate_pairs = materialize(
        gapped_runs.filter(length >= rule.min_words).select("copy", "source")
    )
    pair_spans = candidate_pairs.select(
        "copy", "source", inline(array("copy", "source"))
    )
    pair_texts = _with_span_text(pair_spans, texts).groupBy("copy", "source")
    pair_texts = pair_texts.agg(collect_set("text").alias("texts"))

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = [
                _are_similar(pair.as_py(), rule.similarity) for pair in batch["texts"]
            ]
            yield batch.select(["copy", "source"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    confirmed_pairs = contiguous_runs.filter(length >= rule.min_words).select(
        "copy", "source"
    )
    exploded_sides = posexplode(array("source", "copy"))
    spans = (
        pair_texts.mapInArrow(filter_similar_pairs, candidate_pairs.schema)
        .union(confirmed_pairs)
        .select(exploded_sides)
    )
    return materialize(spans.selectExpr("col.*", "pos = 1 AS removed").distinct())


def _merge_nearby_matches(
    matches: DataFrame, copy_gap: int, source_gap: int
) -> DataFrame:
    """Merge ``copy, source`` spans of a text pair when both word gaps are below their limits."""
    pair_key = [*TEXT_KEY, "source_id", "source_hash"]
    window_spec = Window.partitionBy(*pair_key).orderBy(
        "copy.word", desc("copy.n_words")
    )

    def gap_to_previous(side: str) -> Column:
        return col(f"{side}.word") - lag(expr(f"{side}.word + {side}.n_words")).over(
            window_spec
        )

    def aggregate_span(side: str) -> Column:
        fields = {name: F.min(f"{side}.{name}") for name in SPAN_COLUMNS} | {
            "end": F.max(f"{side}.end")
        }
        fields["n_words"] = (
            F.max(expr(f"{side}.word + {side}.n_words")) - fields["word"]
        )
        return struct(*(value.alias(name) for name, value in fields.items())).alias(
            side
        )

    continues_run = gap_to_previous("copy").between(0, copy_gap - 1) & gap_to_previous(
        "source"
    ).between(0, source_gap - 1)
    flagged = matches.selectExpr(
        "*", "source.doc_id source_id", "source.text_hash source_hash"
    )
    flagged = flagged.withColumn("opens", ~continues_run)
    runs = flagged.withColumn("run", count_if("opens").over(window_spec)).groupBy(
        *pair_key, "run"
    )
    runs = runs.agg(
        aggregate_span("copy"),
        aggregate_span("source"),
        F.sum("matched").alias("matched"),
    )
    return runs.select(*matches.columns)


def _are_similar(texts: list[str], similarity: JaccardSimilarity) -> bool:
    shingles = [
        set(zip(*(words[offset:] for offset in range(similarity.shingle_words))))
        for words in (text.encode().lower().split() for text in texts)
    ]
    return similarity.holds(len(set.intersection(*shingles)), len(set.union(*shingles)))


def _find_exact_repeats(
    seeds: DataFrame, texts: DataFrame, rule: RepeatRule
) -> DataFrame:
    """Return spans covering every shared ``min_words``-gram, given groups of identical windows."""
    copies = _explode_copies(seeds)
    is_confirmed = expr("low = high OR is_between")
    confirmed = copies.filter(is_confirmed & (col("n_words") >= rule.min_words))
    unconfirmed = _merge_adjacent_spans(copies.filter(~is_confirmed))
    emit_ngrams = partial(_emit_ngram_units, length=rule.min_words)
    ngram_tables = TempTableGroup(texts.sparkSession)
    with ngram_tables.collecting():
        ngrams = materialize(
            map_batches(_with_span_text(unconfirmed, texts), emit_ngrams, UNITS_SCHEMA)
        )
    groups = _group_exact_duplicates(ngrams.withColumn("id", lit(None).cast("long")))
    ngram_tables.remove()
    return _select_cross_document_spans(confirmed.union(_explode_copies(groups)))


def _group_exact_duplicates(units: DataFrame) -> DataFrame:
    """Group identical units into ``copies`` with their ``GROUP_AGGREGATES``.

    A large group may span several rows. Range partitioning spreads a hot key over many tasks to
    avoid skew. Most groups still fit in one batch and are aggregated there; only each batch's first
    and last groups, which may cross a batch boundary, are re-aggregated.
    """
    partitioned = units.select(
        "key", "check", "around", "id", *SPAN_COLUMNS
    ).repartitionByRange("key", "doc_id")
    sorted_units = partitioned.sortWithinPartitions("key", "check", "around")
    grouped = materialize(map_batches(sorted_units, _group_sorted_units, GROUPS_SCHEMA))
    boundary_groups = grouped.filter(isnotnull("key"))
    global_aggs = boundary_groups.groupBy("key", "check").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in GROUP_AGGREGATES.items())
    )
    reaggregated = materialize(
        boundary_groups.drop(*GROUP_AGGREGATES).join(
            materialize(global_aggs), ["key", "check"]
        )
    )
    return grouped.filter(isnull("key")).unionByName(reaggregated).drop("key", "check")


def _group_sorted_units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        digest = batch["key"].to_numpy(), batch["check"].to_numpy()
        bounds = np.union1d(*map(run_bounds, digest))
        starts, sizes = bounds[:-1], np.diff(bounds)
        ids = batch["id"].fill_null(-1).to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        original_ids = np.minimum.reduceat(ids, starts)
        min_doc_ids = np.minimum.reduceat(doc_ids, starts)
        max_doc_ids = np.maximum.reduceat(doc_ids, starts)
        is_complete = (starts > 0) & (bounds[1:] < len(batch))
        keep = (
            ~is_complete
            | (min_doc_ids < max_doc_ids)
            | (sizes > 1) & (original_ids >= 0)
        )
        context_hashes = batch["around"].to_numpy()
        is_between = _is_between_extremes(
            doc_ids, np.union1d(bounds, run_bounds(context_hashes))
        )
        copies = batch.select([*SPAN_COLUMNS, "id"]).append_column(
            "is_between", pa.array(is_between)
        )
        copies = copies.take(concat_ranges(starts[keep], sizes[keep]))
        yield (
            *(pa.array(part[starts[keep]], mask=is_complete[keep]) for part in digest),
            pack_lists(
                sizes[keep],
                pa.StructArray.from_arrays(copies.columns, fields=list(COPY_TYPE)),
            ),
            pa.array(original_ids[keep], mask=original_ids[keep] < 0),
            min_doc_ids[keep],
            max_doc_ids[keep],
            np.minimum.reduceat(context_hashes, starts)[keep],
            np.maximum.reduceat(context_hashes, starts)[keep],
        )


def _is_between_extremes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the values strictly between their segment's minimum and maximum."""
    segment_min, segment_max = (
        np.repeat(ufunc.reduceat(values, bounds[:-1]), np.diff(bounds))
        for ufunc in (np.minimum, np.maximum)
    )
    return (segment_min < values) & (values < segment_max)


def _emit_paragraph_units(
    batches: Iterator[pa.RecordBatch], rule: RepeatRule, scheme: KeyScheme
) -> Iterator[tuple]:
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        hashers, (word_starts, word_counts) = _build_hashers(words), _find_paragraphs(
            words, rule
        )
        *shingles, bounds = get_shingle_spans(
            word_starts, word_counts, rule.similarity.shingle_words
        )
        signatures = signatures_to_binary(scheme.sign(hashers[0](*shingles), bounds))
        yield *_build_units(
            batch, words, hashers, word_starts, word_starts + word_counts, reach=0
        ), signatures


def _emit_window_units(
    batches: Iterator[pa.RecordBatch], rule: RepeatRule
) -> Iterator[tuple]:
    context_words = rule.min_words - rule.window_words
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        hashers = _build_hashers(words)
        word_starts = _select_window_starts(words, hashers[0], rule)
        yield _build_units(
            batch,
            words,
            hashers,
            word_starts,
            word_starts + rule.window_words,
            context_words,
        )


def _build_units(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    hashers: tuple[RollingHasher, RollingHasher],
    word_starts: np.ndarray,
    word_ends: np.ndarray,
    reach: int,
) -> tuple:
    """Build ``UNITS_SCHEMA`` columns for word ranges, with ``reach`` words of context per side.

    ``reach`` is mixed into the key so that a window cannot collide with a line of the same words.
    """
    (key_hasher, check_hasher), text_indices = hashers, find_segment_indices(
        words.bounds, word_starts
    )
    context_starts = np.maximum(word_starts - reach, words.bounds[text_indices])
    context_ends = np.minimum(word_ends + reach, words.bounds[text_indices + 1])
    return (
        *batch.select(TEXT_KEY).take(text_indices).columns,
        *words.spans(context_starts, context_ends)[1:],
        context_starts - words.bounds[text_indices],
        context_ends - context_starts,
        key_hasher(word_starts, word_ends).view(np.int64) ^ reach,
        check_hasher(word_starts, word_ends).astype(np.int32),
        key_hasher(context_starts, context_ends).view(np.int64) * (reach > 0),
    )


def _emit_ngram_units(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple]:
    """Yield a unit for every n-gram of ``length`` words. Each input span must include its text."""
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        key_hasher, check_hasher = _build_hashers(words)
        word_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - length + 1, 0)
        )
        text_indices, char_starts, char_ends = words.spans(
            word_starts, word_starts + length
        )
        span_offsets = batch["start"].to_numpy()[text_indices]
        yield (
            *batch.select(TEXT_KEY).take(text_indices).columns,
            span_offsets + char_starts,
            span_offsets + char_ends,
            batch["word"].to_numpy()[text_indices]
            + word_starts
            - words.bounds[text_indices],
            np.full(len(word_starts), length),
            key_hasher(word_starts, word_starts + length).view(np.int64),
            check_hasher(word_starts, word_starts + length).astype(np.int32),
            np.zeros(len(word_starts), np.int64),
        )


def _build_hashers(words: TokenizedTexts) -> tuple[RollingHasher, RollingHasher]:
    hashes = words.hashed()
    return RollingHasher(hashes), RollingHasher(mix_uint64(hashes), FIRST_MIXER)


def _find_paragraphs(
    words: TokenizedTexts, rule: RepeatRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of each non-blank line and each wrapped block."""
    newlines = np.flatnonzero(np.frombuffer(words.raw, np.uint8) == ord("\n"))
    # Adding each text boundary twice inserts a blank line, so blocks cannot span two texts.
    bounds = np.sort(
        np.append(np.searchsorted(words.starts, newlines), np.tile(words.bounds, 2))
    )
    word_counts = np.diff(bounds)
    is_wrapped = (word_counts >= rule.similarity.shingle_words) & (
        word_counts <= rule.wrap_words
    )
    block_starts, block_ends = (
        np.flatnonzero(np.diff(is_wrapped, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    block_sizes = bounds[block_ends] - bounds[block_starts]
    is_block = (block_sizes >= rule.min_words) & (block_ends - block_starts > 1)
    word_starts = np.append(
        bounds[:-1][word_counts > 0], bounds[block_starts[is_block]]
    )
    return word_starts, np.append(word_counts[word_counts > 0], block_sizes[is_block])


def _select_window_starts(
    words: TokenizedTexts, hasher: RollingHasher, rule: RepeatRule
) -> np.ndarray:
    """Select one window per n-gram of ``min_words - 1`` words, based only on that n-gram's words.

    The window offset is the position of the minimum shingle hash modulo the number of candidate
    windows, so adjacent n-grams mostly agree (mod-sampling; Groot Koerkamp and Pibiri, 2024).
    """
    shingle_words = rule.similarity.shingle_words
    ngram_words = rule.min_words - 1
    positions = np.arange(max(len(words.starts) - shingle_words + 1, 0))
    minimizers = hasher(
        positions, positions + shingle_words
    ) >> 32 << 32 | positions.view(np.uint64)
    covered = 1
    shingles_per_ngram = ngram_words - shingle_words + 1
    while covered < shingles_per_ngram:
        step = min(covered, shingles_per_ngram - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    ngram_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - ngram_words + 1, 0)
    )
    offsets = (minimizers[ngram_starts] & 0xFFFFFFFF).view(np.int64) - ngram_starts
    window_starts = np.sort(
        ngram_starts + offsets % (rule.min_words - rule.window_words)
    )
    return window_starts[run_bounds(window_starts)[:-1]]
