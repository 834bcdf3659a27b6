"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from reelrank.llm.batches import (
    select_id_and_text,
    map_batches,
    slice_text_batches,
    text_or_empty,
)
from reelrank.llm.linking import BLOCK_ROWS, cluster_similar_items, signatures_to_binary
from reelrank.llm.minhash import KeyScheme, JaccardSimilarity, build_multi_index_scheme
from reelrank.llm.tables import releasing_shuffles
from reelrank.llm.words import (
    RollingHasher,
    TokenizedTexts,
    count_distinct_per_segment,
    get_shingle_spans,
)
from reelrank.scratch import materialize

SKETCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "n_words": pa.int64(),
        "n_shingles": pa.int64(),
        "signature": pa.binary(),
    }
)
# doc_id alone is not a unique key, since the same id can appear with different texts.
ROW_KEY = ["doc_id", "digest"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    scheme: KeyScheme = build_multi_index_scheme(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for every row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Exact duplicates are collapsed first.
    Among the remaining texts, every pair within the scheme's Hamming distance is a candidate, and
    is linked if its full shingle sets meet the similarity threshold. Each component is identified
    by its smallest ``doc_id``, which is the document that is kept.

    A text shorter than the shingle size forms a single shingle. A text that is null or has no words
    has no shingles and is never linked. Duplicate rows get the same result, and rows that share
    only an id are each evaluated on their own text. A row with a null id is never linked, has a
    null component and is kept. Long texts are not truncated. Empty input returns no rows.
    """
    return _grouped(docs, similarity, scheme, block_rows).drop("digest")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    scheme: KeyScheme = build_multi_index_scheme(),
) -> DataFrame:
    """Drop near duplicates and repeated rows, preserving all columns and all rows with a null id."""
    duplicate_keys = (
        _grouped(docs, similarity, scheme, BLOCK_ROWS)
        .filter(~col("kept"))
        .select(*ROW_KEY)
    )
    has_id = col("doc_id").isNotNull()
    keyed_docs = docs.filter(has_id).select(struct("*").alias("row"), _text_digest())
    keyed_docs = keyed_docs.withColumn(
        "doc_id", col("row.doc_id").cast("long")
    ).dropDuplicates(ROW_KEY)
    deduplicated = keyed_docs.join(
        materialize(duplicate_keys), ROW_KEY, "left_anti"
    ).select("row.*")
    return docs.filter(~has_id).unionByName(deduplicated)


def _grouped(
    docs: DataFrame, similarity: JaccardSimilarity, scheme: KeyScheme, block_rows: int
) -> DataFrame:
    """Return the output of ``find_near_duplicates`` plus the ``digest`` of each row's text."""
    texts = select_id_and_text(docs).select("*", _text_digest())
    sketch_fn = partial(
        _compute_sketches, width=similarity.shingle_words, scheme=scheme
    )
    with releasing_shuffles(docs.sparkSession):
        sketches = materialize(map_batches(texts, sketch_fn, SKETCHES_SCHEMA))
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        min_aggs = [
            F.min(name).alias(name) for name in ("doc_id", "n_words", "signature")
        ]
        unique_docs = valid_sketches.groupBy("digest").agg(*min_aggs)
        unique_docs = materialize(
            unique_docs.withColumn("id", monotonically_increasing_id())
        )
        components = cluster_similar_items(
            unique_docs,
            lambda df: df.join(texts, ROW_KEY),
            scheme,
            similarity,
            block_rows,
        )
        clustered = materialize(
            unique_docs.select("id", *ROW_KEY).join(components, "id").drop("id")
        )
        canonical_ids = materialize(
            clustered.groupBy("component").agg(F.min("doc_id").alias("first"))
        )
    digest_lookup = unique_docs.select("digest", col("doc_id").alias("original")).join(
        clustered.join(canonical_ids, "component").select("digest", "first"),
        "digest",
        "left",
    )
    digest_lookup = materialize(
        digest_lookup.select("digest", coalesce("first", "original").alias("first"))
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("first", "doc_id"))
    return sketches.join(digest_lookup, "digest", "left").select(
        *ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 224)).alias("digest")


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, scheme: KeyScheme
) -> Iterator[tuple]:
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        starts, ends, bounds = get_shingle_spans(words.bounds[:-1], words.counts, width)
        shingles = RollingHasher(words.hashed())(starts, ends)
        signatures = signatures_to_binary(scheme.sign(shingles, bounds))
        shingle_counts = count_distinct_per_segment(shingles, bounds)
        yield batch["doc_id"], batch["digest"], words.counts, shingle_counts, signatures
