"""Prefix filtering: prune candidate text pairs by their rarest shingles, with no false negatives.

With shingles sorted rarest first, two similar sets must share one that comes early in both: within
the *core* of the smaller set and the slightly longer *prefix* of the other (Xiao, Wang, Lin and Yu,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Pages that share only a template
have page-specific shingles in those positions, so they never become candidates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, desc, row_number

from reelrank.llm.batches import map_batches, slice_text_batches
from reelrank.llm.components import connected_components
from reelrank.llm.minhash import JaccardSimilarity
from reelrank.llm.words import (
    RollingHasher,
    TokenizedTexts,
    count_distinct_per_segment,
    get_shingle_spans,
)
from reelrank.scratch import materialize

SHINGLES_SCHEMA = pa.schema(
    {"id": pa.int64(), "size": pa.int64(), "shingle": pa.int64()}
)


def group_by_rare_shingles(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Group ``id, text`` rows so that any two similar texts share a group.

    Returns ``group, id, is_guest``. Texts whose cores are connected by shared shingles form a group.
    A text that has the group's shingles only in the non-core part of its prefix joins it with
    ``is_guest`` set. Two such texts do not need to be compared within that group.
    """
    prefixes = materialize(_find_shared_prefix_shingles(texts, similarity))
    representatives = materialize(
        prefixes.filter("in_core").groupBy("shingle").agg(F.min("id").alias("host"))
    )
    edges = materialize(
        prefixes.join(representatives, "shingle")
        .select("id", "host", "in_core")
        .distinct()
    )
    components = connected_components(
        edges.filter("in_core").selectExpr("id left", "host right")
    )
    memberships = edges.join(components.withColumnRenamed("id", "host"), "host", "left")
    group_id = coalesce("component", "host").alias("group")
    return memberships.groupBy(group_id, "id").agg(
        (~bool_or("in_core")).alias("is_guest")
    )


def _find_shared_prefix_shingles(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``id, shingle, in_core`` for each prefix shingle that also occurs in another text."""
    shingles = map_batches(
        texts, partial(_emit_shingles, width=similarity.shingle_words), SHINGLES_SCHEMA
    )
    counts = materialize(shingles.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), "shingle")
    # Upper bound on the overlap with another text, if this is the rarest shingle the two share.
    max_overlap = row_number().over(frequency_window).cast("long")
    ranked = shingles.join(counts, "shingle").withColumn("overlap", max_overlap)
    max_overlap = col("overlap")
    size = col("size")
    percent = similarity.percent
    in_core = ((100 + percent) * max_overlap >= 2 * percent * size).alias("in_core")
    return ranked.filter(100 * max_overlap >= percent * size).select(
        "id", "shingle", in_core
    )


def _emit_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        starts, ends, bounds = get_shingle_spans(words.bounds[:-1], words.counts, width)
        shingles = RollingHasher(words.hashed())(starts, ends).view(np.int64)
        sizes = count_distinct_per_segment(shingles, bounds)
        row_indices = np.repeat(np.arange(len(batch)), np.diff(bounds))
        is_first = (np.diff(row_indices, prepend=-1) != 0) | (
            np.diff(shingles, prepend=0) != 0
        )
        yield batch["id"].take(row_indices[is_first]), sizes[
            row_indices[is_first]
        ], shingles[is_first]
