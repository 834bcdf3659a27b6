"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from reelrank.llm.batches import map_batches
from reelrank.scratch import materialize, materialize_with_count

EDGES_PER_TASK = 500_000
LABELS_SCHEMA = pa.schema({"id": pa.int64(), "component": pa.int64()})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``id, component`` for nodes joined by ``left, right`` edges, labelled by a member id.

    Every node merges into its neighbour of lowest random priority (Łącki, Mirrokni and Włodarczyk,
    2018), which removes a constant fraction of any graph and most of a star or clique. This
    contraction repeats until at most ``edges_per_task`` edges remain between the merged nodes.
    """
    edges = _normalize_edges(edges)
    endpoints = array("left", "right")
    neighbours = edges.select(
        explode(endpoints).alias("id"), explode(endpoints).alias("other")
    )
    priority = xxhash64("other", lit(seed))
    parents = materialize(
        neighbours.groupBy("id").agg(min_by("other", priority).alias("parent"))
    )
    for side in ("left", "right"):
        edges = edges.join(parents.withColumnRenamed("id", side), side).drop(side)
        edges = edges.withColumnRenamed("parent", side)
    remaining_edges, num_edges = materialize_with_count(
        _normalize_edges(edges).distinct()
    )
    if num_edges > edges_per_task:
        roots = connected_components(remaining_edges, edges_per_task, seed + 1)
    else:
        roots = materialize(
            map_batches(
                remaining_edges.coalesce(1), _label_remaining_components, LABELS_SCHEMA
            )
        )
    labelled = parents.join(roots.withColumnRenamed("id", "parent"), "parent", "left")
    return materialize(
        labelled.select("id", coalesce("component", "parent").alias("component"))
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge so that the smaller id is on the left."""
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return edges.filter(col("left") != col("right")).select(*endpoints)


def _label_remaining_components(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    edge_batches = [
        np.column_stack([batch["left"], batch["right"]]) for batch in batches
    ]
    if not edge_batches:
        return
    ids, edges = np.unique(np.concatenate(edge_batches), return_inverse=True)
    edges = edges.reshape(-1, 2)
    labels = np.arange(len(ids))
    while len(edges):
        np.minimum.at(labels, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        edges = labels[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield ids, ids[labels]
