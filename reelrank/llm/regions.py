"""Cluster vectors into *regions* of similar direction, so that a query can skip most of them.

A vector with an unusually large norm can have a large inner product with queries in quite different
directions. When norms vary widely, the largest vectors therefore get a separate *layer* with coarser
regions.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, size, xxhash64

from reelrank.llm.permutations import normalize_vectors
from reelrank.models.arrays import to_matrix
from reelrank.sources.tables import create_small_df

SAMPLE_PER_REGION = 128
# Approximate cap on sampled values across all dimensions. Centroids take up to an eighth as many.
MAX_SAMPLED_VALUES = 1 << 24
KMEANS_ITERATIONS = 8
# The top LONG_SHARE of vectors by norm get their own layer if they exceed LONG_RATIO times the median.
LONG_SHARE, LONG_RATIO = 1 / 16, 1.5
_PRODUCTS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class Layer:
    """Regions for vectors with a norm of at least ``least_length``. Region ids start at ``first``."""

    least_length: float
    first: int
    centres: np.ndarray


@dataclass(frozen=True)
class Regions:
    """The ``layers`` for each dimension, in ascending norm order, and the total region ``count``."""

    layers: dict[int, list[Layer]]
    count: int

    @classmethod
    def fit(cls, df: DataFrame, rows_per_region: int) -> "Regions":
        """Run k-means on a bounded sample of ``vec_id, embedding`` rows, for each dimension."""
        df = df.withColumn("width", size("embedding"))
        counts = dict(sorted(df.groupBy("width").count().collect()))
        total_values = sum(dim * count for dim, count in counts.items())
        rate = min(
            SAMPLE_PER_REGION / rows_per_region,
            MAX_SAMPLED_VALUES / max(total_values, 1),
        )
        # Apply a minimum sampling rate so that even the rarest dimension is represented.
        rates = [(dim, max(rate, 64 / count)) for dim, count in counts.items()]
        rates = create_small_df(df.sparkSession, rates, "width int, rate double")
        hashed = df.join(broadcast(rates), "width").withColumn(
            "draw", xxhash64("vec_id")
        )
        sample = hashed.filter(col("draw") / 2.0**64 + 0.5 <= col("rate"))
        layers, num_regions = defaultdict(list), 0
        for points, _ in group_by_dimension(sample.toArrow().sort_by("draw")):
            dim, norms = points.shape[1], np.linalg.norm(points, axis=1)
            median_norm, norm_cutoff = np.quantile(
                norms, [0.5, 1 - LONG_SHARE], method="higher"
            )
            edges = (
                [0.0, norm_cutoff] if norm_cutoff > LONG_RATIO * median_norm else [0.0]
            )
            for layer_number, min_norm in enumerate(edges, 1):
                layer_points = points[
                    np.searchsorted(edges, norms, side="right") == layer_number
                ]
                target_regions = math.ceil(
                    counts[dim] * len(layer_points) / len(points) / rows_per_region
                )
                centroids = _fit_kmeans(
                    normalize_vectors(layer_points),
                    min(target_regions, 1 + len(layer_points) // 8),
                )
                layers[dim].append(Layer(min_norm, num_regions, centroids))
                num_regions += len(centroids)
        return cls(dict(layers), num_regions)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the region with the nearest centroid in its layer."""
        norms = np.linalg.norm(vectors, axis=1)
        region_ids = np.empty(len(vectors), np.int64)
        for layer in self.layers[vectors.shape[1]]:
            mask = norms >= layer.least_length
            region_ids[mask] = layer.first + _nearest(
                normalize_vectors(vectors[mask]), layer.centres
            )
        return region_ids

    def visits(
        self, queries: np.ndarray, sizes: np.ndarray, turns: int, min_rows: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, the region ids to probe and 1-based ranks, nearest centroid first.

        In each layer a query probes ``turns`` regions, then more until their ``sizes`` add up to
        at least ``min_rows``.
        """
        for layer in self.layers.get(queries.shape[1], ()):
            regions = layer.first + np.arange(len(layer.centres))
            regions, centroids = (
                regions[sizes[regions] > 0],
                layer.centres[sizes[regions] > 0],
            )
            for chunk in _chunk_row_indices(len(queries), len(centroids)):
                neg_cosines = normalize_vectors(queries[chunk]) @ -centroids.T
                ranked = regions[np.argsort(neg_cosines, kind="stable")]
                needs_more_rows = (
                    np.cumsum(sizes[ranked], axis=1) - sizes[ranked] < min_rows
                )
                query_indices, ranks = np.nonzero(
                    (np.arange(len(regions)) < turns) | needs_more_rows
                )
                yield chunk[query_indices], ranked[query_indices, ranks], ranks + 1


def group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield the vector matrix and matching rows for each distinct ``embedding`` dimension."""
    dims = pc.list_value_length(rows["embedding"]).to_numpy()
    for dim in np.unique(dims):
        group = rows.filter(dims == dim)
        yield to_matrix(group["embedding"], dim), group


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters]
    for _ in range(KMEANS_ITERATIONS):
        assignments = np.unique(_nearest(points, centroids), return_inverse=True)[1]
        sums = np.zeros((assignments.max() + 1, points.shape[1]))
        np.add.at(sums, assignments, points)
        centroids = normalize_vectors(sums)
    return centroids


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = _chunk_row_indices(len(points), len(centroids))
    return np.concatenate(
        [(points[chunk] @ centroids.T).argmax(axis=1) for chunk in chunks]
    )


def _chunk_row_indices(num_rows: int, num_centroids: int) -> list[np.ndarray]:
    return np.array_split(
        np.arange(num_rows), 1 + num_rows * num_centroids // _PRODUCTS_PER_CHUNK
    )
