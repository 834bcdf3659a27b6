"""Approximate nearest neighbour search by inner product, using a permutation index.

Vectors are partitioned into ``regions``, and each region into size-bounded shards that hold the
inverted files from ``permutations``. A query is routed only to its most promising regions, and each
task emits only the top ``k`` per shard. The number of regions to probe and the fraction of each to
score exactly are calibrated against brute-force search on a sample of the queries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.batches import map_batches, map_groups
from reelrank.llm.permutations import Shard
from reelrank.llm.regions import Regions, group_by_dimension
from reelrank.llm.tables import bounded_sample
from reelrank.models.arrays import to_matrix
from reelrank.scratch import materialize, materialize_measured
from reelrank.session import shard_count

PIVOTS, PREFIX = 1024, 64
MAX_NEIGHBOURS = 100
# A region's shards and query blocks are replicated to form every pair, which is cheapest when they
# are similar in size. Both hold fewer rows when vectors are high-dimensional.
SHARD_ROWS = BLOCK_ROWS = 8192
MAX_VALUES = 1 << 21
CALIBRATION_QUERIES = 200
SHARDS_SCHEMA = pa.schema(
    {"region": pa.int64(), "shard": pa.int64(), "index": pa.binary()}
)
BLOCKS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("region", "block"), pa.int64()),
        **dict.fromkeys(("query_ids", "turns"), pa.list_(pa.int64())),
        "queries": pa.binary(),
    }
)
RESULTS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("query_id", "turn", "vec_id"), pa.int64()),
        **dict.fromkeys(("score", "depth"), pa.float64()),
    }
)


@dataclass(frozen=True)
class SearchParams:
    """The number of ``regions`` to probe per layer, and the fraction (``share``) of each to score."""

    regions: int
    share: float


BRUTE_FORCE = SearchParams(1 << 62, 1.0)


@dataclass(frozen=True)
class PermutationIndex:
    """An index of ``vec_id, embedding`` rows; other columns are ignored.

    A row is excluded from both indexing and querying if its id or vector is null, or if the vector
    is all zeros or contains a null or non-finite value. Vectors of different dimensionality are
    searched separately. Rows are deduplicated by id. An empty index or query set returns no rows.
    """

    regions: Regions
    shards: DataFrame
    sizes: DataFrame
    most_neighbours: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        most_neighbours: int = MAX_NEIGHBOURS,
        pivots: int = PIVOTS,
        prefix: int = PREFIX,
        shard_rows: int = SHARD_ROWS,
    ) -> "PermutationIndex":
        """Build an index over all rows that supports searches with ``k`` up to ``most_neighbours``.

        Only the region centroids are fitted on a sample, whose size is bounded by ``regions``.
        Among identical vectors, only the ``most_neighbours + 1`` smallest ids are indexed, since
        the rest would always lose the tie-break.
        """
        if not 1 <= prefix < 1 << 8 or not 1 <= pivots <= 1 << 16:
            raise ValueError("An index has 1 to 65,536 pivots and a prefix of 1 to 255")
        duplicate_rank = row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        rows = (
            _select_valid_vectors(vectors)
            .withColumn("copy", duplicate_rank)
            .filter(col("copy") <= most_neighbours + 1)
        )
        rows = materialize(rows.drop("copy"))
        regions = Regions.fit(rows, -(-shard_rows // 2))

        def assign_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for points, records in (
                group for batch in batches for group in group_by_dimension(batch)
            ):
                yield records.append_column("region", pa.array(regions.homes(points)))

        def build_shard(records: pa.RecordBatch) -> tuple:
            points = to_matrix(records["embedding"], len(records["embedding"][0]))
            shard = Shard.of(records["vec_id"].to_numpy(), points, pivots, prefix)
            return records["region"][:1], records["part"][:1], [shard.packed()]

        assigned = rows.mapInArrow(
            assign_regions, rows.selectExpr("*", "bigint(NULL) AS region").schema
        )
        return cls(
            regions,
            *_packed(assigned, shard_rows, build_shard, SHARDS_SCHEMA),
            most_neighbours,
        )

    def search(self, queries: DataFrame, k: int, effort: SearchParams) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's top ``k``, excluding its own id.

        Scores are exact, in double precision, and ties go to the smaller id. A query probes more
        regions than ``effort`` specifies if it would otherwise return fewer than ``k`` rows.
        """
        return self._ranked(queries, k, effort).select(
            "query_id", "rank", "vec_id", "score"
        )

    def effort_for_recall(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        most_queries: int = CALIBRATION_QUERIES,
    ) -> SearchParams:
        """Calibrate the search parameters needed to reach ``recall`` relative to brute force.

        Uses a sample of up to ``most_queries`` queries. Up to half of the allowed misses are
        allocated to regions that are not probed.
        """
        sample = bounded_sample(_select_valid_vectors(queries), "vec_id", most_queries)
        ground_truth = (
            self._ranked(sample, k, BRUTE_FORCE).select("turn", "depth").toArrow()
        )
        if not ground_truth:
            return BRUTE_FORCE
        probe_ranks, depths = (column.to_numpy() for column in ground_truth.columns)
        num_probes = np.quantile(probe_ranks, (1 + recall) / 2, method="higher")
        scan_fraction = np.quantile(
            np.where(probe_ranks <= num_probes, depths, 1.0), recall, method="higher"
        )
        return SearchParams(int(num_probes), float(scan_fraction))

    def _ranked(self, queries: DataFrame, k: int, effort: SearchParams) -> DataFrame:
        """Return ranked results with the probe rank (``turn``) and ``depth`` needed to find each."""
        if k > self.most_neighbours:
            raise ValueError(
                f"The index was built for at most {self.most_neighbours} neighbours"
            )
        blocks, query_sizes = _packed(
            self._visits(queries, k, effort), BLOCK_ROWS, _block, BLOCKS_SCHEMA
        )
        shards = _replicate_by_region(self.shards, query_sizes, "block")
        blocks = _replicate_by_region(blocks, self.sizes, "shard")
        region_sizes = query_sizes.withColumnRenamed("parts", "blocks").join(
            self.sizes, "region"
        )
        num_pairs = region_sizes.agg(
            zeroifnull(F.sum(col("blocks") * col("parts")))
        ).first()[0]
        num_partitions = shard_count(queries.sparkSession, num_pairs, 1, 2)
        join_keys = ["region", "shard", "block"]
        pairs = shards.repartition(num_partitions, *join_keys).hint("merge")
        pairs = pairs.join(blocks.repartition(num_partitions, *join_keys), join_keys)
        candidates = map_batches(
            pairs, partial(_search, k=k, share=effort.share), RESULTS_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return candidates.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )

    def _visits(self, queries: DataFrame, k: int, effort: SearchParams) -> DataFrame:
        """Return one row per query and probed ``region``, with the probe rank as ``turn``."""
        regions = self.regions
        queries = _select_valid_vectors(queries)
        region_sizes = np.zeros(regions.count, np.int64)
        for region, num_rows in self.sizes.select("region", "rows").collect():
            region_sizes[region] = num_rows

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for points, records in (
                group for batch in batches for group in group_by_dimension(batch)
            ):
                for probes in regions.visits(
                    points, region_sizes, effort.regions, k + 1
                ):
                    num_chunks = 1 + len(probes[0]) * points.shape[1] // MAX_VALUES
                    for query_indices, region, probe_rank in np.array_split(
                        np.array(probes), num_chunks, axis=1
                    ):
                        replicas = records.take(query_indices).append_column(
                            "region", pa.array(region)
                        )
                        yield replicas.append_column("turn", pa.array(probe_rank))

        output_template = queries.selectExpr(
            "*", "bigint(NULL) AS region", "bigint(NULL) AS turn"
        )
        return queries.mapInArrow(route_queries, output_template.schema)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors with a non-null id, and deduplicate them by id."""
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return (
        rows.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _packed(
    rows: DataFrame, max_rows: int, pack_fn: Callable, schema: pa.Schema
) -> tuple[DataFrame, DataFrame]:
    """Split each ``region`` into size-bounded parts and pack each into one row with ``pack_fn``.

    Also returns the ``rows`` and ``parts`` counts per region. Rows are hash-partitioned by id, so
    even a heavily skewed region is spread across tasks.
    """
    rows = materialize(rows)
    required_parts = greatest(
        count("*") / max_rows, F.sum(size("embedding")) / MAX_VALUES
    )
    sizes, metrics = materialize_measured(
        rows.groupBy("region").agg(
            count("*").alias("rows"), ceil(required_parts).alias("parts")
        ),
        parts=zeroifnull(F.sum("parts")),
    )
    part = pmod(xxhash64("vec_id", "region"), col("parts"))
    salted = rows.join(broadcast(sizes), "region").select(
        *rows.columns, part.alias("part")
    )
    num_partitions = shard_count(rows.sparkSession, metrics["parts"], 1, 8)
    keys = ["region", "part"]
    return (
        materialize(
            map_groups(salted.repartition(num_partitions, *keys), keys, pack_fn, schema)
        ),
        sizes,
    )


def _replicate_by_region(rows: DataFrame, sizes: DataFrame, name: str) -> DataFrame:
    """Replicate each row once per part of its region in ``sizes``, adding the part id as ``name``."""
    part_ids = explode(sequence(lit(0).cast("long"), col("parts") - 1)).alias(name)
    return rows.join(broadcast(sizes), "region").select(*rows.columns, part_ids)


def _block(rows: pa.RecordBatch) -> tuple:
    list_columns = ([rows[name].to_numpy()] for name in ("vec_id", "turn"))
    embedding_bytes = to_matrix(rows["embedding"], 1).tobytes()
    return rows["region"][:1], rows["part"][:1], *list_columns, [embedding_bytes]


def _search(batches: Iterator[pa.RecordBatch], k: int, share: float) -> Iterator[tuple]:
    for pair in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        query_ids, probe_ranks = (
            pair[name].flatten().to_numpy() for name in ("query_ids", "turns")
        )
        queries = np.frombuffer(pair["queries"][0].as_py()).reshape(len(query_ids), -1)
        shard = Shard.unpacked(pair["index"][0].as_py())
        ids, scores, depths = zip(*shard.search(query_ids, queries, k, share))
        query_indices = np.repeat(
            np.arange(len(ids)), [len(matches) for matches in ids]
        )
        yield query_ids[query_indices], probe_ranks[query_indices], *map(
            np.concatenate, (ids, scores, depths)
        )
