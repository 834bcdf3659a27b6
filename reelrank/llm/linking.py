"""Cluster texts into connected components using MinHash candidates verified by exact similarity.

Signatures that share a key form a bucket. Only signatures are shuffled to buckets. Texts are joined
in for rows that have a candidate match, and only edges that merge components are returned.

An oversized (*crowded*) bucket, too large for one task, is processed in two passes without
enumerating its pairs. The first pass splits it into overlapping blocks and links rows within each
block, which connects a group of near duplicates in linear time. The second compares rows outside
the main component against all other rows. Near duplicates produce an oversized bucket for every
key, so those buckets are first merged into one *pool*. A pool with many unconnected rows, such as
pages generated from one template, is split by ``prefix_filter`` before the comparison.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    signum,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from reelrank.llm import tiles
from reelrank.llm.batches import map_batches
from reelrank.llm.collisions import find_duplicate_key_records
from reelrank.llm.components import connected_components
from reelrank.llm.minhash import (
    KEY_NUMBER_MASK,
    SYMBOL_DTYPE,
    KeyScheme,
    JaccardSimilarity,
)
from reelrank.llm.prefix_filter import group_by_rare_shingles
from reelrank.llm.words import concat_bytes
from reelrank.models.arrays import unpack_lists
from reelrank.scratch import materialize, materialize_with_count

BLOCK_ROWS = 256
# Long texts count as multiple rows toward the block size.
WORDS_PER_ROW = 2048
# One in every N rows of an oversized bucket is also assigned to a second block.
OVERLAP_FACTOR = 8
# Up to this many blocks of unconnected rows, all-pairs comparison is cheaper than prefix filtering.
MAX_OPEN_BLOCKS = 2
# Each signature has dozens of keys, so expanding a whole batch at once would use too much memory.
SIGNATURES_PER_STEP = 1024
MEMBERS_SCHEMA = pa.schema({"key": pa.int64(), "id": pa.int64(), "room": pa.int32()})
CELL_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(("key", "cell", "label", "rows"), pa.int64())
)
LINKS_SCHEMA = pa.schema({"left": pa.int64(), "right": pa.int64()})


def signatures_to_binary(signatures: np.ndarray) -> pa.Array:
    """Convert a signature matrix to a binary array with one value per row."""
    binary_type = pa.binary(signatures.shape[1] * signatures.itemsize)
    rows = pa.Array.from_buffers(
        binary_type, len(signatures), [None, pa.py_buffer(signatures.tobytes())]
    )
    return rows.cast(pa.binary())


def cluster_similar_items(
    items: DataFrame,
    attach_texts: Callable[[DataFrame], DataFrame],
    scheme: KeyScheme,
    similarity: JaccardSimilarity,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``id, component`` for each item that is similar to at least one other item.

    ``items`` is a materialized table of ``id, n_words, signature``. ``attach_texts`` receives a
    subset of its rows and adds the ``text`` column; it may return duplicate rows.
    """
    signatures = items.select("id", "n_words", "signature")
    num_keys = items.count() * len(scheme.keys)
    members = find_duplicate_key_records(
        signatures,
        partial(_emit_bucket_memberships, scheme=scheme),
        MEMBERS_SCHEMA,
        num_keys,
    )
    buckets = members.groupBy("key").agg(
        _count_blocks(lit(True), block_rows).alias("blocks")
    )
    oversized_buckets, num_oversized = materialize_with_count(
        buckets.filter("blocks > 1")
    )
    members = members.join(oversized_buckets, "key", "left")

    crowded_keys = collect_list(when(isnotnull("blocks"), col("key"))).alias(
        "crowded_keys"
    )
    candidates = items.join(members.groupBy("id", "room").agg(crowded_keys), "id")
    candidates = attach_texts(candidates).select(
        "id", "room", "crowded_keys", "signature", "text"
    )
    verifier = _CandidateVerifier(
        materialize(candidates.dropDuplicates(["id"])), scheme, similarity
    )
    components = connected_components(
        verifier.links(_assign_overlapping_blocks(members))
    )
    if not num_oversized:
        return components

    crowded_items = verifier.items.filter(size("crowded_keys") > 0).join(
        components, "id", "left"
    )
    pooled = _assign_pools(
        crowded_items.withColumn("label", coalesce("component", "id"))
    )
    if pooled is None:
        return components
    pooled = _split_large_pools(pooled, verifier, block_rows)
    extra_edges = verifier.links(_remaining_tiles(pooled, block_rows))
    return connected_components(components.toDF("left", "right").union(extra_edges))


@dataclass(frozen=True)
class _CandidateVerifier:
    items: DataFrame
    scheme: KeyScheme
    similarity: JaccardSimilarity

    def links(self, tile_rows: DataFrame) -> DataFrame:
        """Return the verified edges among ``id, tile, side, label, key_number`` rows."""
        rows = tile_rows.select(
            "id", "tile", "side", "label", col("key_number").cast("short")
        )
        rows = self._tiles_with(rows, "signature")
        rows = rows.mapInArrow(
            partial(tiles.with_candidates, scheme=self.scheme), rows.schema
        )
        verify_fn = partial(
            tiles.confirmed_links, scheme=self.scheme, similarity=self.similarity
        )
        return materialize(
            map_batches(self._tiles_with(rows, "text"), verify_fn, LINKS_SCHEMA)
        )

    def _tiles_with(self, rows: DataFrame, column: str) -> DataFrame:
        rows = rows.join(self.items.select("id", column), "id")
        return rows.repartition("tile").sortWithinPartitions("tile")


def _emit_bucket_memberships(
    batches: Iterator[pa.RecordBatch], scheme: KeyScheme
) -> Iterator[tuple]:
    step = SIGNATURES_PER_STEP
    for chunk in (
        batch[start : start + step]
        for batch in batches
        for start in range(0, len(batch), step)
    ):
        signatures = np.frombuffer(concat_bytes(chunk["signature"])[0], SYMBOL_DTYPE)
        keys = scheme.bucket_keys(signatures.reshape(-1, scheme.symbols))
        weights = (1 + chunk["n_words"].to_numpy() // WORDS_PER_ROW).astype(np.int32)
        yield keys.ravel(), *(
            np.repeat(column, keys.shape[1]) for column in (chunk["id"], weights)
        )


def _count_blocks(condition: Column, block_rows: int) -> Column:
    """Return an aggregate counting the blocks needed for a group's rows that match ``condition``."""
    total_weight = F.sum(when(condition, col("room")))
    return least(count_if(condition), ceil(total_weight / block_rows))


def _hash_salt(group_col: str, seed: str, num_salts: Column) -> Column:
    return pmod(xxhash64(group_col, "id", lit(seed)), num_salts)


def _assign_overlapping_blocks(members: DataFrame) -> DataFrame:
    num_blocks = coalesce("blocks", lit(1))
    overlaps = _hash_salt("key", "overlap", lit(OVERLAP_FACTOR)) == 0
    primary = _hash_salt("key", "block", num_blocks)
    secondary = when(overlaps, _hash_salt("key", "second", num_blocks)).otherwise(
        primary
    )
    return members.withColumn(
        "block", explode(array_distinct(array(primary, secondary)))
    ).select(
        "id",
        xxhash64("key", "block").alias("tile"),
        lit(0).alias("side"),
        col("id").alias("label"),
        col("key").bitwiseAND(KEY_NUMBER_MASK).alias("key_number"),
    )


def _assign_pools(crowded_items: DataFrame) -> DataFrame | None:
    """Return ``pool, settled, id, room, label``, keeping each multi-component bucket in one pool.

    A *cell* is the set of rows in one component that share their first signature symbol, which
    keeps it local even when the component is a long chain. Each bucket is assigned, with all its
    cells, to the pool of its largest cell. Returns None if every bucket is already within a single
    component. Two ``settled`` rows in a pool need not be compared; here, the flag marks the rows of
    the pool's main component.
    """
    cell = xxhash64("label", substring("signature", 1, SYMBOL_DTYPE.itemsize)).alias(
        "cell"
    )
    crowded_items = materialize(
        crowded_items.select("id", "room", "label", cell, "crowded_keys")
    )
    cell_counts = map_batches(
        crowded_items, _count_cell_rows, CELL_COUNTS_SCHEMA
    ).groupBy("key", "cell", "label")
    cell_counts = materialize(cell_counts.agg(F.sum("rows").alias("rows")))
    largest_cell = F.max(
        struct("rows", col("cell").alias("pool"), col("label").alias("main"))
    )
    largest_if_mixed = when(F.min("label") < F.max("label"), largest_cell).alias(
        "largest"
    )
    buckets = cell_counts.groupBy("key").agg(largest_if_mixed).dropna()
    buckets, num_mixed = materialize_with_count(
        buckets.select("key", "largest.pool", "largest.main")
    )
    if not num_mixed:
        return None
    cells = materialize(
        cell_counts.join(buckets, "key").select("pool", "main", "cell").distinct()
    )
    is_settled = (col("label") == col("main")).alias("settled")
    return materialize(
        crowded_items.join(cells, "cell").select(
            "pool", is_settled, "id", "room", "label"
        )
    )


def _split_large_pools(
    pooled: DataFrame, verifier: _CandidateVerifier, block_rows: int
) -> DataFrame:
    """Split each pool that would need more than a few tiles per block into smaller pools.

    In each new pool, either the ``is_guest`` rows or the largest component is marked ``settled``,
    whichever has more rows.
    """
    pool_sizes = pooled.groupBy("pool").agg(
        _count_blocks(~col("settled"), block_rows).alias("blocks")
    )
    large_pools, num_large = materialize_with_count(
        pool_sizes.filter(col("blocks") > MAX_OPEN_BLOCKS)
    )
    if not num_large:
        return pooled
    members = pooled.join(large_pools, "pool", "semi")
    texts = verifier.items.join(members, "id", "semi").select("id", "text")
    groups = materialize(group_by_rare_shingles(texts, verifier.similarity))
    host_counts = materialize(
        groups.groupBy("group").agg(count_if(~col("is_guest")).alias("hosts"))
    )
    # A row can belong to many pools, so the original pool is only used to subdivide large groups.
    subpool_id = xxhash64("group", when(col("hosts") > block_rows, col("pool"))).alias(
        "pool"
    )
    subpools = members.join(materialize(groups.join(host_counts, "group")), "id")
    subpools = materialize(
        subpools.select(subpool_id, "id", "room", "label", "is_guest").distinct()
    )
    label_counts = subpools.groupBy("pool", "label").agg(
        count("*").alias("rows"), count_if("is_guest").alias("guests")
    )
    pool_stats = label_counts.groupBy("pool").agg(
        F.max(struct("rows", "label")).alias("main"),
        F.sum("guests").alias("guests"),
        count("*").alias("labels"),
    )
    is_settled = expr("if(guests > main.rows, is_guest, label = main.label)")
    pool_stats = materialize(pool_stats.filter("labels > 1"))
    subpools = subpools.join(pool_stats, "pool").withColumn("settled", is_settled)
    return materialize(
        pooled.join(large_pools, "pool", "anti").union(subpools.select(*pooled.columns))
    )


def _count_cell_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Count rows per cell in each oversized bucket, pre-aggregating before the shuffle."""
    for batch in batches:
        lengths, keys = unpack_lists(batch["crowded_keys"])
        exploded = {name: np.repeat(batch[name], lengths) for name in ("cell", "label")}
        groups = pa.table({"key": keys, **exploded}).group_by(
            ["key", *exploded], use_threads=False
        )
        counts = groups.aggregate([([], "count_all")]).select(
            ["key", *exploded, "count_all"]
        )
        yield [column.to_numpy() for column in counts.columns]


def _remaining_tiles(pooled: DataFrame, block_rows: int) -> DataFrame:
    """Build a tile for each pair of blocks in a pool, skipping pairs where both are settled."""
    is_settled = col("settled")
    block_counts = pooled.groupBy("pool").agg(
        _count_blocks(is_settled, block_rows).alias("main_blocks"),
        _count_blocks(~is_settled, block_rows).alias("rest_blocks"),
    )
    num_rest = col("rest_blocks")
    num_main = col("main_blocks")
    block = when(is_settled, num_rest + _hash_salt("pool", "", num_main)).otherwise(
        _hash_salt("pool", "", num_rest)
    )
    paired_blocks = sequence(
        lit(0).cast("long"),
        when(is_settled, num_rest).otherwise(num_rest + num_main) - 1,
    )
    assigned = pooled.join(materialize(block_counts), "pool").withColumn("block", block)
    return assigned.withColumn("facing", explode(paired_blocks)).withColumns(
        {
            "tile": xxhash64(
                "pool", least("block", "facing"), greatest("block", "facing")
            ),
            "side": signum(col("block") - col("facing")).cast("int"),
            "key_number": lit(tiles.ANY_KEY),
        }
    )
