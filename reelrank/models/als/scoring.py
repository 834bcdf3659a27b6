"""Top-k retrieval from ALS factors, pruning the parts of the index that cannot affect the result."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    sequence,
    split,
)

from reelrank.models import search
from reelrank.models.als.cells import ItemBlock, BlockTopKSearch, BoundingVolume
from reelrank.models.als.item_index import ItemIndex
from reelrank.models.arrays import make_empty_table, to_matrix
from reelrank.models.search import build_block_lists
from reelrank.scratch import materialize
from reelrank.session import ID_BYTES, broadcast_if_small, shard_count

ROWS_PER_TILE = 1_000_000
MIN_ROWS_PER_TILE = 4_000
# Number of steps in the calibration grid of ``reach`` values from 0 to 1.
REACH_STEPS = 16

_USERS_PER_STEP = 8192


def best_items(users: DataFrame, index: ItemIndex, seen: DataFrame) -> DataFrame:
    """Return the ranked top-k items for each ``user_id, k, factors`` row, excluding ``seen`` pairs.

    Results are exact unless ``users`` has a ``reach`` below 1, which scales down the score bounds.
    Approximate results may miss items that score close to their cell's bound, but never contain
    fewer items.
    """
    if "reach" not in users.columns:
        users = users.withColumn("reach", lit(1.0))
    head = index.head
    empty_result = make_empty_table(search.BLOCK_LISTS_SCHEMA)

    def score_head(rows: pa.Table) -> pa.Table:
        cells, packed_tail_volumes = head.value
        return (
            _score_tile(rows, cells, BoundingVolume.unpacked(packed_tail_volumes))
            if cells
            else empty_result
        )

    def search_tail(lists: DataFrame) -> DataFrame:
        tail_catalog = index.catalog.filter("block > 0").drop("position")
        seen_by_block = seen.join(
            broadcast_if_small(tail_catalog, index.tail_items * ID_BYTES), "item_id"
        )
        candidate_blocks = lists.selectExpr("user_id", "explode(open_tiers) AS tier")
        candidate_blocks = candidate_blocks.selectExpr("user_id", "tier + 1 AS block")
        rows = candidate_blocks.join(users, "user_id").unionByName(
            seen_by_block.join(candidate_blocks, ["user_id", "block"], "semi"),
            allowMissingColumns=True,
        )
        tiles = search.Tiles.of_blocks(materialize(rows), ROWS_PER_TILE)
        return tiles.score(tiles.copies_of(index.tail), _score_tile)

    num_shards = shard_count(
        seen.sparkSession, seen.count(), MIN_ROWS_PER_TILE, ROWS_PER_TILE
    )
    # The head block has a bounded size, so it is safe to broadcast. Seen items are shuffled as
    # positions in it and joined back to their ids afterwards.
    head_catalog = broadcast(index.catalog.filter("block = 0").drop("block"))
    rows = users.unionByName(
        seen.join(head_catalog, "item_id").drop("item_id"), allowMissingColumns=True
    )
    tiles = search.Tiles.of_head(rows, num_shards)
    head_lists = tiles.score_alone(
        score_head, lambda shuffled: shuffled.join(head_catalog, "position", "left")
    )
    return search.complete_lists(head_lists, search_tail, seen, index.catalog)


def calibrate_reach(
    sample: DataFrame, index: ItemIndex, seen: DataFrame, recall: float
) -> float:
    """Return the smallest reach that meets the target ``recall`` on a small ``sample`` of users.

    Each sampled user is searched once per grid step, all in a single pass.
    """
    sample = broadcast(materialize(sample))

    def replicate_per_step(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("step", explode(sequence(lit(0), lit(REACH_STEPS))))
        return rows.withColumn("user_id", concat_ws(":", "step", "user_id"))

    trials = (
        replicate_per_step(sample)
        .withColumn("reach", col("step") / REACH_STEPS)
        .drop("step")
    )
    seen = replicate_per_step(materialize(seen.join(sample, "user_id", "semi"))).drop(
        "step"
    )
    results = best_items(trials, index, seen).withColumn(
        "trial", split("user_id", ":", 2)
    )
    steps_agg = collect_list(col("trial")[0].cast("int")).alias("steps")
    steps_by_pair = results.groupBy(col("trial")[1], "item_id").agg(steps_agg)
    exact_pairs = steps_by_pair.filter(array_contains("steps", REACH_STEPS))
    hits_by_step = dict(
        exact_pairs.select(explode("steps")).groupBy("col").count().collect()
    )
    passing_steps = (
        step
        for step, count in hits_by_step.items()
        if count >= recall * hits_by_step[REACH_STEPS]
    )
    return min(passing_steps, default=REACH_STEPS) / REACH_STEPS


def _score_tile(
    rows: pa.Table, cells: pa.Table, tail_volumes: Sequence[BoundingVolume] = ()
) -> pa.Table:
    """Search one item block on an executor. ``rows`` holds both the users and their seen pairs.

    Each tail block in ``tail_volumes`` is a separate tier. A user with a zero vector scores 0 on
    every item and needs no search beyond the head block.
    """
    block = ItemBlock(cells)
    users = rows.filter(rows["k"].is_valid()).combine_chunks()
    seen_pairs = rows.filter(rows["k"].is_null())
    ids_by_column = {"user_id": users["user_id"], "item_id": block.item_ids}
    seen = np.array(
        [pc.index_in(seen_pairs[column], ids) for column, ids in ids_by_column.items()],
        np.int64,
    )
    results = []
    for start in range(0, len(users), _USERS_PER_STEP):
        batch = users.slice(start, _USERS_PER_STEP)
        factors = to_matrix(batch["factors"], block.factors.shape[1])
        k, reach = batch["k"].to_numpy(), batch["reach"].to_numpy()
        batch_seen = seen[:, (seen[0] >= start) & (seen[0] < start + len(k))] - [
            [start],
            [0],
        ]
        top_k = BlockTopKSearch(block, factors, k, reach, batch_seen).lists()

        norms = np.linalg.norm(factors, axis=1)
        bounds = [volume.bound(factors, norms, reach) for volume in tail_volumes]
        bounds, all_tied = np.reshape(bounds, (-1, len(k))).T, (norms == 0) & bool(
            tail_volumes
        )
        bounds[all_tied] = -np.inf
        user_idx, item_idx, scores = (column[~all_tied[top_k[0]]] for column in top_k)
        item_ids = block.item_ids.take(item_idx)
        results.append(
            build_block_lists(batch, user_idx, item_ids, scores, bounds, all_tied)
        )
    return pa.concat_tables(results).combine_chunks()
