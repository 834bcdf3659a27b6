"""Exact top-k search that does not score every user against every item.

A model numbers its catalog with the likeliest items first and cuts it into *blocks*. Block 0 is the
*head*. The others form *tiers*: single blocks, or runs of doubling size (1, 2-3, 4-7 and so on).

1. Every user is scored against the head, and given an upper bound on their scores in each tier.
2. A user whose k-th score beats all bounds is settled. Only the others are scored against the
   blocks that could still change their list, and those lists are merged.

The models supply the scores and the bounds. This module picks and merges the lists.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
)

from reelrank.models.arrays import no_rows, pack
from reelrank.operators.ordering import with_position
from reelrank.operators.unseen import first_unseen
from reelrank.scratch import materialize, materialize_measured
from reelrank.session import concurrently

BLOCK_LISTS = (
    "user_id string, k int, item_ids array<string>, scores array<double>, "
    "threshold double, open_tiers array<int>, unsure int, needs_zeros boolean"
)

# Keeps a bound above the scores it covers when the two are rounded differently.
BOUND_SLACK = 1 + 1e-9


def tier_of(block: Column) -> Column:
    """The tier of a block other than the head."""
    return length(F.bin(block)) - 1


def tier_count(items: int, block_width: int) -> int:
    return (max(items - 1, 0) // block_width).bit_length()


@dataclass(frozen=True)
class Tiles:
    """Rows about users, cut into bounded units of work: one ``shard`` against one ``block``.

    The head is a single block with a known number of ``shards``, and each gets a task of its own.
    """

    rows: DataFrame
    shards: int | None = None

    @classmethod
    def of_head(cls, rows: DataFrame, shards: int) -> Tiles:
        shard = pmod(F.hash("user_id"), lit(shards))
        return cls(rows.withColumns({"block": lit(0), "shard": shard}), shards)

    @classmethod
    def of_blocks(cls, rows: DataFrame, rows_per_tile: int) -> Tiles:
        """Tiles for written rows with a ``block``. The more rows a block has, the more shards."""
        sizes = rows.groupBy("block").agg(
            ceil(count("*") / rows_per_tile).alias("shard")
        )
        shard = pmod(F.hash("user_id"), col("shard")).cast("int")
        return cls(rows.join(sizes, "block").withColumn("shard", shard))

    def copies_of(self, catalog: DataFrame) -> DataFrame:
        """The rows of each ``block`` of a catalog, once for each of that block's tiles."""
        if self.shards is None:
            return self.rows.select("block", "shard").distinct().join(catalog, "block")
        shard = explode(sequence(lit(0), lit(self.shards - 1)))
        return catalog.filter("block = 0").withColumn("shard", shard)

    def score(
        self, model: DataFrame, kernel: Callable, complete: Callable | None = None
    ) -> DataFrame:
        """Run ``kernel`` on the rows and the model rows of each tile, to get ``BLOCK_LISTS``.

        What ``complete`` joins to the model rows of the head is not shuffled with them.
        """
        empty = no_rows(BLOCK_LISTS)

        def score_if_filled(rows, model_rows):
            return kernel(rows, model_rows) if len(rows) and len(model_rows) else empty

        tiles = self._grouped(self.rows).cogroup(self._grouped(model, complete))
        return tiles.applyInArrow(score_if_filled, BLOCK_LISTS)

    def score_alone(
        self, kernel: Callable, complete: Callable | None = None
    ) -> DataFrame:
        """Like ``score``, for a ``kernel`` that brings its model along."""
        return self._grouped(self.rows, complete).applyInArrow(kernel, BLOCK_LISTS)

    def _grouped(
        self, rows: DataFrame, complete: Callable | None = None
    ) -> GroupedData:
        # Arrow's writer takes quadratic time over a stretch of null arrays, so send empty ones.
        arrays = [name for name, kind in rows.dtypes if kind.startswith("array")]
        rows = rows.withColumns({name: coalesce(name, array()) for name in arrays})
        # Both sides of a tile descend from the same tables, and need column ids of their own.
        rows = rows.toDF(*rows.columns)
        keys = ["block", "shard"]
        if self.shards is not None:
            rows, keys = rows.repartitionById(self.shards, "shard"), ["shard"]
        return (complete(rows) if complete else rows).groupBy(keys)


def pick_best(
    users: pa.Table,
    item_ids: pa.Array,
    scores: np.ndarray,
    tier_bounds: np.ndarray,
    zeros_left_out: np.ndarray | bool,
) -> pa.Table:
    """Inside a task: each user's best ``k`` items of one block, as ``BLOCK_LISTS``.

    ``scores`` has a row per user and a column per item, in id order, with -inf for items not to be
    listed. Items of score 0 may be left out like that, because there can be a whole catalog of
    them; ``complete_lists`` puts them back. A tier whose bound is -inf is never searched.
    """
    k = users["k"].to_numpy()
    cut = max(scores.shape[1] - k.max(), 0)
    floor = np.maximum(
        np.partition(scores, cut, axis=1)[:, cut], np.finfo(np.float64).min
    )
    rows, columns = np.divmod(np.flatnonzero(scores >= floor[:, None]), scores.shape[1])
    best_first = np.lexsort((-scores[rows, columns], rows))
    kept = best_first[np.arange(len(rows)) - np.searchsorted(rows, rows) < k[rows]]
    rows, columns = rows[kept], columns[kept]
    listed = item_ids.take(columns), scores[rows, columns]
    return block_lists(users, rows, *listed, tier_bounds, zeros_left_out)


def block_lists(
    users: pa.Table,
    rows: np.ndarray,
    item_ids: pa.Array,
    listed: np.ndarray,
    tier_bounds: np.ndarray,
    zeros_left_out: np.ndarray | bool,
) -> pa.Table:
    """``BLOCK_LISTS`` from the user row, id and score of each entry, by user and best first."""
    k = users["k"].to_numpy()
    lengths = np.bincount(rows, minlength=len(k))
    threshold = np.full(len(k), -np.inf)
    threshold[lengths == k] = listed[np.cumsum(lengths)[lengths == k] - 1]
    is_open = (tier_bounds * BOUND_SLACK >= threshold[:, None]) & (
        tier_bounds > -np.inf
    )
    sure = listed >= tier_bounds.max(axis=1, initial=-np.inf)[rows]
    return pa.table(
        {
            "user_id": users["user_id"],
            "k": users["k"],
            "item_ids": pack(lengths, item_ids),
            "scores": pack(lengths, listed),
            "threshold": threshold,
            "open_tiers": pack(
                is_open.sum(axis=1), np.nonzero(is_open)[1].astype(np.int32)
            ),
            "unsure": (k - np.bincount(rows[sure], minlength=len(k))).astype(np.int32),
            "needs_zeros": (lengths < k) & zeros_left_out,
        }
    )


def complete_lists(
    head_lists: DataFrame,
    search_tail: Callable[[DataFrame], DataFrame],
    seen: DataFrame,
    catalog: DataFrame,
    tolerance: float = 0.0,
) -> DataFrame:
    """Turn the lists from the head into final ranked rows.

    ``search_tail`` is given the head lists that have ``open_tiers``, and returns more
    ``BLOCK_LISTS`` of those users. With a ``tolerance``, the least doubtful lists are left as they
    are, as long as at most that share of all rows could be wrong.
    """
    is_open = size("open_tiers") > 0
    head_lists, found = materialize_measured(
        head_lists,
        open=count_if(is_open),
        short=count_if("needs_zeros"),
        rows=F.sum(size("scores")),
    )
    if found["open"] and tolerance:
        is_open = _beyond_tolerance(head_lists, is_open, tolerance * found["rows"])
        found["open"] = head_lists.filter(is_open).count()

    if not found["open"] and not found["short"]:
        return _ranked_rows(head_lists).drop("k")

    is_unsettled = is_open | col("needs_zeros")
    unsettled = materialize(head_lists.filter(is_unsettled))
    searches = {
        "open": lambda: search_tail(unsettled.filter(is_open)),
        "short": lambda: zeros(unsettled.filter("needs_zeros"), seen, catalog),
    }
    more = concurrently(
        seen.sparkSession, [searches[kind] for kind in searches if found[kind]]
    )
    settled = _ranked_rows(head_lists.filter(~is_unsettled)).drop("k")
    return settled.unionByName(merge([unsettled, *more]))


def zeros(users: DataFrame, seen: DataFrame, catalog: DataFrame) -> DataFrame:
    """Candidates that fill up short lists: the unseen items that win a tie at score 0."""
    users = users.select("user_id", "k")
    by_id, _ = with_position(catalog.select("item_id"), ["item_id"], "position")
    first = first_unseen(users, seen.join(users, "user_id", "semi"), by_id)
    return first.join(users, "user_id").withColumn("score", lit(0.0))


def merge(candidates: list[DataFrame]) -> DataFrame:
    """Ranked rows from tables of ``user_id, k, item_id, score`` or of ``BLOCK_LISTS``.

    They may overlap. Lists are shuffled whole, and become rows only where they are merged.
    """

    def as_lists(table: DataFrame) -> DataFrame:
        if "item_ids" in table.columns:
            return table.select("user_id", "k", "item_ids", "scores")
        return table.selectExpr(
            "user_id", "k", "array(item_id) item_ids", "array(score) scores"
        )

    lists = reduce(DataFrame.union, map(as_lists, candidates)).repartition("user_id")
    best_first = Window.partitionBy("user_id").orderBy(desc("score"), "item_id")
    return materialize(
        _ranked_rows(lists)
        .groupBy("user_id", "k", "item_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", row_number().over(best_first))
        .filter("rank <= k")
        .drop("k")
    )


def _ranked_rows(lists: DataFrame) -> DataFrame:
    entries = lists.select("user_id", "k", "scores", posexplode("item_ids"))
    return entries.selectExpr(
        "user_id", "k", "pos + 1 rank", "col item_id", "scores[pos] score"
    )


def _beyond_tolerance(
    head_lists: DataFrame, is_open: Column, allowed_rows: float
) -> Column:
    """Narrow ``is_open`` by accepting full lists, fewest unsure rows first, within a budget."""
    is_full = size("scores") == col("k")
    lists_by_doubt = (
        head_lists.filter(is_open & is_full).groupBy("unsure").count().collect()
    )
    accepted = -1
    for unsure, lists in sorted(lists_by_doubt):
        allowed_rows -= unsure * lists
        if allowed_rows < 0:
            break
        accepted = unsure
    return is_open & ~(is_full & (col("unsure") <= accepted))
