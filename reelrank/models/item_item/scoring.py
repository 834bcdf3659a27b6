"""Exact top-k lists from stripes of similarities.

Joining histories to similarities would make a row per user, item and neighbour. Instead a task gets
a shard of users and, once each, the stripes of the items they have, and multiplies the two.
Stripes go to many shards, so they travel as dense rows in the smallest exact type. Nearly all
shards need the head rows of the most watched items, so a bounded size of those is broadcast.

The bounds for ``search`` come from the stripes' peaks: no score in a block or tier can exceed the
sum, over a user's events, of their items' greatest similarities there.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    length,
    posexplode,
    row_number,
    struct,
    zeroifnull,
)

from reelrank.models import search
from reelrank.models.arrays import NARROW_TYPES, encode, equal_groups, narrowed, unpack
from reelrank.models.search import pick_best
from reelrank.operators.interactions import may_have_users_above
from reelrank.scratch import materialize, materialize_counted, materialize_measured
from reelrank.session import broadcast_if_small, fits_broadcast, shard_count

# A task holds its users' history rows, and a dense stripe for each distinct item among them.
# Cells are counted as doubles, so a tile takes eight times as many that fit a byte.
ENTRIES_PER_TILE = 1_000_000
FEWEST_ENTRIES_PER_TILE = 4_000
DENSE_CELLS_PER_TILE = 32_000_000

_CELLS_PER_STEP = 1_000_000
# A row of two numbers, such as an item and a block.
_KEY_BYTES = 24


@dataclass(frozen=True)
class StripeScorer:
    """``stripes`` may be an outline, if ``remake`` gives whole ones for some items and blocks."""

    catalog: DataFrame
    stripes: DataFrame
    items: int
    block_width: int
    has_updates: bool = False
    remake: Callable[[DataFrame, DataFrame], DataFrame] | None = None

    def best_items(
        self, entries: DataFrame, size: int, seen: DataFrame, tolerance: float
    ) -> DataFrame:
        """Ranked rows for about ``size`` entries of ``user_id, k, item, events``."""
        most_stripes = DENSE_CELLS_PER_TILE // self.block_width
        if self.items <= most_stripes or not may_have_users_above(
            entries, size, most_stripes
        ):
            return self._search(entries, size, seen, tolerance)
        lengths = entries.groupBy("user_id", "k").count()
        busy, count = materialize_counted(lengths.filter(col("count") > most_stripes))
        if not count:
            return self._search(entries, size, seen, tolerance)
        others = entries.join(busy, "user_id", "anti")
        lists = self._search(others, size, seen, tolerance)
        scores = self._scores_by_joins(entries.join(busy, "user_id", "semi"))
        return lists.unionByName(
            search.merge([scores, search.zeros(busy, seen, self.catalog)])
        )

    def _scores_by_joins(self, entries: DataFrame) -> DataFrame:
        """Candidates of users whose stripes would not fit one task: the best of each block."""
        stripes = self._whole_stripes(entries, blocks=self.stripes)
        cells = entries.join(stripes, "item").select("*", posexplode("slots"))
        item = (col("block") * self.block_width + col("col")).alias("item")
        score = expr("sum(events * similarities[pos]) AS score")
        best_first = Window.partitionBy("user_id", "block").orderBy(
            desc("score"), "item_id"
        )
        return (
            cells.groupBy("user_id", "k", "block", item)
            .agg(score)
            .join(entries, ["user_id", "item"], "anti")
            .join(self.catalog, "item")
            .withColumn("rank", row_number().over(best_first))
            .filter("rank <= k")
        )

    def _search(
        self, entries: DataFrame, size: int, seen: DataFrame, tolerance: float
    ) -> DataFrame:
        def search_tail(lists: DataFrame) -> DataFrame:
            limits = lists.select("user_id", "threshold", "open_tiers")
            open_entries = materialize(entries.join(limits, "user_id"))
            rows = open_entries.join(self._open_blocks(open_entries), "user_id")
            rows = materialize(rows.select("block", "threshold", *entries.columns))
            tail_rows, per_tile = self._tail_rows(rows)
            tiles = search.Tiles.of_blocks(rows, per_tile)
            wanted = tiles.rows.select("block", "shard", "item").distinct()
            return self._score(
                tiles, wanted.join(tail_rows, ["item", "block"]), list_zeros=False
            )

        head_rows, head_bytes = self._head_rows()
        per_shard = _entries_per_tile(self.items, head_bytes)
        shards = shard_count(
            entries.sparkSession, size, FEWEST_ENTRIES_PER_TILE, per_shard
        )
        head = search.Tiles.of_head(entries, shards)
        is_shared = col("item") < self._shared_items(head_rows, head_bytes)
        wanted = head.rows.select("block", "shard", "item").distinct()
        model = wanted.join(head_rows.filter(~is_shared), "item", "left")
        complete = partial(_with_shared_cells, shared=head_rows.filter(is_shared))
        # A list that need not be exact may be filled with any items of score 0.
        list_zeros = self.items <= self.block_width or tolerance > 0
        head_lists = self._score(head, model, list_zeros, complete)
        return search.complete_lists(
            head_lists, search_tail, seen, self.catalog, tolerance
        )

    def _head_rows(self) -> tuple[DataFrame, int]:
        """Each item's ``cells`` for the head and the tier peaks, and their size in bytes."""
        tiers = search.tier_count(self.items, self.block_width)
        stripes = self._head_with_tier_peaks() if tiers else self.stripes
        return _as_cells(_joined(stripes, "item"), self.block_width + tiers, "item")

    def _shared_items(self, head_rows: DataFrame, size: int) -> int:
        """How many of the catalog's first items have head rows that fit a broadcast together."""
        fits = partial(fits_broadcast, head_rows.sparkSession)
        if fits(size):
            return self.items
        blocks = head_rows.groupBy(expr(f"item div {self.block_width}"))
        shared = total = 0
        for block, own_size in sorted(blocks.agg(F.sum(length("cells"))).collect()):
            total += own_size
            if fits(total):
                shared = (block + 1) * self.block_width
        return shared

    def _tail_rows(self, entries: DataFrame) -> tuple[DataFrame, int]:
        """The ``cells`` for each item and block of the entries, and the entries per tile."""
        keys = ["item", "block"]
        wanted, count = materialize_counted(entries.select(keys).distinct())
        stripes = self._whole_stripes(wanted, blocks=wanted)
        stripes = stripes.join(
            broadcast_if_small(wanted, count * _KEY_BYTES), keys, "semi"
        )
        if self.has_updates:
            stripes = _joined(stripes, *keys)
        rows, size = _as_cells(stripes, self.block_width, *keys)
        return rows, _entries_per_tile(count, size)

    def _whole_stripes(self, rows: DataFrame, blocks: DataFrame) -> DataFrame:
        """Stripes with their values, at least for the items of ``rows`` and these ``blocks``."""
        return self.remake(rows, blocks) if self.remake else self.stripes

    def _tail_peaks(self) -> DataFrame:
        tier = search.tier_of(col("block")).alias("tier")
        return self.stripes.filter("block > 0").select("item", "block", tier, "peak")

    def _head_with_tier_peaks(self) -> DataFrame:
        """The head's stripes, widened by each item's greatest similarity in each tier.

        Scoring those extra columns like items gives the bound of each user and tier.
        """
        peaks = self._tail_peaks()
        if self.has_updates:
            blocks = peaks.repartition("item").groupBy("item", "tier", "block")
            peaks = blocks.agg(F.sum("peak").alias("peak"))
        extra_columns = (
            peaks.groupBy("item", "tier")
            .agg(F.max("peak").alias("peak"))
            .selectExpr(
                "item", "0", f"array({self.block_width} + tier)", "array(peak)", "peak"
            )
        )
        return self.stripes.filter("block = 0").union(extra_columns)

    def _open_blocks(self, open_entries: DataFrame) -> DataFrame:
        """The blocks of open tiers in which a user's scores could still reach their threshold."""
        keys = ["item", "tier"]
        by_tier = open_entries.withColumn("tier", explode("open_tiers"))
        wanted, count = materialize_counted(by_tier.select(keys).distinct())
        wanted = broadcast_if_small(wanted, count * _KEY_BYTES)
        return (
            by_tier.join(self._tail_peaks().join(wanted, keys, "semi"), keys)
            .groupBy("user_id", "threshold", "block")
            .agg(F.sum(col("events") * col("peak")).alias("bound"))
            .filter(col("bound") * search.BOUND_SLACK >= col("threshold"))
            .select("user_id", "block")
        )

    def _score(
        self,
        tiles: search.Tiles,
        model: DataFrame,
        list_zeros: bool,
        complete: Callable | None = None,
    ) -> DataFrame:
        width = self.block_width
        is_head = tiles.shards is not None
        tiers = search.tier_count(self.items, width) if is_head else 0
        columns = tiles.copies_of(
            self.catalog.selectExpr("*", f"int(item div {width}) AS block")
        )
        kernel = partial(_score_tile, width=width, tiers=tiers, list_zeros=list_zeros)
        return tiles.score(
            model.unionByName(columns, allowMissingColumns=True), kernel, complete
        )


def _with_shared_cells(model: DataFrame, shared: DataFrame) -> DataFrame:
    """Fill in the ``cells`` that are broadcast. Those of items without similarities stay null."""
    found = model.join(broadcast(shared.toDF("item", "shared")), "item", "left")
    return found.withColumn("cells", coalesce("cells", "shared")).drop("shared")


def _joined(stripes: DataFrame, *keys: str) -> DataFrame:
    """The stripes with equal ``keys`` end to end, so that a slot may come more than once."""
    parts = collect_list(struct("slots", "similarities"))
    return stripes.groupBy(*keys).agg(
        *(flatten(parts[name]).alias(name) for name in ("slots", "similarities"))
    )


def _as_cells(stripes: DataFrame, columns: int, *keys: str) -> tuple[DataFrame, int]:
    """A table of each stripe's ``keys`` and dense ``cells``, and their size in bytes."""
    kernel = partial(_narrow_rows, columns=columns, keys=keys)
    schema = ", ".join([*(f"{key} int" for key in keys), "cells binary"])
    rows, measured = materialize_measured(
        stripes.select(*keys, "slots", "similarities").mapInArrow(kernel, schema),
        size=zeroifnull(F.sum(length("cells"))),
    )
    return rows, measured["size"]


def _entries_per_tile(rows: int, size: int) -> int:
    """How many entries a tile may have, if it picks from ``rows`` of cells of ``size`` bytes."""
    fits = 8 * DENSE_CELLS_PER_TILE / max(size, 1)
    return (
        ENTRIES_PER_TILE if fits >= 1 else min(ENTRIES_PER_TILE, math.ceil(fits * rows))
    )


def _score_tile(
    entries: pa.Table, model: pa.Table, width: int, tiers: int, list_zeros: bool
) -> pa.Table:
    """Inside a task: multiply histories with stripes. ``model`` also names the block's items."""
    columns = model.filter(model["item_id"].is_valid()).sort_by("item_id")
    stripes = model.filter(
        pc.and_(model["item_id"].is_null(), model["cells"].is_valid())
    )
    item = entries["item"].to_numpy()
    events = entries["events"].to_numpy().astype(np.float64)
    user, user_ids = encode(entries["user_id"])
    known, stripe = np.unique(item, return_inverse=True)
    rows_of = _narrow_reader(stripes, known, width + tiers)

    users = entries.select(["user_id", "k"]).combine_chunks()
    item_ids = columns["item_id"].combine_chunks()
    id_order = columns["item"].to_numpy() % width
    in_block = item // width == entries["block"][0].as_py()
    to_beat = (
        entries["threshold"].to_numpy() if "threshold" in entries.column_names else None
    )
    lists = []
    for _, history in equal_groups(user, len(user_ids), _CELLS_PER_STEP // width):
        scores = (events[history][:, None, :] @ rows_of(stripe[history]))[:, 0]
        if to_beat is not None:
            scores[scores < to_beat[history[:, :1]]] = -np.inf
        without_zeros = scores[:, width:] if list_zeros else scores
        without_zeros[without_zeros == 0] = -np.inf
        seen = np.nonzero(in_block[history])
        scores[seen[0], item[history[seen]] % width] = -np.inf
        batch = users.take(history[:, 0])
        in_id_order = scores.take(id_order, axis=1)
        lists.append(
            pick_best(batch, item_ids, in_id_order, scores[:, width:], tiers > 0)
        )
    return pa.concat_tables(lists).combine_chunks()


def _narrow_reader(rows: pa.Table, known: np.ndarray, columns: int) -> Callable:
    """A function from places among the ``known`` items to their rows, widened as they are read."""
    places = np.searchsorted(known, rows["item"].to_numpy())
    sizes = pc.binary_length(rows["cells"]).to_numpy() // columns
    (size_of, row_of), matrices = np.zeros((2, len(known)), np.int64), {}
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        size_of[places[own]], row_of[places[own]] = size, np.arange(len(own))
        cells = b"".join(rows["cells"].take(own).to_pylist())
        matrices[size] = np.frombuffer(cells, NARROW_TYPES[size]).reshape(-1, columns)

    def read(wanted: np.ndarray) -> np.ndarray:
        dense = np.zeros((*wanted.shape, columns))
        for size, matrix in matrices.items():
            is_own = size_of[wanted] == size
            dense[is_own] = matrix.take(row_of[wanted[is_own]], axis=0)
        return dense

    return read


def _narrow_rows(
    batches: Iterator[pa.RecordBatch], columns: int, keys: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    step = max(1, _CELLS_PER_STEP // columns)
    for batch in batches:
        for first in range(0, len(batch), step):
            stripes = batch.slice(first, step)
            dense = _dense(stripes, np.arange(len(stripes)), (len(stripes), columns))
            cells = [narrowed(row).tobytes() for row in dense]
            yield stripes.select(keys).append_column("cells", pa.array(cells))


def _dense(
    stripes: pa.Table | pa.RecordBatch, rows: np.ndarray, shape: tuple
) -> np.ndarray:
    """The sum of the stripes, each in its row of a matrix."""
    (lengths, slots), dense = unpack(stripes["slots"]), np.zeros(shape)
    cells = np.repeat(rows, lengths) * shape[1] + slots
    np.add.at(dense.reshape(-1), cells, unpack(stripes["similarities"])[1])
    return dense
