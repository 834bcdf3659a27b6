"""Item co-occurrence as a distributed sparse matrix product.

The result is stored in *stripes*: one row holds an item's non-zero similarities to one block of the
catalog. A user's item pairs are never exploded into rows.

Most item pairs share few users, so map-side aggregation saves little. Instead, one task computes
each item's full row and receives the history of each of its viewers once, however many of the
task's items that history contains. Hot items, which have too many viewers for this, use the stripes
pattern with in-mapper combining from Lin and Dyer, "Data-Intensive Text Processing with MapReduce"
(2010): each task aggregates the row over its own users and shuffles one partial stripe per block.

Each additional reducer task increases history replication, so there are only enough reducers to use
all cores and fit the compressed histories in memory. Each computes its rows in multiple passes.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    expr,
    sqrt,
    when,
    zeroifnull,
)

from reelrank.models.arrays import (
    compress_array,
    decompressed,
    encode,
    downcast_lossless,
    pack_lists,
    unpack_lists,
)
from reelrank.scratch import materialize, materialize_measured
from reelrank.session import ID_BYTES, broadcast_if_small, shard_count

STRIPES_SCHEMA = (
    "item int, block int, slots array<int>, similarities array<double>, peak double"
)

PRODUCTS_PER_STEP = 2_000_000
PRODUCTS_PER_TASK = 96_000_000

_MIN_WORK_PER_TASK = 100_000
# Estimated cost of holding one input row in a task, measured in multiplications.
_ROW_COST = 16
_PACKETS_SCHEMA = "task int, factors array<binary>"


class _SparseFactors(NamedTuple):
    """Non-zero left and right values for a set of owners, with right values grouped by owner."""

    left_owners: np.ndarray
    left_items: np.ndarray
    left_values: np.ndarray
    right_sizes: np.ndarray
    right_items: np.ndarray
    right_values: np.ndarray


def sum_of_products(
    entries: DataFrame, items: int, block_width: int, step: int = PRODUCTS_PER_STEP
) -> DataFrame:
    """Compute stripes of ``left(owner, i) * right(owner, j)`` summed over owners, for ``i != j``.

    ``entries`` has columns ``owner, item, left, right``, with ``item < items``. An owner that
    requires more than ``step`` multiplications is split across as many tasks as needed.
    """
    spark = entries.sparkSession
    num_products = count_if(col("left") != 0) * count_if(col("right") != 0)
    owner_stats, metrics = materialize_measured(
        entries.groupBy("owner").agg(
            num_products.alias("products"), F.count("*").alias("rows")
        ),
        total=zeroifnull(F.sum(col("products") + _ROW_COST * col("rows"))),
        rows=F.sum("rows"),
        busy_owners=count_if(col("products") > step),
    )
    hot_items = _find_hot_items(entries, metrics["total"], metrics["rows"])
    if metrics["busy_owners"]:
        entries = _split_skewed_owners(entries, owner_stats, step)

    num_mappers = shard_count(
        spark, metrics["total"], _MIN_WORK_PER_TASK, PRODUCTS_PER_TASK
    )
    kernel_kwargs = {"items": items, "block_width": block_width, "step": step}
    by_owner = entries.repartition(num_mappers, "owner")
    num_reducers = _choose_task_count(owner_stats, num_mappers, step)
    build_packets = partial(_build_history_packets, hits=hot_items, tasks=num_reducers)
    packets = by_owner.mapInArrow(build_packets, _PACKETS_SCHEMA).repartitionById(
        num_reducers, "task"
    )
    multiply = partial(
        _whole_stripes,
        tasks=num_reducers,
        turns=math.ceil(num_mappers / num_reducers),
        **kernel_kwargs,
    )
    stripes = packets.mapInArrow(multiply, STRIPES_SCHEMA)
    if not hot_items:
        return stripes
    partial_stripes = by_owner.mapInArrow(
        partial(_compute_partial_stripes, hits=hot_items, **kernel_kwargs),
        STRIPES_SCHEMA,
    )
    return stripes.union(add_stripes(partial_stripes, items, block_width))


def some_stripes(
    entries: DataFrame, items: int, block_width: int, rows: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Compute ``sum_of_products`` for each ``item`` in ``rows`` and ``block`` in ``blocks``."""
    rows = rows.selectExpr("item", "true AS is_left").distinct()
    blocks = blocks.selectExpr("block", "true AS is_right").distinct()
    filtered_entries = (
        entries.withColumn("block", expr(f"int(item div {block_width})"))
        .join(broadcast_if_small(rows, items * ID_BYTES), "item", "left")
        .join(broadcast(blocks), "block", "left")
        .filter("is_left OR is_right")
        .selectExpr(
            "owner", "item", "if(is_left, left, 0) left", "if(is_right, right, 0) right"
        )
    )
    return sum_of_products(materialize(filtered_entries), items, block_width)


def build_stripe_outline(stripes: DataFrame) -> DataFrame:
    """Keep full stripes for block 0 and only the ``peak`` for all other blocks."""
    is_head = col("block") == 0
    masked_columns = {
        name: when(is_head, col(name)) for name in ("slots", "similarities")
    }
    return stripes.withColumns(masked_columns)


def add_stripes(stripes: DataFrame, items: int, block_width: int) -> DataFrame:
    """Sum stripes by item and block.

    Uses a streaming aggregation over sorted partitions, so task memory does not depend on the
    number of stripes.
    """

    def sum_sorted_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            summed = _sum_into_stripes(
                (_stripes_to_cells(part, *dims) for part in (*pending, batch)), *dims
            )
            # Hold back the last stripe because it may continue in the next batch.
            yield summed[:-1]
            pending = [summed[-1:]]
        yield from pending

    dims = items, block_width
    sorted_stripes = stripes.repartition("item", "block").sortWithinPartitions(
        "item", "block"
    )
    return sorted_stripes.mapInArrow(sum_sorted_batches, STRIPES_SCHEMA)


def _find_hot_items(entries: DataFrame, total_work: int, rows: int) -> list[int]:
    """Return items whose estimated work exceeds half a task's budget (at most two per task)."""
    if 2 * total_work <= PRODUCTS_PER_TASK:
        return []
    viewer_counts = entries.filter("left != 0").groupBy("item").count()
    hot_items = viewer_counts.filter(
        col("count") > PRODUCTS_PER_TASK / (2 * total_work) * rows
    )
    return [row["item"] for row in hot_items.collect()]


def _choose_task_count(owner_stats: DataFrame, max_tasks: int, step: int) -> int:
    """Choose the number of reducer tasks, up to ``max_tasks``.

    Starts at the core count and doubles it until each task is expected to receive at most
    ``PRODUCTS_PER_TASK`` values.
    """
    cores = max(owner_stats.sparkSession.sparkContext.defaultParallelism, 2)
    candidates = [
        cores << shift
        for shift in range(max_tasks.bit_length())
        if cores << shift < max_tasks
    ]
    if not candidates:
        return max_tasks
    num_values = col("rows") * ceil(sqrt(col("products") / step))
    input_sizes = owner_stats.agg(
        *(F.sum(num_values * (1 - (1 - 1 / n) ** col("rows"))) for n in candidates)
    ).first()
    return next(
        (
            count
            for count, size in zip(candidates, input_sizes)
            if size <= PRODUCTS_PER_TASK
        ),
        max_tasks,
    )


def _split_skewed_owners(
    entries: DataFrame, owner_stats: DataFrame, step: int
) -> DataFrame:
    """Salt each skewed owner into a grid of sub-owners, one per pair of left and right slices."""
    skewed_owners = owner_stats.filter(col("products") > step).select(
        "owner", ceil(sqrt(col("products") / step)).alias("slices")
    )
    sliced_entries = entries.join(skewed_owners, "owner").selectExpr(
        "*",
        "pmod(hash(item), slices) AS own",
        "explode(sequence(0, slices - 1)) AS other",
    )
    salted_entries = sliced_entries.selectExpr(
        "item",
        """stack(2, concat_ws(':', own, other, owner), left, 0L,
                    concat_ws(':', other, own, owner), 0L, right) AS (owner, left, right)""",
    )
    unsalted_entries = entries.join(skewed_owners, "owner", "anti").withColumn(
        "owner", expr("':' || owner")
    )
    return unsalted_entries.unionByName(salted_entries)


def _build_history_packets(
    batches: Iterator[pa.RecordBatch], hits: list[int], tasks: int
) -> Iterator[pa.RecordBatch]:
    """Yield one packet per reducer with the compressed ``_SparseFactors`` its items need."""
    if not (batches := list(batches)):
        return
    factors = _build_sparse_factors(pa.Table.from_batches(batches))
    right_ends = np.cumsum(factors.right_sizes)
    left_indices = np.flatnonzero(~np.isin(factors.left_items, hits))
    left_indices = left_indices[
        np.argsort(factors.left_items[left_indices] % tasks, kind="stable")
    ]
    task_ids, starts = np.unique(
        factors.left_items[left_indices] % tasks, return_index=True
    )
    for task_id, chunk in zip(task_ids, np.split(left_indices, starts[1:])):
        packet = [
            compress_array(downcast_lossless(values))
            for values in _slice_factors(chunk, factors, right_ends)
        ]
        yield pa.record_batch(
            {"task": np.array([task_id], np.int32), "factors": [packet]}
        )


def _slice_factors(
    left_indices: np.ndarray, factors: _SparseFactors, right_ends: np.ndarray
) -> _SparseFactors:
    """Select the left values at ``left_indices`` along with their owners' right values.

    ``right_ends`` holds the end offset of each owner's right values.
    """
    owners, owner_indices = np.unique(
        factors.left_owners[left_indices], return_inverse=True
    )
    sizes = factors.right_sizes[owners]
    right_indices = _concat_ranges(right_ends[owners], sizes.astype(np.int64))
    left_fields = (
        owner_indices,
        factors.left_items[left_indices],
        factors.left_values[left_indices],
    )
    return _SparseFactors(
        *left_fields,
        sizes,
        factors.right_items[right_indices],
        factors.right_values[right_indices],
    )


def _whole_stripes(
    batches: Iterator[pa.RecordBatch], tasks: int, turns: int, **kernel_kwargs: int
) -> Iterator[pa.RecordBatch]:
    """Compute complete stripes for one reducer's items from the packets of all mappers.

    Items are processed in ``turns`` passes. Only the histories needed by the current pass are held
    decompressed.
    """
    packets = [packet.as_py() for batch in batches for packet in batch["factors"]]
    for pass_index in range(turns if packets else 0):
        parts, owner_offset = [], 0
        for packet in packets:
            part = _SparseFactors(*map(decompressed, packet))
            if turns > 1:
                left_indices = np.flatnonzero(
                    part.left_items.astype(np.int64) // tasks % turns == pass_index
                )
                part = _slice_factors(
                    left_indices, part, np.cumsum(part.right_sizes, dtype=np.int64)
                )
            parts.append(
                part._replace(
                    left_owners=part.left_owners.astype(np.int64) + owner_offset
                )
            )
            owner_offset += len(part.right_sizes)
        factors = _SparseFactors(*map(np.concatenate, zip(*parts)))
        parts.clear()
        yield from _multiply_factors(
            factors, np.arange(len(factors.left_items)), **kernel_kwargs
        )
        del factors


def _compute_partial_stripes(
    batches: Iterator[pa.RecordBatch], hits: list[int], **kernel_kwargs: int
) -> Iterator[pa.RecordBatch]:
    """Compute this partition's partial stripes for the hot items in ``hits``."""
    if batches := list(batches):
        factors = _build_sparse_factors(pa.Table.from_batches(batches))
        yield from _multiply_factors(
            factors, np.flatnonzero(np.isin(factors.left_items, hits)), **kernel_kwargs
        )


def _build_sparse_factors(entries: pa.Table) -> _SparseFactors:
    owner_codes, unique_owners = encode(entries["owner"])
    item, left, right = (entries[name].to_numpy() for name in ("item", "left", "right"))
    order = np.lexsort((item, owner_codes))
    left_indices = order[left[order] != 0]
    right_indices = order[right[order] != 0]
    sizes = np.bincount(owner_codes[right_indices], minlength=len(unique_owners))
    return _SparseFactors(
        owner_codes[left_indices],
        item[left_indices],
        left[left_indices],
        sizes,
        item[right_indices],
        right[right_indices],
    )


def _multiply_factors(
    factors: _SparseFactors,
    left_indices: np.ndarray,
    items: int,
    block_width: int,
    step: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one stripe per item and block for the selected left values, a few rows at a time."""
    sizes = factors.right_sizes.astype(np.int64)
    right_ends = np.cumsum(sizes)
    left_indices = left_indices[
        np.argsort(factors.left_items[left_indices], kind="stable")
    ]
    chunk_ids, pending = np.cumsum(sizes[factors.left_owners[left_indices]]) // step, []
    for chunk in np.split(left_indices, np.flatnonzero(np.diff(chunk_ids)) + 1):
        owner = factors.left_owners[chunk]
        item = factors.left_items[chunk].astype(np.int64)
        if (fanout := sizes[owner]).any():
            right_indices = _concat_ranges(right_ends[owner], fanout)
            left_values = factors.left_values[chunk].astype(float)
            cells = np.repeat(item * items, fanout) + factors.right_items[right_indices]
            products = (
                np.repeat(left_values, fanout) * factors.right_values[right_indices]
            )
            pending_cells = [
                _stripes_to_cells(stripes, items, block_width) for stripes in pending
            ]
            stripes = _sum_into_stripes(
                [*pending_cells, (cells, products)], items, block_width
            )
            # Hold back the last item's row because it may continue in the next chunk.
            num_complete = np.searchsorted(stripes["item"].to_numpy(), item[-1])
            yield stripes[:num_complete]
            pending = [stripes[num_complete:]]
    yield from pending


def _concat_ranges(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(end - size, end)`` for each end and size."""
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _sum_into_stripes(
    parts: Iterable[tuple], items: int, block_width: int
) -> pa.RecordBatch:
    return _cells_to_stripes(*map(np.concatenate, zip(*parts)), items, block_width)


def _stripes_to_cells(
    stripes: pa.RecordBatch, items: int, block_width: int
) -> tuple[np.ndarray, np.ndarray]:
    lengths, slots = unpack_lists(stripes["slots"])
    item, block = (
        stripes[name].to_numpy().astype(np.int64) for name in ("item", "block")
    )
    cells = np.repeat(item * items + block * block_width, lengths) + slots
    return cells, unpack_lists(stripes["similarities"])[1]


def _cells_to_stripes(
    cells: np.ndarray, values: np.ndarray, items: int, block_width: int
) -> pa.RecordBatch:
    """Sum positive values by flat cell index, ``i * items + j``, excluding the diagonal."""
    min_cell = cells.min()
    if cells.max() - min_cell < 8 * len(cells):
        dense = np.bincount(cells - min_cell, values)
        nonzero_indices = np.flatnonzero(dense)
        cells, sums = nonzero_indices + min_cell, dense[nonzero_indices]
    else:
        cells, inverse = np.unique(cells, return_inverse=True)
        sums = np.bincount(inverse, values)
    item, other_item = np.divmod(cells, items)
    item, other_item, sums = (
        column[item != other_item] for column in (item, other_item, sums)
    )
    block, slot = np.divmod(other_item.astype(np.int32), block_width)
    starts = np.flatnonzero(np.diff(item, prepend=-1) | np.diff(block, prepend=-1))
    lengths = np.diff(starts, append=len(item))
    return pa.record_batch(
        {
            "item": item[starts].astype(np.int32),
            "block": block[starts],
            "slots": pack_lists(lengths, slot),
            "similarities": pack_lists(lengths, sums),
            "peak": np.maximum.reduceat(sums, starts),
        }
    )
