"""Best-fit packing of documents into training sequences, splitting only those that are too long.

Each shard of pieces is packed independently with best-fit decreasing. Nearly full bins are
finalized, and underfull bins become items at the next level, where the leftovers of several shards
are merged and packed again. This repeats up a tree, so no task ever holds more than one shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelrank.llm.batches import (
    lengths_to_bounds,
    select_id_and_text,
    map_batches,
    map_groups,
    concat_ranges,
    slice_text_batches,
)
from reelrank.llm.tokenizing import TOKEN_ID_DTYPE, IdEncoder
from reelrank.llm.words import mix_uint64
from reelrank.scratch import materialize, materialize_with_count

PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
# An item's position in a bin. ``fill`` is null for final bins; ``draw`` is the bin's next shard key.
PLACEMENTS_SCHEMA = pa.schema(
    dict.fromkeys(("item", "bin", "offset", "fill", "draw"), pa.int64())
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing documents, each ending in ``end_id``, into ``capacity``-token sequences.

    A bin is final once its fill ratio reaches ``nearly_full``. Each task packs about
    ``shard_items`` items and merges the leftovers of up to ``fan_in`` tasks, or fewer if they would
    not fit. An underfull bin moves to the next level as long as another could be merged with it, so
    no two remaining underfull bins fit together.
    """

    capacity: int = 2048
    end_id: int = 0
    nearly_full: float = 0.99
    shard_items: int = 65_536
    fan_in: int = 16

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.shard_items:
            raise ValueError(
                "Need a positive capacity, and a fan-in from 2 to shard_items"
            )


def split_into_pieces(
    docs: DataFrame, tokenizer: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents into ``doc_id, piece, start, length, ids`` pieces that fit in a sequence.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file, and ``ids`` holds little-endian uint32
    values. A null or empty text yields only the end id. Every row produces its own pieces,
    including duplicates and rows with a null id. Empty input yields no pieces and no sequences.
    """
    split_fn = partial(
        _tokenize_and_split, encode=IdEncoder(tokenizer), packing=packing
    )
    return map_batches(select_id_and_text(docs), split_fn, PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting any columns with those names.

    ``pieces`` must have ``doc_id, piece, length``. Other columns are not shuffled until placements
    are known. Each sequence is filled contiguously from offset 0. Ties are broken by a hash of
    ``doc_id, piece``, so the result is independent of partitioning as long as that key is unique.
    Duplicate rows are placed separately. A null or out-of-range length raises an error.
    """
    length = col("length").cast("long")
    length_error = raise_error(lit(f"A piece must have 1 to {packing.capacity} tokens"))
    rows, num_rows = materialize_with_count(
        pieces.select(
            struct("*").alias("row"),
            monotonically_increasing_id().alias("item"),
            when(length.between(1, packing.capacity), length)
            .otherwise(length_error)
            .alias("size"),
            xxhash64("doc_id", "piece").alias("draw"),
        )
    )
    # Rehash rows that share a shard key, such as those with a null id, to avoid skewing one shard.
    duplicate_keys = materialize(rows.groupBy("draw").count().filter("count > 1"))
    shard_key = when(col("count").isNull(), col("draw")).otherwise(xxhash64("item"))
    items = rows.join(duplicate_keys, "draw", "left").select(
        "item", "size", shard_key.alias("draw")
    )
    placements = _pack_hierarchically(
        items, max(1, math.ceil(num_rows / packing.shard_items)), 0, packing
    )
    payload = col("row").dropFields("sequence_id", "offset").alias("row")
    packed = rows.join(placements, "item").select(payload, "bin", "offset")
    return packed.select("row.*", col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one ``sequence_id, doc_ids, lengths, ids`` row per sequence, with pieces in order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            token_ids.alias("ids"),
        )
    )


def pack_best_fit(
    sizes: list[int], capacity: int
) -> tuple[list[int], list[int], list[int]]:
    """Place each item in the fullest bin it fits; return item bins, item offsets and bin fills."""
    bins, offsets, fills = [], [], []
    # Bit ``n`` of ``free_mask`` is set while some bin has exactly ``n`` free slots.
    free_mask, bins_by_free_space = 0, {}
    for size in sizes:
        if fit_mask := free_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_mask ^= 1 << free_space
        else:
            free_space, bin_index = capacity, len(fills)
            fills.append(0)
        bins.append(bin_index)
        offsets.append(fills[bin_index])
        fills[bin_index] += size
        bins_by_free_space.setdefault(free_space - size, []).append(bin_index)
        free_mask |= 1 << (free_space - size)
    return bins, offsets, fills


def _pack_hierarchically(
    items: DataFrame, num_shards: int, first_shard: int, packing: PackingConfig
) -> DataFrame:
    """Recursively pack ``item, size, draw`` rows and return their final ``item, bin, offset``."""
    sharded = items.withColumn("shard", first_shard + pmod("draw", lit(num_shards)))
    pack_fn = partial(_pack_shard, packing=packing)
    placements = materialize(
        map_groups(
            sharded.repartition(num_shards, "shard"),
            ["shard"],
            pack_fn,
            PLACEMENTS_SCHEMA,
        )
    )
    if num_shards == 1:
        return placements.select("item", "bin", "offset")

    # A bin that cannot fit the least-filled bin cannot fit any other. This also ends the recursion.
    min_fill = placements.agg(F.min("fill")).first()[0] or packing.capacity
    is_mergeable = coalesce(col("fill") <= packing.capacity - min_fill, lit(False))
    pending = placements.filter(is_mergeable)
    bins = (
        pending.filter("offset = 0")
        .select("bin", "fill", "draw")
        .toDF("item", "size", "draw")
    )
    if not (num_bins := bins.count()):
        return placements.select("item", "bin", "offset")
    num_parent_shards = math.ceil(
        max(num_shards / packing.fan_in, num_bins / packing.shard_items)
    )
    parent_placements = _pack_hierarchically(
        bins, num_parent_shards, first_shard + num_shards, packing
    )
    repacked = pending.join(parent_placements.toDF("bin", "final_bin", "shift"), "bin")
    repacked = repacked.select("item", "final_bin", col("offset") + col("shift"))
    return (
        placements.filter(~is_mergeable).select("item", "bin", "offset").union(repacked)
    )


def _pack_shard(items: pa.RecordBatch, packing: PackingConfig) -> tuple:
    items = items.sort_by(
        [("size", "descending"), ("draw", "ascending"), ("item", "ascending")]
    )
    bins, offsets, fills = map(
        np.array, pack_best_fit(items["size"].to_pylist(), packing.capacity)
    )
    is_final = fills >= packing.nearly_full * packing.capacity
    bin_ids = items["shard"][0].as_py() << 32 | bins
    shard_keys = mix_uint64(bin_ids.view(np.uint64)).view(np.int64)
    return (
        items["item"],
        bin_ids,
        offsets,
        pa.array(fills[bins], mask=is_final[bins]),
        shard_keys,
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], encode: IdEncoder, packing: PackingConfig
) -> Iterator[tuple]:
    for batch in slice_text_batches(batches, 8 << 20):
        ids, bounds = encode(batch["text"])
        ids = np.insert(ids, bounds[1:], packing.end_id)
        token_counts = np.diff(bounds) + 1
        piece_counts = -(-token_counts // packing.capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        starts = piece_indices * packing.capacity
        lengths = np.minimum(token_counts[doc_indices] - starts, packing.capacity)
        offsets = (lengths_to_bounds(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        pieces = pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)
        yield batch["doc_id"].take(doc_indices), piece_indices, starts, lengths, pieces
