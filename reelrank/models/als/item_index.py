"""An index of item vectors, partitioned into blocks and cells that a search can prune.

The catalog is sorted by descending norm and split into *blocks* that each fit in one task. Every
block is then split into cells (see ``cells``). The *head*, block 0, holds the vectors with the
largest norms. It is broadcast together with the bounding volumes of the other blocks, so a user's
vector is only shuffled again for blocks that could still change that user's top k.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from reelrank.models.als.cells import CELLS_SCHEMA, cut_block
from reelrank.operators.ordering import with_global_row_number
from reelrank.scratch import materialize

# Limits the broadcast size: 16 MiB of vectors at 32 factors, plus 8 KiB per additional block.
BLOCK_WIDTH = 1 << 17


@dataclass(frozen=True)
class ItemIndex:
    """A search index over item factors.

    ``catalog`` has the columns ``block, position, item_id``. ``head`` holds the cells of block 0
    and the bounding volumes of the remaining blocks, in order. ``tail`` holds those blocks' cells.
    """

    catalog: DataFrame
    head: Broadcast[tuple[pa.Table, pa.ChunkedArray]]
    tail: DataFrame
    tail_items: int

    @classmethod
    def of(cls, items: DataFrame, block_width: int = BLOCK_WIDTH) -> ItemIndex:
        squared_norm = "aggregate(factors, 0D, (total, value) -> total + double(value) * value) squares"
        with_norms = items.selectExpr("item_id", "factors", squared_norm)
        ranked, item_count = with_global_row_number(
            with_norms, [desc("squares"), "item_id"], "position", start=0
        )
        catalog = ranked.withColumn("block", expr(f"int(position div {block_width})"))
        vectors = catalog.select("block", "item_id", "factors")
        blocks = vectors.repartitionById(
            1 + item_count // block_width, "block"
        ).groupBy("block")
        cells = materialize(blocks.applyInArrow(cut_block, CELLS_SCHEMA))

        broadcast_rows = (
            cells.filter("(block = 0) = (size(item_ids) > 0)")
            .toArrow()
            .sort_by("block")
        )
        in_head = pc.field("block") == 0
        head = broadcast_rows.filter(in_head), broadcast_rows.filter(~in_head)["hull"]
        return cls(
            catalog.select("block", "position", "item_id"),
            items.sparkSession.sparkContext.broadcast(head),
            cells.filter("block > 0 AND size(item_ids) > 0"),
            max(item_count - block_width, 0),
        )
