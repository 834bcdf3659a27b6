"""Split a corpus into contiguous shards of approximately equal byte size.

Rows are sorted globally, and each partition computes a running sum of its row sizes. Partition
totals convert these into global prefix sums, which are split at evenly spaced byte offsets. Each
task processes only its own partition, regardless of shard size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)

from reelrank.llm.batches import text_or_empty
from reelrank.llm.tables import unwrap_with_columns
from reelrank.scratch import materialize, temporary_tables
from reelrank.sources.tables import create_small_df

# Limits the size of the broadcast table, which has one row per shard.
MAX_SHARDS = 1 << 20


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one for the trailing separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    shard_bytes: int | None = None,
    order: Sequence[Column] | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``shard``, ``slot`` and ``offset``, replacing any columns with those names.

    ``slot`` and ``offset`` are the zero-based row index and byte offset within the shard.

    Specify either the number of ``shards`` or a target size in ``shard_bytes``. Shards are sorted
    by ``order``, which defaults to ``doc_id`` with nulls first. Each row is assigned to the shard
    containing its midpoint, so no shard deviates from the target size by more than the largest row.
    Texts are never split, and one longer than the target may leave a shard empty.

    Null and empty texts have size 1, which is also the minimum for a custom ``size``. Rows with
    equal sort keys, including duplicates, get distinct slots and may fall in different shards.
    An empty input returns no rows.
    """
    if (shards is None) == (shard_bytes is None) or (shards or shard_bytes or 0) < 1:
        raise ValueError("Give a positive number of either shards or shard_bytes")
    order = order or [col("doc_id"), xxhash64(text_or_empty())]
    partition_sums = _materialize_partition_prefix_sums(
        docs, order, text_size() if size is None else size
    )
    partition_offsets, total_bytes = _compute_partition_offsets(partition_sums)
    shards = shards or -(-total_bytes // shard_bytes)
    if shards > MAX_SHARDS:
        raise ValueError(
            f"{shards} shards are more than {MAX_SHARDS}; make them larger"
        )

    with_offsets = partition_sums.join(broadcast(partition_offsets), "part").selectExpr(
        "row",
        "size",
        "earlier_rows + own.rows AS rows",
        "earlier_bytes + own.bytes AS bytes",
    )
    # Cast to decimal because the global byte offset times the shard count can overflow 64 bits.
    shard = expr(
        f"int(cast(2 * bytes + size AS decimal(20)) * {shards} div {2 * max(total_bytes, 1)})"
    )
    with_offsets = with_offsets.withColumn("shard", shard)
    shard_starts = with_offsets.groupBy("shard").agg(
        F.min("rows").alias("first_row"), F.min("bytes").alias("first_byte")
    )
    return unwrap_with_columns(
        with_offsets.join(broadcast(materialize(shard_starts)), "shard"),
        size=col("size"),
        shard=col("shard"),
        slot=col("rows") - col("first_row"),
        offset=col("bytes") - col("first_byte"),
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int | None = None,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Write ``<path>/rows/shard=<n>/``, then ``<path>/manifest``, and return the manifest.

    The manifest lists the row count, byte size and id range of each non-empty shard. Each file is
    sorted by slot. The texts are shuffled once, for the sort. ``path`` must not already exist.
    """
    spark = docs.sparkSession
    with temporary_tables(spark):
        sharded_docs = assign_shards(docs, shards, shard_bytes)
        sorted_docs = sharded_docs.sortWithinPartitions("shard", "slot")
        sorted_docs.write.parquet(f"{path}/rows", partitionBy="shard")
        manifest = sharded_docs.groupBy("shard").agg(
            count("*").alias("rows"),
            F.sum("size").alias("bytes"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
        manifest.write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def _materialize_partition_prefix_sums(
    docs: DataFrame, order: Sequence[Column], size: Column
) -> DataFrame:
    """Return each ``row`` with its sort partition (``part``) and local prefix sums (``own``).

    The result is materialized so that task retries cannot shift partition boundaries. Ties are
    broken by input partition id, which spreads large groups of identical rows to avoid skew.
    """
    sort_keys = {
        f"key_{index}": key for index, key in enumerate([*order, spark_partition_id()])
    }
    sized_docs = docs.select(
        struct("*").alias("row"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    prefix_sums_udf = arrow_udf(
        _exclusive_prefix_sums, "rows bigint, bytes bigint"
    ).asNondeterministic()
    return materialize(
        sized_docs.orderBy(*sort_keys).select(
            "row",
            "size",
            spark_partition_id().alias("part"),
            prefix_sums_udf("size").alias("own"),
        )
    )


def _exclusive_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    total_rows = total_bytes = 0
    for batch in batches:
        sizes = batch.to_numpy()
        prefix_sums = [
            total_rows + np.arange(len(sizes)),
            total_bytes + np.cumsum(sizes) - sizes,
        ]
        yield pa.StructArray.from_arrays(prefix_sums, ["rows", "bytes"])
        total_rows = total_rows + len(sizes)
        total_bytes = total_bytes + sizes.sum()


def _compute_partition_offsets(partition_sums: DataFrame) -> tuple[DataFrame, int]:
    """Return each partition's starting row and byte offsets, and the total size in bytes."""
    offsets, total_rows, total_bytes = [], 0, 0
    partition_totals = (
        partition_sums.groupBy("part").agg(count("*"), F.sum("size")).collect()
    )
    for partition_id, partition_rows, partition_bytes in sorted(partition_totals):
        offsets.append((partition_id, total_rows, total_bytes))
        total_rows = total_rows + partition_rows
        total_bytes = total_bytes + partition_bytes
    schema = "part int, earlier_rows bigint, earlier_bytes bigint"
    return create_small_df(partition_sums.sparkSession, offsets, schema), total_bytes
