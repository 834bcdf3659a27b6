"""Helpers for starting streaming queries and writing their output.

All streaming state lives in Spark's state store; the tables here are only sinks. After a restart,
Spark replays the last micro-batch with the same ID and rows, and the sinks use that batch ID to
make writes idempotent, giving exactly-once output.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from reelrank.scratch import materialize, temporary_tables
from reelrank.sources.table_set import TableSet
from reelrank.sources.tables import read_parquet_or_empty

BATCH_TIME_COLUMN = "_batch_time"
# Streams overwrite their tables often, so give in-flight readers this many batches to finish.
STREAM_RETAINED_GENERATIONS = 8


def start_stream(
    stream: DataFrame,
    output_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler(rows, batch_id)`` for each micro-batch, checkpointing in ``output_dir``.

    With an ``interval`` such as ``"1 minute"``, the query runs until it is stopped. Without one, it
    processes all available data and then terminates.

    Each batch is materialized before it is handled, so decoding and state updates run only once
    and the handler runs in the caller's session, where adaptive query execution is enabled.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            batch_handler(materialize(batch, spark), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{output_dir}/_checkpoint")


def start_table_set_stream(
    stream: DataFrame,
    output_dir: str,
    commit_batch: Callable[[TableSet, DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Like ``start_stream``, but write to a ``TableSet`` and skip already committed batches.

    ``commit_batch`` must include the ``batch_id`` in its commit.
    """

    def handle_batch(rows: DataFrame, batch_id: int) -> None:
        tables = TableSet(
            stream.sparkSession, output_dir, generations=STREAM_RETAINED_GENERATIONS
        )
        if batch_id > tables.metadata.get("batch_id", -1):
            commit_batch(tables, rows, batch_id)

    return start_stream(stream, output_dir, handle_batch, interval, output_mode)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch as a partition of a plain Parquet table, moved into place once complete."""
    writer = rows.withColumn("batch", lit(batch_id)).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", "batch"
    )


@dataclass(frozen=True)
class LiveReport:
    """A small table that a stream fully overwrites after each micro-batch."""

    name: str
    schema: str

    def start(
        self,
        stream: DataFrame,
        output_dir: str,
        build_report: Callable[[DataFrame], DataFrame],
        interval: str | None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        def commit_batch(tables: TableSet, batch: DataFrame, batch_id: int) -> None:
            tables.reset({self.name: build_report(batch)}, batch_id=batch_id)

        return start_table_set_stream(
            stream, output_dir, commit_batch, interval, output_mode
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the report as of the last committed batch."""
        return TableSet(spark, output_dir).read(self.name, self.schema)


@dataclass(frozen=True)
class ChangeLog:
    """A plain Parquet table to which a stream appends the rows updated by each micro-batch."""

    name: str
    schema: str
    keys: tuple[str, ...]

    def start(
        self,
        aggregated_stream: DataFrame,
        output_dir: str,
        interval: str | None,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        def handle_batch(updates: DataFrame, batch_id: int) -> None:
            append_batch(transform(updates), f"{output_dir}/{self.name}", batch_id)

        return start_stream(
            aggregated_stream, output_dir, handle_batch, interval, "update"
        )

    def read(
        self, spark: SparkSession, output_dir: str, **aggregates: Column
    ) -> DataFrame:
        """Return the latest values for each key. ``aggregates`` add or override output columns."""
        changelog = read_parquet_or_empty(
            spark, f"{output_dir}/{self.name}", f"{self.schema}, batch bigint"
        )
        latest_values = {
            name: max_by(name, "batch")
            for name in changelog.drop(*self.keys, "batch").columns
        }
        agg_exprs = (
            expr.alias(name) for name, expr in (latest_values | aggregates).items()
        )
        return changelog.groupBy(*self.keys).agg(*agg_exprs)


def running_aggregate(
    stream: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by key, adding ``is_new`` to flag keys first seen in this micro-batch.

    Unlike ``dropDuplicates``, this pre-aggregates duplicate keys before the shuffle. It relies on
    ``current_timestamp()`` being constant within a micro-batch and unchanged when one is replayed.
    The aggregates can also reference that timestamp through ``BATCH_TIME_COLUMN``.
    """
    is_new = (F.min(BATCH_TIME_COLUMN) == F.max(BATCH_TIME_COLUMN)).alias("is_new")
    timestamped = stream.withColumn(BATCH_TIME_COLUMN, current_timestamp())
    return timestamped.groupBy(*keys).agg(*aggregates, is_new)
