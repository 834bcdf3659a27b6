"""Ingest the watch and rate topics into snapshots, interactions and a recent-events report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, size, when
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.events import (
    EVENT_TYPES,
    decode_events,
    reject_unparseable_timestamps,
    select_rejected_messages,
    select_valid_events,
)
from reelrank.operators.interactions import build_interactions
from reelrank.session import run_concurrently
from reelrank.sources.snapshots import SnapshotFolders
from reelrank.sources.tables import read_parquet_or_empty
from reelrank.sources.topics import Topics
from reelrank.streaming.runner import LiveReport, append_batch, start_stream

RECENT_EVENTS = LiveReport(
    "recent_events",
    "event_type string, recency int, arrived_at timestamp, partition_id bigint, msg_offset bigint, "
    "user_id string, item_id string, rating double, ts string",
)

_STREAMED_INTERACTIONS_SCHEMA = (
    "event_type string, partition_id bigint, msg_offset bigint, "
    "user_id string, item_id string, ts timestamp, interaction double"
)


def read_event_stream(topics: Topics) -> DataFrame:
    """Return a stream of decoded watch and rate messages."""
    return decode_events(topics.stream(*EVENT_TYPES))


def start_snapshot_ingest(
    topics: Topics,
    base_path: str,
    file_format: str = "parquet",
    interval: str | None = None,
) -> StreamingQuery:
    """Write valid events to snapshots and rejected messages to ``<base_path>/rejects``."""
    snapshots = SnapshotFolders(topics.spark, base_path, file_format)

    def write_batch(decoded: DataFrame, batch_id: int) -> None:
        writes = [
            partial(snapshots.put_batch, select_valid_events(decoded), batch_id),
            partial(
                append_batch,
                select_rejected_messages(decoded),
                f"{base_path}/rejects",
                batch_id,
            ),
        ]
        run_concurrently(topics.spark, writes)

    return start_stream(
        _drop_valid_payloads(read_event_stream(topics)),
        base_path,
        write_batch,
        interval,
    )


def start_interaction_ingest(
    topics: Topics, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid events to ``<output_dir>/interactions``, others to ``<output_dir>/rejects``."""

    def write_batch(decoded: DataFrame, batch_id: int) -> None:
        interactions = build_interactions(
            select_valid_events(decoded), "partition_id", "msg_offset"
        )
        writes = [
            partial(append_batch, interactions, f"{output_dir}/interactions", batch_id),
            partial(
                append_batch,
                select_rejected_messages(decoded),
                f"{output_dir}/rejects",
                batch_id,
            ),
        ]
        run_concurrently(topics.spark, writes)

    decoded = reject_unparseable_timestamps(read_event_stream(topics))
    return start_stream(
        _drop_valid_payloads(decoded), output_dir, write_batch, interval
    )


def read_ingested_interactions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the interactions written so far by ``start_interaction_ingest``."""
    return read_parquet_or_empty(
        spark, f"{output_dir}/interactions", _STREAMED_INTERACTIONS_SCHEMA
    )


def start_recent_events(
    topics: Topics,
    output_dir: str,
    max_per_type: int = 100,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``RECENT_EVENTS``: the latest valid events per type by arrival, newest first."""
    recency_window = Window.partitionBy("event_type").orderBy(
        desc("arrived_at"), desc("partition_id"), desc("msg_offset")
    )

    def merge_recent_events(events: DataFrame) -> DataFrame:
        existing = RECENT_EVENTS.read(topics.spark, output_dir).drop("recency")
        ranked = existing.unionByName(events).withColumn(
            "recency", row_number().over(recency_window)
        )
        return ranked.filter(col("recency") <= max_per_type)

    events = select_valid_events(read_event_stream(topics)).drop(
        "topic", "snapshot_date"
    )
    return RECENT_EVENTS.start(events, output_dir, merge_recent_events, interval)


def _drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Null out the payload of valid events, since it is only stored for rejected messages."""
    return decoded.withColumn("payload", when(size("reasons") > 0, col("payload")))
