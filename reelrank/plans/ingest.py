"""Ingest queries that load events from topics and snapshots into the interactions table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json

from reelrank.jobs import messages, prepare
from reelrank.operators import events
from reelrank.plans.inputs import (
    read_interactions,
    read_api_replies,
    restore_snapshots,
    read_snapshot_events,
    open_folder_topics,
)
from reelrank.scratch import new_scratch_path
from reelrank.sources.snapshots import SnapshotFolders
from reelrank.sources.tables import read_table
from reelrank.sources.topics import FolderTopics

_SNAPSHOT_COLUMNS = (
    "event_type",
    "snapshot_date",
    "user_id",
    "item_id",
    "rating",
    "ts",
)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the watch and rate messages that fail decoding or validation, with all reasons."""
    quarantined_df = messages.quarantine_rejects(
        open_folder_topics(spark, data_dir), new_scratch_path(spark)
    )
    return quarantined_df.select("topic", "partition_id", "msg_offset", "reasons")


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages that fail decoding, validation or timestamp parsing, per topic and day."""
    messages_df = open_folder_topics(spark, data_dir).replay(*events.EVENT_TYPES)
    return events.summarize_ingest_losses(events.decode_events(messages_df))


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the response topic as a typed table to keep it beyond the broker retention period."""
    return messages.archive_responses(
        open_folder_topics(spark, data_dir), new_scratch_path(spark)
    )


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the request and response tables as JSON messages, and read the topics back."""
    topics = FolderTopics(spark, new_scratch_path(spark))
    table_names = ("reco_requests", "reco_responses")
    messages.publish_requests_and_responses(
        topics, *(read_table(spark, data_dir, name) for name in table_names)
    )
    payload = col("payload").cast("string")
    request_id = from_json(payload, "request_id string")["request_id"]
    return topics.replay(*table_names).select(
        "topic", request_id.alias("request_id"), payload
    )


def response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw API call results, including failures, into response events and publish them."""
    topics = FolderTopics(spark, new_scratch_path(spark))
    return messages.publish_call_results(topics, read_api_replies(spark, data_dir))


def snapshot_append_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the snapshots to CSV partitions in two batches, and read them back unchanged."""
    snapshots = SnapshotFolders(spark, new_scratch_path(spark), "csv")
    events_df = read_snapshot_events(spark, data_dir)
    in_first_batch = F.hash("user_id", "item_id", "ts") < 0
    snapshots.append(events_df.filter(in_first_batch))
    snapshots.append(events_df.filter(~in_first_batch))
    return snapshots.read().select(*_SNAPSHOT_COLUMNS)


def snapshot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the latest rating snapshot partition, keeping its valid ratings."""
    snapshots = restore_snapshots(spark, data_dir, new_scratch_path(spark))
    ratings_df = read_snapshot_events(spark, data_dir).filter("event_type = 'rate'")
    snapshots.replace_days(
        _filter_latest_snapshot(ratings_df).filter(
            events.is_valid_rating(col("rating"))
        )
    )
    return snapshots.read().select(*_SNAPSHOT_COLUMNS)


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable, late and duplicate rows and invalid ratings per snapshot partition."""
    return events.summarize_snapshot_quality(
        restore_snapshots(spark, data_dir, new_scratch_path(spark)).read()
    )


def prepare_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the processed tables from all snapshot files, and return the interactions."""
    base_dir = new_scratch_path(spark)
    restore_snapshots(spark, data_dir, f"{base_dir}/snapshots")
    return prepare.rebuild_processed_tables(spark, base_dir)


def interactions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all snapshots into a copy of the interactions table, and summarize it by event date.

    The latest snapshot is merged a second time to simulate reloading it after the day has closed.
    """
    merged_path = new_scratch_path(spark)
    events_df = read_snapshot_events(spark, data_dir)
    prepare.start_merged_table(read_interactions(spark, data_dir), merged_path)
    prepare.merge_snapshot_days(events_df, merged_path)
    prepare.merge_snapshot_days(_filter_latest_snapshot(events_df), merged_path)
    return prepare.summarize_merged_table(spark, merged_path)


def _filter_latest_snapshot(df: DataFrame) -> DataFrame:
    return df.filter(col("snapshot_date") == df.agg(F.max("snapshot_date")).first()[0])
