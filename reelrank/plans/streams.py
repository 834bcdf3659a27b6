"""Streaming queries that process all available input and return the sink output."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.training import train_models
from reelrank.models.item_item import ItemItemModel
from reelrank.models.store import get_model_folder
from reelrank.operators.events import EVENT_TYPES, interactions_from_messages
from reelrank.operators.interactions import with_event_time
from reelrank.plans.inputs import (
    COUNT_BASED_MODELS,
    read_interactions,
    open_folder_topics,
)
from reelrank.scratch import new_scratch_path
from reelrank.sources.snapshots import SnapshotFolders
from reelrank.sources.tables import stream_table
from reelrank.streaming import ingest, live_models, monitors, service


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid events from the watch and rate topics into snapshot partitions."""
    base_dir = new_scratch_path(spark)
    ingest.start_snapshot_ingest(
        open_folder_topics(spark, data_dir), base_dir
    ).awaitTermination()
    metadata_columns = ["event_type", "partition_id", "msg_offset", "snapshot_date"]
    snapshots_df = SnapshotFolders(spark, base_dir).read()
    return snapshots_df.select(*metadata_columns, "user_id", "item_id", "rating", "ts")


def stream_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append topic events directly to an interactions table."""
    output_dir = new_scratch_path(spark)
    ingest.start_interaction_ingest(
        open_folder_topics(spark, data_dir), output_dir
    ).awaitTermination()
    return ingest.read_ingested_interactions(spark, output_dir)


def stream_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest 100 valid events of each type, by arrival time."""
    output_dir = new_scratch_path(spark)
    ingest.start_recent_events(
        open_folder_topics(spark, data_dir), output_dir
    ).awaitTermination()
    return ingest.RECENT_EVENTS.read(spark, output_dir)


def stream_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a popularity model on stored interactions and update it from the event topics."""
    model_dir = new_scratch_path(spark)
    train_models(read_interactions(spark, data_dir), model_dir, ["popularity"])
    events_df = interactions_from_messages(
        open_folder_topics(spark, data_dir).stream(*EVENT_TYPES)
    )
    live_models.start_popularity_updates(events_df, model_dir).awaitTermination()
    return live_models.read_streamed_popularity(spark, model_dir)


def stream_item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build an item-item model from scratch as watch events arrive."""
    model_dir = new_scratch_path(spark)
    watches_df = with_event_time(stream_table(spark, data_dir, "watch_snapshots"))
    live_models.start_cooccurrence_updates(watches_df, model_dir).awaitTermination()
    return ItemItemModel.load(
        get_model_folder(spark, model_dir, "item_item")
    ).similarities()


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's event count, activity segment and latest item."""
    output_dir = new_scratch_path(spark)
    events_df = stream_table(spark, data_dir, "interactions")
    live_models.start_user_activity(events_df, output_dir).awaitTermination()
    return live_models.read_user_activity(spark, output_dir)


def stream_ab_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running request and hit totals for both experiment arms."""
    output_dir = new_scratch_path(spark)
    log_df = stream_table(spark, data_dir, "service_log")
    monitors.start_arm_counters(log_df, output_dir).awaitTermination()
    return monitors.ARM_TOTALS.read(spark, output_dir)


def stream_online_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly service KPIs per model."""
    output_dir = new_scratch_path(spark)
    responses_df = stream_table(spark, data_dir, "reco_responses")
    monitors.start_hourly_kpis(responses_df, output_dir).awaitTermination()
    return monitors.HOURLY_KPIS.read(spark, output_dir)


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's watch events for item distribution drift against the training data."""
    output_dir = new_scratch_path(spark)
    watches_df = stream_table(spark, data_dir, "watch_snapshots")
    baseline_df = read_interactions(spark, data_dir)
    monitors.start_drift_monitor(watches_df, baseline_df, output_dir).awaitTermination()
    return monitors.DAILY_DRIFT.read(spark, output_dir).drop("top_items")


def stream_request_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requests to responses to find requests with no response within the client timeout."""
    output_dir = new_scratch_path(spark)
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("reco_requests", "reco_responses")
    ]
    monitors.start_request_matching(*streams, output_dir).awaitTermination()
    return monitors.REQUEST_OUTCOMES.read(spark, output_dir).drop("ts")


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a deduplicated stream of requests from saved models."""
    interactions_df = read_interactions(spark, data_dir)
    model_dir = new_scratch_path(spark)
    output_dir = new_scratch_path(spark)
    train_models(interactions_df, model_dir, COUNT_BASED_MODELS)
    requests_df = stream_table(spark, data_dir, "reco_requests")
    service.start_serving(
        requests_df, model_dir, interactions_df, output_dir
    ).awaitTermination()
    return service.read_served_responses(spark, output_dir)
