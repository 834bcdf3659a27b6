"""Input readers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.training import materialize_history
from reelrank.operators.interactions import combine_events
from reelrank.sources.snapshots import SnapshotFolders
from reelrank.sources.tables import read_table, table_path
from reelrank.sources.topics import FolderTopics

# Models with deterministic recommendations (no random initialization).
COUNT_BASED_MODELS = ("popularity", "item_item")


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interactions")


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_history(read_interactions(spark, data_dir))[0]


def open_folder_topics(spark: SparkSession, data_dir: str) -> FolderTopics:
    return FolderTopics(spark, table_path(data_dir, "topic_messages"))


def read_api_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_replies")


def read_snapshot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw watch and rate events that are not yet in the interactions table."""
    table_names = ("watch_snapshots", "rate_snapshots")
    return combine_events(*(read_table(spark, data_dir, name) for name in table_names))


def restore_snapshots(
    spark: SparkSession, data_dir: str, base_dir: str
) -> SnapshotFolders:
    """Write both snapshot tables to date partitions under ``base_dir``, as ingestion would."""
    snapshots = SnapshotFolders(spark, base_dir)
    snapshots.append(read_snapshot_events(spark, data_dir))
    return snapshots
