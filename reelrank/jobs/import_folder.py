"""Import a data folder that was written on a single machine with inconsistent file formats."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from reelrank.functions.times import parse_time
from reelrank.jobs.prepare import (
    processed_path,
    read_interactions,
    read_mixed_interactions,
)
from reelrank.session import run_concurrently
from reelrank.sources import files
from reelrank.sources.snapshots import SnapshotFolders


def import_data_folder(spark: SparkSession, source: str, target: str) -> None:
    """Convert ``snapshots`` and the interactions in ``processed`` to compact, uniform Parquet.

    All rows are preserved. A file missing a required column fails the job before anything is
    written. The source is never modified, and a rerun overwrites the previous output.
    """
    if files.qualify_path(spark, source) == files.qualify_path(spark, target):
        raise ValueError("The converted folder must not be the source")
    events = SnapshotFolders(spark, f"{source}/snapshots").read()
    interactions = read_mixed_interactions(spark, processed_path(source))
    sorted_interactions = interactions.orderBy("ts", "user_id", "item_id")
    writes = [
        partial(SnapshotFolders(spark, f"{target}/snapshots").replace_days, events),
        partial(sorted_interactions.write.parquet, processed_path(target), "overwrite"),
    ]
    run_concurrently(spark, writes)


def read_data_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of a data folder's stored interactions and snapshot events."""
    interactions = read_interactions(spark, processed_path(data_dir)).select(
        lit("interactions").alias("origin"), "*", col("interaction").alias("weight")
    )
    events = SnapshotFolders(spark, f"{data_dir}/snapshots").read()
    events = events.select(
        concat("event_type", lit("_snapshots")).alias("origin"),
        "event_type",
        "snapshot_date",
        "user_id",
        "item_id",
        col("rating").alias("weight"),
        col("ts").alias("ts_text"),
        parse_time(col("ts")).alias("ts"),
    )
    return events.unionByName(
        interactions.drop("interaction"), allowMissingColumns=True
    )
