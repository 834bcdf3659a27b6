"""Data drift queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank.jobs.reporting import report_drift
from reelrank.operators import drift, sketches
from reelrank.operators.interactions import with_event_time
from reelrank.plans.inputs import read_interactions, read_snapshot_events
from reelrank.scratch import new_scratch_path
from reelrank.sources.tables import overwrite_table


def midpoint_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number interactions chronologically and split them into baseline and current halves."""
    return drift.number_and_halve(read_interactions(spark, data_dir))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four drift checks between the baseline and current halves of the interactions."""
    return report_drift(read_interactions(spark, data_dir), new_scratch_path(spark))


def item_drift_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each top item's contribution to item drift between the two halves."""
    changes = drift.share_changes(_compare_halves(spark, data_dir), "item")
    return changes.withColumnRenamed("label", "item_id")


def activity_drift_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the histogram of events per user between the two halves."""
    changes = drift.share_changes(_compare_halves(spark, data_dir), "user")
    typed_changes = changes.withColumn("label", col("label").cast("bigint"))
    return typed_changes.withColumnRenamed("label", "events_per_user")


def drift_new_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before training, compare new events with an equal number of the latest stored events."""
    new_events = with_event_time(read_snapshot_events(spark, data_dir))
    periods = drift.against_latest_history(
        read_interactions(spark, data_dir), new_events
    )
    return drift.drift_checks(drift.compare_periods(periods))


def drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four drift checks week over week."""
    return drift.drift_checks(
        drift.compare_weeks(read_interactions(spark, data_dir)), "week_start"
    )


def top_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent items and their exact shares of all events."""
    return drift.top_item_shares(read_interactions(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 20 most frequent items and their shares in bounded memory."""
    return sketches.estimate_frequent_items(read_interactions(spark, data_dir))


def approx_cardinality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct users and items, and their change, from persisted daily sketches."""
    daily_sketches = sketches.build_daily_sketches(read_interactions(spark, data_dir))
    return sketches.estimate_weekly_cardinality(
        overwrite_table(daily_sketches, new_scratch_path(spark))
    )


def _compare_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.compare_periods(drift.halve(read_interactions(spark, data_dir)))
