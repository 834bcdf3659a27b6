"""Reconcile a data folder's stored interactions against its snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, struct, when

from reelrank.functions.times import utc_date
from reelrank.jobs.prepare import processed_path, read_interactions
from reelrank.operators.interactions import build_interactions
from reelrank.scratch import materialize
from reelrank.sources import files
from reelrank.sources.reports import publish_report
from reelrank.sources.snapshots import SnapshotFolders
from reelrank.sources.tables import table_path

EVENT_COLUMNS = ("user_id", "item_id", "ts", "interaction", "event_type")
MISMATCH_COLUMNS = ("only_stored", "only_snapshots")


def reconcile_data_folder(
    spark: SparkSession, data_dir: str, report_dir: str
) -> DataFrame:
    """Compare the stored interactions with interactions rebuilt from the snapshots.

    Writes and returns, per UTC day and event type, how many events are ``matched``, how many a
    rebuild would lose (``only_stored``) and how many it would add (``only_snapshots``). Events are
    compared on all columns with null-safe equality, and duplicates are matched one to one. The
    ``unmatched_events`` table lists each unmatched event with its ``side`` and ``count``.

    The data folder is never modified. A missing table or snapshot directory is treated as empty.
    """
    if f"{files.qualify_path(spark, report_dir)}/".startswith(
        f"{files.qualify_path(spark, data_dir)}/"
    ):
        raise ValueError("The reports must lie outside the folder that is checked")
    stored = read_interactions(spark, processed_path(data_dir))
    rebuilt = build_interactions(SnapshotFolders(spark, f"{data_dir}/snapshots").read())
    counts = materialize(_compare_event_counts(stored, rebuilt))

    unmatched = counts.select("event.*", *MISMATCH_COLUMNS).unpivot(
        list(EVENT_COLUMNS), list(MISMATCH_COLUMNS), "side", "count"
    )
    path = table_path(report_dir, "unmatched_events")
    unmatched.filter("count > 0").write.parquet(path, "overwrite")
    daily_counts = _sum_counts(counts, "event_date", "event_type")
    return publish_report(daily_counts, report_dir, "reconciliation")


def _compare_event_counts(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return one row per mismatched ``event``, plus one per day and event type for the rest.

    Both sides are counted in a single aggregation, which avoids join skew from duplicate events.
    """
    combined = stored.selectExpr(*EVENT_COLUMNS, "true AS stored").union(
        rebuilt.selectExpr(*EVENT_COLUMNS, "false")
    )
    counts = combined.groupBy(*EVENT_COLUMNS).agg(
        count_if("stored").alias("stored"), count_if(~col("stored")).alias("built")
    )
    events = counts.select(
        utc_date(col("ts")).alias("event_date"),
        "event_type",
        when(col("stored") != col("built"), struct(*EVENT_COLUMNS)).alias("event"),
        least("stored", "built").alias("matched"),
        expr("greatest(stored - built, 0) AS only_stored"),
        expr("greatest(built - stored, 0) AS only_snapshots"),
    )
    return _sum_counts(events, "event_date", "event_type", "event")


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("matched", *MISMATCH_COLUMNS))
    )
