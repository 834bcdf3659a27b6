"""Approximate aggregations that use fixed-size, mergeable sketches to avoid large shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    zeroifnull,
)

from reelrank.functions.statistics import relative_change
from reelrank.functions.times import epoch_hour, hour_start, utc_date, week_start
from reelrank.operators.drift import TOP_LABELS
from reelrank.operators.kpis import select_dated_responses
from reelrank.scratch import materialize, materialize_with_count, materialize_measured

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
# The error of an estimated share is at most about 3.5 / TRACKED_ITEMS.
TRACKED_ITEMS = 10_000
MERGE_TASKS = 256
# Distinct counts are exact up to 2^14, and have a standard error of 0.8% above that.
SKETCH_LG_NOM_ENTRIES = 14


def estimate_daily_latency_percentiles(responses: DataFrame) -> DataFrame:
    """Estimate p50 and p95 latency per UTC day and model."""
    day = utc_date(hour_start(epoch_hour(col("ts")))).alias("response_date")
    percentiles = percentile_approx("latency_ms", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (
        select_dated_responses(responses)
        .groupBy(day, "model")
        .agg(
            count("*").alias("responses"),
            percentiles[0].cast("double").alias("latency_ms_p50"),
            percentiles[1].cast("double").alias("latency_ms_p95"),
        )
    )


def estimate_frequent_items(
    interactions: DataFrame, top_n: int = TOP_LABELS
) -> DataFrame:
    """Estimate the ``top_n`` items by share of events, using one frequent-items sketch per task.

    The sketch only reports items whose frequency exceeds its error bound. If it returns too few,
    the distribution is too uniform to rank, and a second pass computes exact counts.
    """
    # Merge in two stages so that a very large scan does not send all its sketches to one task.
    partial_sketches = interactions.groupBy(spark_partition_id() % MERGE_TASKS).agg(
        expr(f"approx_top_k_accumulate(item_id, {TRACKED_ITEMS}) AS sketch"),
        count("*").alias("events"),
    )
    sketch = partial_sketches.selectExpr(
        f"approx_top_k_combine(sketch, {TRACKED_ITEMS}) AS sketch",
        "sum(events) AS events",
    ).filter("events > 0")
    sketch = sketch.selectExpr(
        f"approx_top_k_estimate(sketch, {top_n}) AS found", "events"
    )
    shares, item_count = materialize_with_count(
        sketch.selectExpr("inline(found)", "events").selectExpr(
            "item AS item_id", "count / events AS share"
        )
    )
    if item_count < top_n:
        counts, metrics = materialize_measured(
            interactions.groupBy("item_id").count(), events=zeroifnull(F.sum("count"))
        )
        share = (col("count") / metrics["events"]).alias("share")
        shares = (
            counts.orderBy(desc("count"), "item_id")
            .limit(top_n)
            .select("item_id", share)
        )
    sorted_items = shares.selectExpr(
        "sort_array(collect_list((-share AS order, item_id, share))) items"
    )
    return sorted_items.selectExpr("posexplode(items)").selectExpr(
        "pos + 1 AS rank", "col.item_id", "col.share"
    )


def build_daily_sketches(interactions: DataFrame) -> DataFrame:
    """Compute ``row_count`` and theta sketches of ``users`` and ``items`` per UTC ``day``.

    Theta sketches retain the smallest hashes, so their unions are unaffected by row order and
    duplicates. Ids are hashed first because the sketch ignores empty strings.
    """
    return interactions.groupBy(utc_date(col("ts")).alias("day")).agg(
        count("*").alias("row_count"),
        theta_sketch_agg(xxhash64("user_id"), SKETCH_LG_NOM_ENTRIES).alias("users"),
        theta_sketch_agg(xxhash64("item_id"), SKETCH_LG_NOM_ENTRIES).alias("items"),
    )


def merge_sketches(daily_sketches: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up row counts and distinct user and item estimates without rescanning the events."""
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, SKETCH_LG_NOM_ENTRIES)).alias(
            f"unique_{name}"
        )
        for name in ("users", "items")
    ]
    return daily_sketches.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def estimate_weekly_cardinality(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and items per calendar week, with week-over-week relative change."""
    weekly = materialize(
        merge_sketches(daily_sketches, week_start(col("day")).alias("week_start"))
    )
    previous_week = weekly.selectExpr(
        "week_start + 7 AS week_start", "unique_users AS users", "unique_items AS items"
    )
    deltas = [
        relative_change(col(name), col(f"unique_{name}")).alias(f"{name}_delta")
        for name in ("users", "items")
    ]
    return weekly.join(previous_week, "week_start", "left").select(
        *weekly.columns, *deltas
    )
