"""Backtest weekly retraining of the popularity model, covering all weeks in one query plan."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from reelrank.functions.times import utc_date, week_start
from reelrank.models.base import DEFAULT_K
from reelrank.operators.evaluation import hit_and_ndcg
from reelrank.operators.interactions import total_weight
from reelrank.operators.ordering import with_running_sum
from reelrank.scratch import materialize


def backtest_popularity(interactions: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Evaluate each user's first event of each week against a model of all earlier weeks.

    No recommendation lists are built. A target's rank for its user is its position in the week's
    ranking, minus the number of higher-ranked items the user has already seen.
    """
    week = week_start(utc_date(col("ts"))).alias("week_start")
    activity = materialize(
        interactions.groupBy("user_id", "item_id", week).agg(
            count("*").alias("events"),
            total_weight().alias("weight"),
            F.min("ts").alias("ts"),
        )
    )
    rankings = materialize(_compute_weekly_rankings(activity))

    user_week_keys = ["user_id", "week_start"]
    cumulative_window = Window.partitionBy("user_id").orderBy("week_start")
    targets = materialize(
        activity.groupBy(*user_week_keys)
        .agg(
            F.min(struct("ts", "item_id"))["item_id"].alias("item_id"),
            count("*").alias("items"),
            F.sum("events").alias("events"),
        )
        .withColumn("most_seen", F.sum("items").over(cumulative_window) - col("items"))
    )
    candidate_hits = materialize(
        targets.join(rankings, ["week_start", "item_id"])
        .filter(col("position") <= col("most_seen") + k)
        .select(*user_week_keys, col("position").alias("target"))
    )
    first_seen = activity.groupBy("user_id", "item_id").agg(
        F.min("week_start").alias("since")
    )
    skipped_counts = (
        candidate_hits.join(first_seen, "user_id")
        .filter("since < week_start")
        .join(rankings, ["week_start", "item_id"])
        .filter("position <= target")
        .groupBy(*user_week_keys)
        .agg(count("*").alias("skipped"), F.max("position").alias("last_skipped"))
    )
    hits = (
        candidate_hits.join(skipped_counts, user_week_keys, "left")
        .withColumn("rank", col("target") - zeroifnull("skipped"))
        .filter((col("rank") <= k) & ~col("last_skipped").eqNullSafe(col("target")))
        .select("week_start", *hit_and_ndcg("rank"))
    )
    weekly_metrics = (
        targets.select("week_start", "events")
        .unionByName(hits, allowMissingColumns=True)
        .groupBy("week_start")
        .agg(
            F.sum("events").alias("events"),
            count("events").alias("num_users"),
            (count("hit") / count("events")).alias("hr_at_k"),
            (zeroifnull(F.sum("ndcg")) / count("events")).alias("ndcg_at_k"),
        )
    )
    # The unpartitioned window is safe: it has one row per calendar week, regardless of input size.
    train_rows = F.sum("events").over(Window.orderBy("week_start")) - col("events")
    return weekly_metrics.select(
        "week_start",
        train_rows.alias("train_rows"),
        "num_users",
        "hr_at_k",
        "ndcg_at_k",
    ).filter("train_rows > 0")


def _compute_weekly_rankings(activity: DataFrame) -> DataFrame:
    """Compute each item's ``position`` at the start of every active week after its first."""
    active_weeks = activity.agg(collect_set("week_start")).scalar()
    item_weights = (
        activity.groupBy("item_id", "week_start")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("item_id")
        .agg(sort_array(collect_list(struct("week_start", "weight"))).alias("weeks"))
    )
    prior_weights = F.filter(
        "weeks", lambda week: week["week_start"] < col("week_start")
    )["weight"]
    score = aggregate(prior_weights, lit(0.0), lambda total, weight: total + weight)
    scores = (
        item_weights.withColumn("calendar", active_weeks)
        .withColumn("week_start", explode("calendar"))
        .filter("week_start > weeks[0].week_start")
        .select("week_start", "item_id", score.alias("score"))
    )
    ranked = with_running_sum(
        scores, ["week_start"], [desc("score"), "item_id"], lit(1)
    )
    return ranked.selectExpr("week_start", "item_id", "running_sum AS position")
