"""Incrementally update saved models and user profiles as events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.labels import activity_segment
from reelrank.models.item_item import ItemItemModel
from reelrank.models.popularity import PopularityModel
from reelrank.models.store import (
    load_added_history,
    get_model_folder,
    save_increment,
    save_updated_ranking,
)
from reelrank.operators.interactions import to_history, total_weight
from reelrank.sources import files
from reelrank.sources.table_set import TableSet
from reelrank.streaming.histories import NUM_STATE_BUCKETS, aggregate_user_histories
from reelrank.streaming.runner import (
    ChangeLog,
    running_aggregate,
    start_table_set_stream,
)

USER_ACTIVITY = ChangeLog(
    "users",
    "user_id string, event_count bigint, new_items bigint, last_ts timestamp, last_item string",
    ("user_id",),
)


def start_popularity_updates(
    interactions: DataFrame, model_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Update the saved popularity model from a stream of interactions, creating it if missing."""

    def commit_batch(folder: TableSet, batch: DataFrame, batch_id: int) -> None:
        batch_scores = batch.groupBy("item_id").agg(
            total_weight().alias("score"), count("*").alias("stream_events")
        )
        scores = (
            read_streamed_popularity(folder.spark, model_dir)
            .unionByName(batch_scores)
            .groupBy("item_id")
            .agg(
                F.sum("score").alias("score"),
                F.sum("stream_events").alias("stream_events"),
            )
        )
        model = PopularityModel.from_scores(scores)
        save_updated_ranking(
            folder, model, **_build_commit_metadata(folder, batch.count(), batch_id)
        )

    weights = interactions.select("item_id", "interaction")
    return start_table_set_stream(
        weights, f"{model_dir}/{PopularityModel.name}", commit_batch, interval
    )


def read_streamed_popularity(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read each item's saved ``score`` and the number of ``stream_events`` included in it."""
    folder = get_model_folder(spark, model_dir, PopularityModel.name)
    scores = folder.read(
        "ranking", "item_id string, score double, stream_events bigint"
    )
    return scores.fillna(0, "stream_events")


def start_cooccurrence_updates(
    interactions: DataFrame,
    model_dir: str,
    training_interactions: DataFrame | None = None,
    interval: str | None = None,
    num_buckets: int = NUM_STATE_BUCKETS,
) -> StreamingQuery:
    """Update the saved item-item model from a stream of interactions, creating it if missing.

    A user's new events are paired with all their earlier events, which the state store holds in
    ``num_buckets`` buckets per user; increase this if one user's items are too many for a task.
    The first run seeds the state with what the model has already counted: its
    ``training_interactions`` and any later updates. Pair generation is distributed across the
    cluster, with heavy users split further to limit skew.
    """
    spark = interactions.sparkSession
    folder = get_model_folder(spark, model_dir, ItemItemModel.name)
    initial_state_path = f"{folder.path}/initial_state"
    config_path = f"{folder.path}/initial_state.json"
    initial_counts = load_added_history(folder)
    if not (saved_config := files.read_json(spark, config_path)):
        if training_interactions is not None:
            initial_counts = initial_counts.unionByName(
                to_history(training_interactions).drop("weight")
            )
        initial_counts.write.parquet(initial_state_path, "overwrite")
    num_buckets = max(num_buckets, saved_config["slices"] if saved_config else 1)
    files.write_json(spark, config_path, {"slices": num_buckets})

    def commit_batch(tables: TableSet, histories: DataFrame, batch_id: int) -> None:
        new_events = histories.filter("new > 0")
        new_history = new_events.groupBy("user_id", "item_id").agg(
            F.sum("new").alias("events")
        )
        increment = ItemItemModel.load(tables).increment_by(histories)
        save_increment(
            tables,
            increment,
            new_history,
            **_build_commit_metadata(tables, new_events.count(), batch_id),
        )

    initial_counts = spark.readStream.schema(initial_counts.schema).parquet(
        initial_state_path
    )
    histories = aggregate_user_histories(interactions, initial_counts, num_buckets)
    return start_table_set_stream(
        histories, folder.path, commit_batch, interval, "update"
    )


def start_user_activity(
    interactions: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each user's event count, distinct item count and latest event.

    The state has one fixed-size entry per user, plus one per user-item pair to detect items that
    are new to the user. Entries never grow, and a heavy user's items are spread over all partitions.
    """
    state = running_aggregate(
        interactions.withColumn("about", explode(array(lit(None), "item_id"))),
        ["user_id", "about"],
        count("*").alias("events"),
        F.max(when(col("about").isNull(), struct("ts", "item_id"))).alias("latest"),
    )

    def summarize_by_user(updates: DataFrame) -> DataFrame:
        totals = updates.filter("about IS NULL").selectExpr(
            "user_id",
            "events event_count",
            "latest.ts last_ts",
            "latest.item_id last_item",
        )
        new_items = updates.groupBy("user_id").agg(count("about").alias("new_items"))
        return totals.join(new_items, "user_id")

    changes = state.filter("about IS NULL OR is_new")
    return USER_ACTIVITY.start(changes, output_dir, interval, summarize_by_user)


def read_user_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by ``start_user_activity`` and add each user's activity segment."""
    segment = activity_segment(col("event_count")).alias("subpopulation")
    return USER_ACTIVITY.read(
        spark, output_dir, distinct_items=F.sum("new_items")
    ).select(
        "user_id", "event_count", "distinct_items", segment, "last_ts", "last_item"
    )


def _build_commit_metadata(folder: TableSet, num_events: int, batch_id: int) -> dict:
    num_interactions = folder.metadata.get("num_interactions", 0) + num_events
    return {"num_interactions": num_interactions, "batch_id": batch_id}
