"""Decode and validate watch and rating messages. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    when,
)

from reelrank.functions.payloads import as_number, text_field, with_json_body
from reelrank.functions.times import parse_time, utc_date
from reelrank.operators.interactions import build_interactions

EVENT_TYPES = ("watch", "rate")
MIN_RATING, MAX_RATING = 0, 5

_REQUIRED_FIELDS = ("user_id", "item_id", "timestamp")


def is_valid_rating(rating: Column) -> Column:
    return coalesce(rating.between(MIN_RATING, MAX_RATING), lit(False))


def decode_events(messages: DataFrame) -> DataFrame:
    """Add each message's event fields and its rejection ``reasons``, which are empty if valid.

    Topics ending in ``.watch`` carry watches; all others carry ratings. ``ts`` is kept as a string
    so that an unparseable timestamp does not cause the raw event to be dropped.
    """
    payload, body = col("payload"), col("body")
    is_rating = ~col("topic").endswith(".watch")
    rating = when(is_rating, as_number(body["rating"]))
    error_conditions = {
        **{f"missing_{field}": body[field].isNull() for field in _REQUIRED_FIELDS},
        "missing_rating": is_rating & body["rating"].isNull(),
        "bad_rating": is_rating & body["rating"].isNotNull() & ~is_valid_rating(rating),
    }
    error_codes = array(
        *(when(cond, code).otherwise("") for code, cond in error_conditions.items())
    )
    return with_json_body(messages, payload, *_REQUIRED_FIELDS, "rating").select(
        *messages.columns,
        when(is_rating, "rate").otherwise("watch").alias("event_type"),
        text_field("user_id", payload).alias("user_id"),
        text_field("item_id", payload).alias("item_id"),
        rating.alias("rating"),
        text_field("timestamp", payload).alias("ts"),
        when(body.isNull(), lit(["bad_payload"]))
        .otherwise(array_remove(error_codes, ""))
        .alias("reasons"),
    )


def select_valid_events(decoded: DataFrame) -> DataFrame:
    """Return the valid events, with their UTC arrival date as ``snapshot_date``."""
    valid_events = decoded.filter(size("reasons") == 0).drop("payload", "reasons")
    return valid_events.withColumn("snapshot_date", utc_date(col("arrived_at")))


def select_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation, with all their rejection reasons."""
    rejected = decoded.filter(size("reasons") > 0)
    return rejected.select(
        "topic", "partition_id", "msg_offset", "arrived_at", "payload", "reasons"
    )


def reject_unparseable_timestamps(decoded: DataFrame) -> DataFrame:
    """Reject otherwise valid events with unparseable timestamps; they cannot become interactions."""
    is_unparseable = (size("reasons") == 0) & parse_time(col("ts")).isNull()
    reasons = when(is_unparseable, lit(["unreadable_time"])).otherwise(col("reasons"))
    return decoded.withColumn("reasons", reasons)


def interactions_from_messages(messages: DataFrame) -> DataFrame:
    return build_interactions(select_valid_events(decode_events(messages)))


def summarize_ingest_losses(decoded: DataFrame) -> DataFrame:
    """Count the messages dropped at each step and those left usable, per topic and arrival date."""
    outcome = (
        when(array_contains("reasons", "bad_payload"), "undecodable")
        .when(size("reasons") > 0, "invalid")
        .when(parse_time(col("ts")).isNull(), "unreadable_time")
        .otherwise("usable")
    )
    outcomes = decoded.select(
        "topic",
        utc_date(col("arrived_at")).alias("arrival_date"),
        outcome.alias("outcome"),
    )
    counts = outcomes.groupBy("topic", "arrival_date").agg(
        count("*").alias("messages"),
        *(
            count_if(col("outcome") == name).alias(name)
            for name in ("undecodable", "invalid", "unreadable_time", "usable")
        ),
    )
    return counts.withColumn("loss_rate", expr("(messages - usable) / messages"))


def summarize_snapshot_quality(events: DataFrame) -> DataFrame:
    """Count unparseable, late, invalid-rating and duplicate rows per event type and snapshot date."""
    group_keys = ["event_type", "snapshot_date"]
    distinct_events = (
        events.groupBy(*group_keys, "user_id", "item_id", "rating", "ts")
        .agg(count("*").alias("copies"))
        .withColumn("event_date", utc_date(parse_time(col("ts"))))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    has_invalid_rating = (col("event_type") == "rate") & ~is_valid_rating(col("rating"))
    return distinct_events.groupBy(*group_keys).agg(
        F.sum("copies").alias("row_count"),
        count_rows_where(col("event_date").isNull()).alias("unreadable_rows"),
        count_rows_where(col("event_date") < col("snapshot_date")).alias("late_rows"),
        count_rows_where(has_invalid_rating).alias("bad_ratings"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
    )
