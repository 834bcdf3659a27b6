"""Build the interactions table and the per-user views of it used by models and reports."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.functions.payloads import prevent_inlining
from reelrank.functions.times import parse_time, utc_date
from reelrank.scratch import materialize_measured
from reelrank.session import fits_broadcast

# Below this row count, the encode and decode joins take longer than shuffling the raw item ids.
FEWEST_NUMBERED_ROWS = 1_000_000

# Per-row overhead of the item id lookup table, excluding the id string itself.
_INDEXED_ROW_BYTES = 32


def combine_events(watches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Union raw watches and ratings, tagging each row with its ``event_type``."""
    return watches.withColumn("event_type", lit("watch")).unionByName(
        ratings.withColumn("event_type", lit("rate")), allowMissingColumns=True
    )


def event_weight() -> Column:
    """Return 1 for a watch, otherwise the rating clamped to a minimum of 0. Nulls stay null."""
    rating = col("rating")
    return (
        when(col("event_type") == "watch", 1.0).when(rating < 0, 0.0).otherwise(rating)
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Parse the ``timestamp`` or ``ts`` string column into ``ts``, dropping unparseable rows."""
    raw_timestamp = col("timestamp" if "timestamp" in events.columns else "ts")
    parsed = events.withColumn("ts", prevent_inlining(parse_time(raw_timestamp))).drop(
        "timestamp"
    )
    return parsed.filter(col("ts").isNotNull())


def build_interactions(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one weighted interaction per raw event with a valid timestamp, keeping duplicates."""
    return with_event_time(events).select(
        "user_id",
        "item_id",
        "ts",
        event_weight().alias("interaction"),
        "event_type",
        *extra_columns,
    )


def total_weight() -> Column:
    """Sum ``interaction`` over a group, treating null as 0."""
    return F.sum(coalesce("interaction", lit(0.0)))


def to_history(interactions: DataFrame) -> DataFrame:
    """Build the *history* that models fit and score on: ``user_id, item_id, events, weight``.

    The result has one row per user-item pair. Partial aggregation runs before the shuffle, so a
    high event count for one user, item or duplicated row cannot skew downstream tasks.
    """
    return interactions.groupBy("user_id", "item_id").agg(
        count("*").alias("events"), total_weight().alias("weight")
    )


def cluster_by_item(history: DataFrame) -> DataFrame:
    """Sort a history by item within each partition, for storage.

    Item ids make up most of a row, and runs of equal ids compress well in files and later shuffles.
    """
    return history.sortWithinPartitions("item_id")


def apply_with_encoded_item_ids(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` with item ids dictionary-encoded as integers, where that is worthwhile.

    ``step`` may only group by ``item_id`` or pass it through. The larger a catalog, the worse its
    ids compress in a shuffle, so they are encoded as long as the lookup table can be broadcast.
    Building that table takes one extra pass over ``rows``.
    """
    id_mapping, stats = materialize_measured(
        rows.groupBy("item_id")
        .count()
        .withColumn("number", monotonically_increasing_id()),
        rows=zeroifnull(F.sum("count")),
        size=zeroifnull(F.sum(octet_length("item_id") + _INDEXED_ROW_BYTES)),
    )
    has_enough_rows = stats["rows"] >= FEWEST_NUMBERED_ROWS
    if not (has_enough_rows and fits_broadcast(rows.sparkSession, stats["size"])):
        return step(rows)

    def map_item_ids(df: DataFrame, from_col: str, to_col: str) -> DataFrame:
        lookup = broadcast(id_mapping.select(from_col, to_col).toDF("item_id", "_new"))
        joined = df.join(lookup, "item_id", "left")
        return joined.withColumn("item_id", col("_new")).select(df.columns)

    return map_item_ids(
        step(map_item_ids(rows, "item_id", "number")), "number", "item_id"
    )


def may_have_heavy_users(rows: DataFrame, size: int, max_rows_per_user: int) -> bool:
    """Return False only if no user exceeds ``max_rows_per_user``; false positives are possible.

    ``size`` is the approximate total row count. Counting by user would shuffle one row per user and
    task, so this counts hash buckets of many users instead.
    """
    bucket = pmod(xxhash64("user_id"), lit(1 + 4 * size // max_rows_per_user))
    return (
        not rows.groupBy(bucket)
        .count()
        .filter(col("count") > max_rows_per_user)
        .isEmpty()
    )


def build_item_sequences(interactions: DataFrame) -> DataFrame:
    """Collect each user's items into a chronological ``history`` array, keeping duplicates.

    This is an export format; no model needs it. The array holds the user's full history, but sorting
    is distributed across tasks by day, and the sorted daily arrays are then concatenated.
    """
    daily_sequences = interactions.groupBy(
        "user_id", utc_date(col("ts")).alias("day")
    ).agg(sort_array(collect_list(struct("ts", "item_id")))["item_id"].alias("items"))
    user_sequences = daily_sequences.groupBy("user_id").agg(
        flatten(sort_array(collect_list(struct("day", "items")))["items"]).alias(
            "history"
        )
    )
    return user_sequences.select(
        "user_id",
        "history",
        F.size("history").cast("bigint").alias("history_count"),
        F.size(array_distinct("history")).cast("bigint").alias("distinct_items"),
    )
