"""Per-user, per-item event counts, maintained in Spark's state store.

Each user's item counts are split into buckets (``slices``) by item hash, and each bucket is one
state entry of a single streaming aggregation. Events are pre-aggregated before the shuffle and
routed to their item's bucket, so a heavy user's rows and state are spread across tasks. A
micro-batch only looks up the buckets of the users it contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    when,
)

from reelrank.streaming.runner import BATCH_TIME_COLUMN, running_aggregate

NUM_STATE_BUCKETS = 8
# Maximum number of items that ``approx_top_k`` can track. Counts are exact up to this limit.
ITEMS_PER_SLICE = 1_000_000


def aggregate_user_histories(
    events: DataFrame, initial: DataFrame, slices: int = NUM_STATE_BUCKETS
) -> DataFrame:
    """Return an update-mode stream with the full history of each user seen in a micro-batch.

    When summed by ``user_id, item_id``, ``new`` counts the batch's ``events`` and ``old`` counts
    all earlier ones. The ``initial`` stream (``user_id, item_id, events``) seeds the earlier counts
    without emitting any output.

    If a bucket exceeds ``ITEMS_PER_SLICE``, the batch fails instead of losing counts. The number of
    buckets, ``slices``, may be increased on restart but must not be decreased.
    """
    item_bucket = pmod(F.hash("item_id"), lit(slices)).alias("slice")
    all_buckets = explode(sequence(lit(0), lit(slices - 1))).alias("slice")
    bucketed_events = events.select("user_id", "item_id", all_buckets)
    bucketed_events = bucketed_events.withColumn(
        "item_id", when(col("slice") == item_bucket, col("item_id"))
    )
    initial_count = struct(
        col("item_id").alias("item"), col("events").alias("count")
    ).alias("given")
    last_event_batch_time = F.max(when(isnull("given"), col(BATCH_TIME_COLUMN)))
    counts_sql = f"approx_top_k(item_id, {ITEMS_PER_SLICE}, {ITEMS_PER_SLICE})"
    state = running_aggregate(
        bucketed_events.unionByName(
            initial.select("user_id", item_bucket, initial_count),
            allowMissingColumns=True,
        ),
        ["user_id", "slice"],
        expr(f"{counts_sql} FILTER (WHERE item_id IS NOT NULL) AS counted"),
        count("item_id").alias("events"),
        collect_list("given").alias("given"),
        (last_event_batch_time == F.max(BATCH_TIME_COLUMN)).alias("is_called"),
    )
    is_exact = expr(
        "aggregate(counted.count, 0L, (total, count) -> total + count) = events"
    )
    overflow_error = raise_error(
        lit("A user has too many items per slice; restart with more slices")
    )
    item_counts = when(is_exact, concat("counted", "given")).otherwise(overflow_error)
    totals = state.filter("is_called").select(
        "user_id", inline(item_counts), lit(0).cast("bigint")
    )
    return events.selectExpr("user_id", "item_id", "-1L AS old", "1L AS new").union(
        totals
    )
