"""Streaming metrics for the A/B experiment, service health and data drift.

None of these streams uses a watermark, so late data is always counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    histogram_numeric,
    lit,
    rint,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.drift import THRESHOLD, profile_labels, total_variation
from reelrank.operators.experiments import count_by_arm, hit_rates
from reelrank.operators.kpis import SuccessCriteria, compute_hourly_kpis
from reelrank.streaming.runner import ChangeLog, LiveReport

CLIENT_TIMEOUT_SECONDS = 20
# Large enough that the histogram never merges bins, giving an exact count for each value.
_UNLIMITED_BINS = (1 << 31) - 1

ARM_TOTALS = LiveReport(
    "arms", "ab_bucket string, requests bigint, hits bigint, hit_rate double"
)
DAILY_DRIFT = LiveReport(
    "drift",
    "snapshot_date date, watches bigint, statistic double, drift_detected boolean, "
    "top_items map<string, bigint>",
)
HOURLY_KPIS = ChangeLog(
    "kpis",
    "hour_start timestamp, model string, responses bigint, proxy_success_rate double, "
    "healthy_response_rate double, personalized_rate double, error_rate double",
    ("hour_start", "model"),
)
REQUEST_OUTCOMES = ChangeLog(
    "outcomes",
    "request_id string, ts double, user_id string, "
    "responses bigint, answered boolean, wait_seconds double",
    ("request_id",),
)


def start_arm_counters(
    request_log: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``ARM_TOTALS`` from a stream of the service's request log."""
    return ARM_TOTALS.start(
        count_by_arm(request_log), output_dir, hit_rates, interval, "complete"
    )


def start_hourly_kpis(
    responses: DataFrame,
    output_dir: str,
    criteria: SuccessCriteria = SuccessCriteria(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``HOURLY_KPIS``. The state holds five counters per hour and model."""
    return HOURLY_KPIS.start(
        compute_hourly_kpis(responses, criteria), output_dir, interval
    )


def start_drift_monitor(
    watches: DataFrame,
    interactions: DataFrame,
    output_dir: str,
    threshold: float = THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``DAILY_DRIFT``, comparing each day's most watched items with ``interactions``.

    The state holds daily watch counts, per item and in total, and each micro-batch emits only the
    counts it updated. Counts never decrease, so a day's new top items are always among the updated
    items and its previous top items.
    """
    label = col("item_id").alias("label")
    member_count = lit(1)
    baseline_counts = (
        interactions.filter("event_type = 'watch'").groupBy("event_type", label).count()
    )
    baseline = profile_labels(
        baseline_counts.withColumn("members", member_count), ["event_type"]
    )
    top_items, total = baseline.select("profile.top", "profile.total").first() or (
        {},
        0,
    )
    top_items = create_map(*(lit(x) for entry in top_items.items() for x in entry))
    baseline = struct(
        top_items.cast("map<string, bigint>").alias("top"), lit(total).alias("total")
    )

    def upsert_daily_drift(updates: DataFrame) -> DataFrame:
        daily_totals = updates.filter("label IS NULL").selectExpr(
            "snapshot_date", "count AS watches"
        )
        existing = DAILY_DRIFT.read(watches.sparkSession, output_dir)
        previous_top_items = existing.select("snapshot_date", explode("top_items"))
        counts = (
            updates.filter("label IS NOT NULL")
            .union(previous_top_items)
            .groupBy("snapshot_date", "label")
        )
        counts = counts.agg(
            F.max("count").alias("count"), member_count.alias("members")
        )
        statistic = total_variation(
            baseline, col("profile").withField("total", col("watches"))
        )
        drift = daily_totals.join(
            profile_labels(counts, ["snapshot_date"]), "snapshot_date"
        ).select(
            "snapshot_date", "watches", statistic, statistic > threshold, "profile.top"
        )
        return existing.join(daily_totals, "snapshot_date", "anti").union(drift)

    labels = explode(array(lit(None), "item_id")).alias("label")
    daily_counts = (
        watches.select("snapshot_date", labels)
        .groupBy("snapshot_date", "label")
        .count()
    )
    return DAILY_DRIFT.start(
        daily_counts, output_dir, upsert_daily_drift, interval, "update"
    )


def start_request_matching(
    requests: DataFrame,
    responses: DataFrame,
    output_dir: str,
    timeout_seconds: float = CLIENT_TIMEOUT_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``REQUEST_OUTCOMES``: whether each request was answered within the timeout.

    A stream-stream outer join requires a watermark and would drop late rows. Instead, both streams
    are unioned and aggregated by request ID and time slot, with the request and the response count
    per timestamp as state. Each response is assigned to the one or two slots that could contain
    its request. This spreads a hot request ID across state entries and tasks, and duplicate
    responses are pre-aggregated before the shuffle. A micro-batch only accesses the state entries
    for its own keys.
    """
    # The extra second allows for rounding error.
    lookback_seconds = timeout_seconds + 1
    ts = col("ts")
    request_ts = col("request.ts")

    def to_slot(seconds: Column) -> Column:
        return rint(seconds / (8 * lookback_seconds)).alias("slot")

    keyed_requests = requests.select(
        "request_id", to_slot(ts), struct("ts", "user_id").alias("request")
    )
    slots = when(
        to_slot(ts - lookback_seconds) < to_slot(ts),
        array(to_slot(ts - lookback_seconds), to_slot(ts)),
    )
    slots = explode(slots.otherwise(array(to_slot(ts)))).alias("slot")
    keyed_responses = responses.select("request_id", slots, ts).dropna()
    response_histogram = coalesce(histogram_numeric(ts, lit(_UNLIMITED_BINS)), array())
    bins_within_timeout = F.filter(
        "times", lambda time_bin: (time_bin.x - request_ts).between(0, timeout_seconds)
    )
    requests_with_responses = (
        keyed_requests.unionByName(keyed_responses, allowMissingColumns=True)
        .groupBy("request_id", "slot")
        .agg(F.min("request").alias("request"), response_histogram.alias("times"))
        .filter("request IS NOT NULL")
        .withColumn("times", bins_within_timeout)
    )
    outcomes = requests_with_responses.select(
        "request_id",
        "request.*",
        expr(
            "aggregate(times.y, 0L, (total, count) -> total + bigint(count)) AS responses"
        ),
        (size("times") > 0).alias("answered"),
        (array_min("times.x") - request_ts).alias("wait_seconds"),
    )
    return REQUEST_OUTCOMES.start(outcomes, output_dir, interval)
