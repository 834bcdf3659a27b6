"""A/B test analysis of whether treatment calls return a non-empty list more often than control."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reelrank.functions.labels import ARMS, activity_segment
from reelrank.functions.statistics import share, two_sided_p_value
from reelrank.functions.times import utc_date
from reelrank.operators.bootstrap import (
    BootstrapSettings,
    make_call_level_interval,
    compute_user_level_interval,
)
from reelrank.operators.routing import with_arm
from reelrank.scratch import materialize

SIGNIFICANCE_LEVEL = 0.05
SHIP = "SHIP TREATMENT (ALS)"
HOLD = "HOLD – no significant improvement"

ARM_TOTAL_COLUMNS = [
    f"{arm}_{metric}" for arm in ARMS for metric in ("requests", "hits")
]
ARM_METRIC_COLUMNS = [
    f"{arm}_{metric}" for arm in ARMS for metric in ("requests", "hits", "hit_rate")
]


def request_and_hit_aggregates() -> list[Column]:
    """Return aggregates counting requests (all calls) and hits (successful calls with results)."""
    is_hit = ~col("failed") & (col("num_results") > 0)
    return [count("*").alias("requests"), count_if(is_hit).alias("hits")]


def count_by_arm(log: DataFrame, *keys: Column | str) -> DataFrame:
    """Count requests and hits for each arm that has calls. Supports streaming DataFrames."""
    return with_arm(log).groupBy("ab_bucket", *keys).agg(*request_and_hit_aggregates())


def hit_rates(counts: DataFrame) -> DataFrame:
    """Aggregate ``count_by_arm`` output into exactly one row per arm, with its ``hit_rate``."""
    zero_counts = counts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(ARMS))).alias("ab_bucket"),
        lit(0).alias("requests"),
        lit(0).alias("hits"),
    )
    totals = counts.unionByName(zero_counts).groupBy("ab_bucket")
    totals = totals.agg(
        F.sum("requests").alias("requests"), F.sum("hits").alias("hits")
    )
    return totals.withColumn("hit_rate", share(col("hits"), col("requests")))


def pivot_by_arm(counts: DataFrame, *keys: str) -> DataFrame:
    """Pivot ``ab_bucket, requests, hits`` rows into ``ARM_TOTAL_COLUMNS``, summed per key."""

    def sum_for_arm(arm: str, metric: str) -> Column:
        arm_value = when(col("ab_bucket") == arm, col(metric))
        return zeroifnull(F.sum(arm_value)).alias(f"{arm}_{metric}")

    return counts.groupBy(*keys).agg(
        *(sum_for_arm(*name.split("_")) for name in ARM_TOTAL_COLUMNS)
    )


def with_z_test(totals: DataFrame) -> DataFrame:
    """Add the hit rates, their ``delta``, and the results of a pooled two-proportion z-test.

    ``z_score`` and ``p_value`` are null if an arm is empty or all calls have the same outcome.
    """
    rates = {
        f"{arm}_hit_rate": share(col(f"{arm}_hits"), col(f"{arm}_requests"))
        for arm in ARMS
    }
    pooled_rate = "try_divide(control_hits + treatment_hits, control_requests + treatment_requests)"
    inverse_size_sum = (
        "try_divide(1, control_requests) + try_divide(1, treatment_requests)"
    )
    standard_error = expr(
        f"sqrt({pooled_rate} * (1 - {pooled_rate}) * ({inverse_size_sum}))"
    )
    return (
        totals.withColumns(rates)
        .withColumn("delta", col("treatment_hit_rate") - col("control_hit_rate"))
        .withColumn("z_score", try_divide("delta", standard_error))
        .withColumn("p_value", two_sided_p_value(col("z_score")))
    )


def run_z_test(log: DataFrame) -> DataFrame:
    """Run the z-test on the whole log. Only a significant *gain* is reported as a difference."""
    decision = when(_is_significant_gain(), "treatment_better").otherwise(
        "no_significant_difference"
    )
    results = with_z_test(pivot_by_arm(count_by_arm(log))).withColumn(
        "decision", decision
    )
    return _round_doubles(
        results.select(*ARM_METRIC_COLUMNS, "delta", "z_score", "p_value", "decision")
    )


def build_final_report(
    totals: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Report the z-test, bootstrap interval and ship/hold decision per ``ARM_TOTAL_COLUMNS`` row."""
    results = with_z_test(totals).withColumn(
        "interval", make_call_level_interval(settings)(*ARM_TOTAL_COLUMNS)
    )
    decision = when(_is_significant_gain(), SHIP).otherwise(HOLD).alias("decision")
    report = results.select(
        *ARM_METRIC_COLUMNS, "delta", "z_score", "p_value", "interval.*", decision
    )
    return _round_doubles(report, z_score=3)


def compare_arms_by_segment(log: DataFrame, interactions: DataFrame) -> DataFrame:
    """Run the z-test for cold, warm and hot users, aggregating both inputs by user before joining."""
    user_totals = log.groupBy("user_id").agg(*request_and_hit_aggregates())
    activity = interactions.groupBy("user_id").agg(count("*").alias("events"))
    segmented = with_arm(user_totals.join(activity, "user_id", "left")).withColumn(
        "subpopulation", activity_segment(col("events"))
    )
    results = with_z_test(pivot_by_arm(segmented, "subpopulation"))
    return results.select("subpopulation", *ARM_TOTAL_COLUMNS, "delta", "z_score")


def compute_cumulative_daily_tests(log: DataFrame) -> DataFrame:
    """Compute the running totals and the z-test as of the end of each UTC day."""
    daily_counts = count_by_arm(log, utc_date(col("logged_at")).alias("log_date"))
    # The unpartitioned window is safe: it has one row per calendar day, regardless of log size.
    cumulative_window = Window.orderBy("log_date")
    running_totals = pivot_by_arm(daily_counts, "log_date").withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ARM_TOTAL_COLUMNS}
    )
    return with_z_test(running_totals).select(
        "log_date", *ARM_TOTAL_COLUMNS, "delta", "z_score"
    )


def bootstrap_by_user(
    log: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Compute the hit rate difference, with a confidence interval from a user-level bootstrap.

    Arms are assigned by user, so calls from the same user are not independent observations.
    """
    user_totals = with_arm(log.groupBy("user_id").agg(*request_and_hit_aggregates()))
    profiles = materialize(
        user_totals.groupBy("ab_bucket", "requests", "hits").agg(
            count("*").alias("users")
        )
    )

    def sum_for_arm(arm: str, per_user_value: Column) -> Column:
        return F.sum(when(col("ab_bucket") == arm, col("users") * per_user_value))

    control_rate, treatment_rate = (
        sum_for_arm(arm, col("hits")) / sum_for_arm(arm, col("requests"))
        for arm in ARMS
    )
    observed = profiles.agg(
        *(zeroifnull(sum_for_arm(arm, lit(1))).alias(f"{arm}_users") for arm in ARMS),
        (treatment_rate - control_rate).alias("delta"),
    )
    interval = (
        compute_user_level_interval(profiles, settings)
        .select(struct("ci_low", "ci_high"))
        .scalar()
    )
    return observed.withColumn("interval", interval).select(
        *observed.columns, "interval.*"
    )


def check_daily_sample_ratio(log: DataFrame, alpha: float = 0.001) -> DataFrame:
    """Check each day's distinct users for sample ratio mismatch against the intended even split.

    A mismatch means that one arm's calls are being lost, which invalidates any comparison.
    """
    daily_users = log.select(
        utc_date(col("logged_at")).alias("log_date"), "user_id"
    ).distinct()
    daily_counts = with_arm(daily_users).groupBy("log_date")
    daily_counts = daily_counts.agg(
        *(count_if(col("ab_bucket") == arm).alias(f"{arm}_users") for arm in ARMS)
    )
    z_score = (
        "(treatment_users - control_users) / sqrt(treatment_users + control_users)"
    )
    return (
        daily_counts.withColumn("z_score", expr(z_score))
        .withColumn("p_value", two_sided_p_value(col("z_score")))
        .withColumn("mismatch", col("p_value") < alpha)
    )


def _is_significant_gain() -> Column:
    return (col("p_value") < SIGNIFICANCE_LEVEL) & (col("delta") > 0)


def _round_doubles(report: DataFrame, **decimals: int) -> DataFrame:
    """Round double columns half-even, to 4 decimal places unless overridden per column."""
    double_columns = [name for name, dtype in report.dtypes if dtype == "double"]
    return report.withColumns(
        {name: bround(name, decimals.get(name, 4)) for name in double_columns}
    )
