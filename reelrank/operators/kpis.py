"""Service KPIs from response events. Invalid responses are excluded; duplicates are counted."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, when, zeroifnull

from reelrank.functions import times
from reelrank.functions.statistics import share
from reelrank.operators.as_of import with_as_of_value
from reelrank.operators.percentiles import summarize_histogram
from reelrank.operators.responses import is_valid_response

# Maps each rate to the count column used as its numerator.
RATE_TO_COUNT_COLUMN = {
    "proxy_success_rate": "proxy_successes",
    "healthy_response_rate": "healthy_responses",
    "personalized_rate": "personalized_responses",
    "error_rate": "errors",
}
COUNT_COLUMNS = ("responses", *RATE_TO_COUNT_COLUMN.values())

_P95 = {"latency_ms_p95": 0.95}


@dataclass(frozen=True)
class SuccessCriteria:
    """Thresholds for classifying responses.

    A healthy response has status 200 and at least ``min_results`` results. A proxy success is a
    healthy response served within ``success_latency_ms``.
    """

    success_latency_ms: int = 2000
    min_results: int = 1


def response_flags(criteria: SuccessCriteria = SuccessCriteria()) -> dict[str, Column]:
    """Return the row predicate for each count column in ``RATE_TO_COUNT_COLUMN``."""
    is_healthy = (col("status_code") == 200) & (
        col("num_results") >= criteria.min_results
    )
    return {
        "proxy_successes": is_healthy
        & (col("latency_ms") <= criteria.success_latency_ms),
        "healthy_responses": is_healthy,
        "personalized_responses": col("personalized"),
        "errors": col("status_code") >= 400,
    }


def response_count_aggregates(criteria: SuccessCriteria) -> list[Column]:
    """Return the aggregates for ``COUNT_COLUMNS``. Unlike rates, counts can be re-aggregated."""
    flag_counts = (
        count_if(flag).alias(name) for name, flag in response_flags(criteria).items()
    )
    return [F.count("*").alias("responses"), *flag_counts]


def counts_to_rates(counts: DataFrame) -> DataFrame:
    """Replace the count columns in ``RATE_TO_COUNT_COLUMN`` with their rates."""
    rates = {
        count: share(col(count), col("responses"))
        for count in RATE_TO_COUNT_COLUMN.values()
    }
    count_to_rate = {count: rate for rate, count in RATE_TO_COUNT_COLUMN.items()}
    return counts.withColumns(rates).withColumnsRenamed(count_to_rate)


def select_dated_responses(responses: DataFrame) -> DataFrame:
    """Filter to valid responses with a plausible timestamp, as required for time windowing."""
    return responses.filter(is_valid_response() & times.is_plausible_epoch(col("ts")))


def build_latency_histogram(
    responses: DataFrame, criteria: SuccessCriteria = SuccessCriteria()
) -> DataFrame:
    """Count responses by model and latency, so the overall KPIs need only one scan of the log.

    Invalid responses are aggregated into a single row with a null ``latency_ms``.
    """
    is_valid = col("_valid")
    valid_ts = when(is_valid & times.is_plausible_epoch(col("ts")), col("ts"))
    return (
        responses.withColumn("_valid", is_valid_response())
        .groupBy(
            *(when(is_valid, col(name)).alias(name) for name in ("model", "latency_ms"))
        )
        .agg(
            *response_count_aggregates(criteria),
            F.min(valid_ts).alias("first"),
            F.max(valid_ts).alias("last"),
        )
    )


def compute_overall_kpis(histogram: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_latency_histogram`` into a single row of KPIs.

    The rates and p95 are 0 when there are no valid responses.
    """
    rejected_count = (
        histogram.filter("latency_ms IS NULL")
        .agg(zeroifnull(F.sum("responses")))
        .scalar()
    )
    summary = summarize_histogram(
        histogram.filter("latency_ms IS NOT NULL"),
        [],
        "latency_ms",
        "responses",
        _P95,
        *_sum_count_columns(),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return counts_to_rates(summary.fillna(0, ["responses", *_P95])).select(
        times.from_epoch_seconds(col("first")).alias("window_start"),
        times.from_epoch_seconds(col("last")).alias("window_end"),
        "responses",
        rejected_count.alias("rejected"),
        "proxy_success_rate",
        "healthy_response_rate",
        "personalized_rate",
        *_P95,
        "error_rate",
    )


def compute_kpis_by_model(histogram: DataFrame) -> DataFrame:
    """Compute each model's response count, proxy success rate and personalized rate.

    ``histogram`` is the output of ``build_latency_histogram``.
    """
    counts = (
        histogram.filter("latency_ms IS NOT NULL")
        .groupBy("model")
        .agg(*_sum_count_columns())
    )
    return counts_to_rates(counts).select(
        "model", "responses", "proxy_success_rate", "personalized_rate"
    )


def compute_hourly_kpis(
    responses: DataFrame, criteria: SuccessCriteria = SuccessCriteria()
) -> DataFrame:
    """Compute the rates per UTC hour and model. Supports batch and streaming input."""
    hour = times.hour_start(times.epoch_hour(col("ts"))).alias("hour_start")
    grouped = select_dated_responses(responses).groupBy(hour, "model")
    return counts_to_rates(grouped.agg(*response_count_aggregates(criteria)))


def compute_trailing_kpis(
    responses: DataFrame, hours: int = 24, criteria: SuccessCriteria = SuccessCriteria()
) -> DataFrame:
    """Compute KPIs over a sliding window of ``hours`` ending at each full hour (``window_end``).

    Responses are pre-aggregated by hour and latency, so only the counts are exploded into windows.
    """
    hourly_counts = (
        select_dated_responses(responses)
        .groupBy(times.epoch_hour(col("ts")).alias("hour"), "latency_ms")
        .agg(*response_count_aggregates(criteria))
    )
    windows = hourly_counts.withColumn(
        "hour", explode(expr(f"sequence(hour + 1, hour + {hours})"))
    )
    histogram = windows.groupBy("hour", "latency_ms").agg(*_sum_count_columns())
    kpis = _compute_rates_and_p95(histogram, "hour").withColumn(
        "hour", times.hour_start(col("hour"))
    )
    return kpis.withColumnRenamed("hour", "window_end")


def compute_kpis_by_version(
    responses: DataFrame,
    versions: DataFrame,
    criteria: SuccessCriteria = SuccessCriteria(),
) -> DataFrame:
    """Compute KPIs for each registered version over the period when it was the latest."""
    releases = versions.filter(col("trained_at").isNotNull()).select(
        times.to_epoch_seconds(col("trained_at")).alias("since"),
        col("version_id").alias("precedence"),
        col("version_id").alias("value"),
    )
    served = select_dated_responses(responses).drop(
        "request_id", "user_id", "error_text"
    )
    served = with_as_of_value(served, col("ts"), releases, "version_id", default="none")
    histogram = served.groupBy("version_id", "latency_ms").agg(
        *response_count_aggregates(criteria)
    )
    return _compute_rates_and_p95(histogram, "version_id")


def _sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def _compute_rates_and_p95(histogram: DataFrame, key: str) -> DataFrame:
    return counts_to_rates(
        summarize_histogram(
            histogram, [key], "latency_ms", "responses", _P95, *_sum_count_columns()
        )
    )
