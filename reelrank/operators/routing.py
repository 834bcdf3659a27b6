"""Route requests to models and record build provenance."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, unix_micros

from reelrank.functions.labels import (
    DEFAULT_ACTIVE_MODEL,
    MODEL_NAMES,
    get_assigned_model,
    experiment_arm,
    validate_model_name,
)
from reelrank.functions.times import to_epoch_seconds, utc_date
from reelrank.operators.as_of import with_as_of_value

PROVENANCE_SCHEMA = (
    "ab_bucket string, model_version string, "
    "data_snapshot_id string, git_sha string, image_digest string"
)


@dataclass(frozen=True)
class BuildInfo:
    """Build metadata that identifies a deployment of the service."""

    data_snapshot_id: str = "v1.0"
    git_sha: str = "unknown"
    image_digest: str = "unknown"


def with_arm(df: DataFrame) -> DataFrame:
    return df.withColumn("ab_bucket", experiment_arm(col("user_id")))


def with_assignment(
    df: DataFrame, active_model: str = DEFAULT_ACTIVE_MODEL
) -> DataFrame:
    """Add each user's ``ab_bucket`` and assigned ``model_version``."""
    active_model_col = lit(validate_model_name(active_model))
    return with_arm(df).withColumn(
        "model_version", get_assigned_model(col("ab_bucket"), active_model_col)
    )


def with_provenance(
    df: DataFrame,
    active_model: str = DEFAULT_ACTIVE_MODEL,
    build: BuildInfo = BuildInfo(),
) -> DataFrame:
    """Add the model assignment and build metadata columns to requests or responses."""
    build_columns = {name: lit(value) for name, value in asdict(build).items()}
    return with_assignment(df, active_model).withColumns(build_columns)


def select_invalid_switches(switches: DataFrame) -> DataFrame:
    """Return switch requests that name an unknown model. Routing ignores them."""
    return switches.filter(~_is_valid_switch())


def route_requests(requests: DataFrame, switches: DataFrame) -> DataFrame:
    """Assign each request a model based on its experiment arm and the model active at the time."""
    calls = requests.select("request_id", "user_id", "ts")
    routed = _assign_models(
        calls, col("ts"), switches, to_epoch_seconds(col("switched_at"))
    )
    return routed.drop("ts").withColumnRenamed("assigned", "model_version")


def audit_routing(request_log: DataFrame, switches: DataFrame) -> DataFrame:
    """Count daily calls by expected and logged model to detect replicas that missed a switch."""
    calls = request_log.select("user_id", "logged_at", "model_version")
    return (
        _assign_models(
            calls, unix_micros("logged_at"), switches, unix_micros("switched_at")
        )
        .groupBy(
            utc_date(col("logged_at")).alias("log_date"),
            col("assigned").alias("expected_model"),
            "model_version",
        )
        .agg(count("*").alias("calls"), count_distinct("user_id").alias("users"))
        .withColumn("mismatch", col("expected_model") != col("model_version"))
    )


def _assign_models(
    calls: DataFrame, call_time: Column, switches: DataFrame, switch_time: Column
) -> DataFrame:
    """Add ``ab_bucket``, the ``active_model`` as of each call, and the ``assigned`` model."""
    model_changes = switches.filter(_is_valid_switch()).select(
        switch_time.alias("since"),
        col("switch_id").alias("precedence"),
        col("requested_model").alias("value"),
    )
    routed = with_as_of_value(
        with_arm(calls), call_time, model_changes, "active_model", DEFAULT_ACTIVE_MODEL
    )
    return routed.withColumn(
        "assigned", get_assigned_model(col("ab_bucket"), col("active_model"))
    )


def _is_valid_switch() -> Column:
    return coalesce(col("requested_model").isin(*MODEL_NAMES), lit(False))
