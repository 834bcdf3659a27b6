"""Batch serving from saved models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas
from reelrank.functions.labels import DEFAULT_ACTIVE_MODEL
from reelrank.jobs.prepare import read_interactions
from reelrank.models.store import load_available_models
from reelrank.operators.interactions import to_history
from reelrank.operators.routing import BuildInfo, with_provenance
from reelrank.operators.serving import answer_requests, refused_requests
from reelrank.session import run_concurrently
from reelrank.sources.tables import overwrite_table


def serve_table(
    spark: SparkSession,
    requests_path: str,
    model_dir: str,
    interactions_path: str,
    output_dir: str,
    active_model: str = DEFAULT_ACTIVE_MODEL,
    build: BuildInfo = BuildInfo(),
) -> DataFrame:
    """Serve a table of requests, write the results to ``<output_dir>/responses`` and return them.

    Rejected requests are written to ``<output_dir>/refused`` with a reason. Missing or corrupt
    models are skipped, and a missing interactions table is treated as an empty history.

    Responses are tagged with their experiment arm, assigned model and build. The assignment is only
    recorded here; use ``operators.serving.recommend_by_arm`` to route requests by it.
    """
    requests = spark.read.schema(schemas.REQUESTS_SCHEMA).parquet(requests_path)
    history = to_history(read_interactions(spark, interactions_path))
    responses = answer_requests(
        requests, history, load_available_models(spark, model_dir)
    )
    responses = with_provenance(responses, active_model, build)
    writes = [
        partial(overwrite_table, responses, f"{output_dir}/responses"),
        partial(overwrite_table, refused_requests(requests), f"{output_dir}/refused"),
    ]
    return run_concurrently(spark, writes)[0]
