"""Serve a stream of requests from a model directory or the latest registered model version.

No scoring happens at request time. Recommendations for all users are precomputed once per model
version and loaded into the stream's keyed state. Each micro-batch looks up only its requesting
users, without reading interaction histories, models or other users' recommendations.
"""

import hashlib
import json
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, max_by, when
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.labels import DEFAULT_ACTIVE_MODEL, MODEL_NAMES
from reelrank.jobs.training import retrain, materialize_history
from reelrank.models.lists import without_codes
from reelrank.models.popularity import PopularityModel
from reelrank.models.store import load_available_models, get_model_folder
from reelrank.operators.responses import decode_requests
from reelrank.operators.routing import PROVENANCE_SCHEMA, BuildInfo, with_provenance
from reelrank.operators.serving import (
    ANSWERS,
    answerable,
    make_lists,
    refused_requests,
    respond,
)
from reelrank.scratch import materialize, temporary_tables
from reelrank.session import run_concurrently
from reelrank.sources import files
from reelrank.sources.registry import ModelRegistry
from reelrank.sources.tables import read_parquet_or_empty
from reelrank.sources.topics import Topics
from reelrank.streaming.ingest import (
    read_ingested_interactions,
    start_interaction_ingest,
)
from reelrank.streaming.list_feed import RecommendationFeed
from reelrank.streaming.runner import (
    BATCH_TIME_COLUMN,
    append_batch,
    running_aggregate,
    start_stream,
)


def start_serving(
    requests: DataFrame,
    model_dir: str,
    interactions: DataFrame,
    output_dir: str,
    interval: str | None = None,
    active_model: str = DEFAULT_ACTIVE_MODEL,
    build: BuildInfo = BuildInfo(),
) -> StreamingQuery:
    """Append one response per request to ``<output_dir>/responses``, with its arm and build info.

    Each micro-batch uses the currently saved models, so the first batch after a model change blocks
    until recommendations are recomputed; ``LiveService`` precomputes them instead. A restart reuses
    the existing recommendations unless a model or the number of ``interactions`` has changed.

    Requests are deduplicated, no matter how late a duplicate arrives. Rejected requests are written
    to ``<output_dir>/refused``.
    """
    spark = requests.sparkSession
    interaction_count = interactions.count()

    def get_saved_version() -> str:
        folders = (
            get_model_folder(spark, model_dir, name, replacing=True)
            for name in MODEL_NAMES
        )
        metadata_json = json.dumps(
            [interaction_count, *(folder.metadata for folder in folders)]
        )
        return hashlib.sha256(metadata_json.encode()).hexdigest()[:16]

    feed = RecommendationFeed(
        spark,
        f"{output_dir}/lists",
        get_saved_version,
        lambda _: _all_lists(interactions, model_dir),
    )
    return _start_serving_stream(
        requests, feed, output_dir, interval, active_model, build
    )


def read_served_responses(
    spark: SparkSession, output_dir: str, schema: str = ANSWERS
) -> DataFrame:
    return read_parquet_or_empty(spark, f"{output_dir}/responses", schema)


@dataclass(frozen=True)
class LiveService:
    """Run ingestion, retraining and serving concurrently, without blocking one another.

    Serving uses the previous recommendations until ``retrain`` publishes new ones, which is also
    when events ingested since the last version take effect. A version registered by another
    process is picked up by the next micro-batch.
    """

    topics: Topics
    stored_interactions: DataFrame
    registry: ModelRegistry
    output_dir: str
    active_model: str = DEFAULT_ACTIVE_MODEL
    build: BuildInfo = BuildInfo()

    def interactions(self) -> DataFrame:
        """Return the union of the stored interactions and those ingested so far."""
        ingested_df = read_ingested_interactions(
            self.topics.spark, f"{self.output_dir}/ingest"
        )
        return self.stored_interactions.union(
            ingested_df.select(*self.stored_interactions.columns)
        )

    def start_ingest(self, interval: str | None = None) -> StreamingQuery:
        return start_interaction_ingest(
            self.topics, f"{self.output_dir}/ingest", interval
        )

    def retrain(self, trained_at: datetime | None = None, **run: str) -> str:
        """Train on all interactions so far, register the version and publish recommendations."""
        trained_at = trained_at or datetime.now(UTC)
        with self._feed.publishing:
            with temporary_tables(self.topics.spark):
                version_id = retrain(
                    self.interactions(), self.registry, trained_at, **run
                )
            self._feed.refresh()
        return version_id

    def start_serving(self, interval: str | None = None) -> StreamingQuery:
        requests = decode_requests(self.topics.stream("reco_requests"))
        output_dir = f"{self.output_dir}/serving"
        provenance = (self.active_model, self.build)
        return _start_serving_stream(
            requests, self._feed, output_dir, interval, *provenance
        )

    def run(self, interval: str, retrain_after_seconds: int) -> None:
        """Ingest, serve and periodically retrain until either stream stops or fails."""
        if self.registry.latest_version() is None:
            self.retrain()
        with ExitStack() as cleanup:
            ingest_query = self.start_ingest(interval)
            cleanup.callback(ingest_query.stop)
            serving_query = self.start_serving(interval)
            cleanup.callback(serving_query.stop)
            while not (
                serving_query.awaitTermination(retrain_after_seconds)
                or ingest_query.awaitTermination(1)
            ):
                self.retrain()

    def responses(self) -> DataFrame:
        """Return the responses served so far, with their arm, build info and ``version_id``."""
        schema = f"{ANSWERS}, {PROVENANCE_SCHEMA}, version_id string"
        return read_served_responses(
            self.topics.spark, f"{self.output_dir}/serving", schema
        )

    @cached_property
    def _feed(self) -> RecommendationFeed:
        def build_recommendations(version_id: str | None) -> DataFrame:
            return _all_lists(self.interactions(), self.registry.model_dir(version_id))

        feed_dir = f"{self.output_dir}/serving/lists"
        return RecommendationFeed(
            self.topics.spark,
            feed_dir,
            self.registry.latest_version,
            build_recommendations,
        )


def _all_lists(interactions: DataFrame, model_dir: str) -> DataFrame:
    spark = interactions.sparkSession
    saved_names = [
        name for name in MODEL_NAMES if files.exists(spark, f"{model_dir}/{name}")
    ]
    models = load_available_models(spark, model_dir, saved_names)
    if "popularity" in models:
        # Snapshot the ranking: a stream may overwrite it many times before it is read.
        models["popularity"] = PopularityModel(
            materialize(models["popularity"].ranking)
        )
    return make_lists(materialize_history(interactions)[0], models)


def _start_serving_stream(
    requests: DataFrame,
    feed: RecommendationFeed,
    output_dir: str,
    interval: str | None,
    active_model: str,
    build: BuildInfo,
) -> StreamingQuery:
    min_retained_edition = 0

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal min_retained_edition
        feed.release(before=min_retained_edition)
        lists = batch_df.filter("is_list").selectExpr("id AS user_id", "list.*")
        editions = set(
            lists.filter("model IS NOT NULL").agg(collect_set("edition")).first()[0]
        )
        published_edition = feed.refresh(wait=False)
        min_retained_edition = min(
            published_edition, min(editions, default=min_retained_edition)
        )
        if editions - {published_edition}:
            # This batch started before the published edition was fully loaded into state. Item
            # codes are only valid within one edition, so read that edition directly.
            lists = feed.read(published_edition)
        lists = lists.filter("model IS NOT NULL").drop("edition")
        requests_df = batch_df.filter("NOT is_list").selectExpr(
            "id AS request_id", "request.*"
        )
        responses_df = respond(
            answerable(requests_df), lists.drop("titles"), partial(_decode_top_k, lists)
        )
        outputs = {
            f"{output_dir}/responses": with_provenance(
                responses_df, active_model, build
            ),
            f"{output_dir}/refused": refused_requests(requests_df),
        }
        writes = [
            partial(append_batch, df, path, batch_id) for path, df in outputs.items()
        ]
        run_concurrently(requests.sparkSession, writes)

    feed.refresh()
    return start_stream(
        _lookup_recommendations(requests, feed.stream()),
        output_dir,
        process_batch,
        interval,
        "update",
    )


def _decode_top_k(lists: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Decode the top ``k`` items of the list selected for each request."""
    return without_codes(
        selected_df.withColumn("codes", F.slice("codes", 1, col("k"))), lists
    )


def _lookup_recommendations(requests: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Emit each batch's new requests, the requesting users' lists and the cold-start lists.

    A single stateful aggregation holds one entry per request and one per user. A request triggers
    a lookup by adding an empty row to its user's entry. These rows are partially aggregated before
    the shuffle, so even a hot key with a third of all requests costs only one lookup.
    """
    lookups_df = requests.selectExpr(
        """stack(3, false, request_id, struct(ts, user_id, k),
                    true, user_id, NULL,
                    true, NULL, NULL) AS (is_list, id, request)"""
    )
    lists = feed_df.selectExpr(
        "true is_list", "user_id id", "struct(* EXCEPT (user_id)) list"
    )
    last_lookup_time = F.max(when(isnull("list"), col(BATCH_TIME_COLUMN)))
    state_df = running_aggregate(
        lookups_df.unionByName(lists, allowMissingColumns=True),
        ["is_list", "id"],
        F.min("request").alias("request"),
        max_by("list", "list.edition").alias("list"),
        (last_lookup_time == F.max(BATCH_TIME_COLUMN)).alias("is_called"),
    )
    return state_df.filter("if(is_list, is_called OR id IS NULL, is_new)")
