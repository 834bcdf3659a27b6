"""Streaming results are independent of micro-batch boundaries, restarts and replays."""

from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from reelrank import schemas
from reelrank.jobs.training import train_models
from reelrank.models.item_item import ItemItemModel
from reelrank.models.store import load_model
from reelrank.operators.routing import BuildInfo
from reelrank.plans import experiment_sql, recommending_sql, streams, streams_sql
from reelrank.sources.registry import ModelRegistry
from reelrank.sources.tables import (
    read_table,
    create_small_df,
    stream_parquet,
    table_path,
)
from reelrank.sources.topics import FolderTopics
from reelrank.streaming import histories, live_models, monitors, runner, service
from reelrank.streaming.list_feed import RecommendationFeed
from tests.helpers import assert_same_rows, at, collect_sorted_rows
from tests.samples import (
    brute_force_item_item_recommendations,
    brute_force_similarities,
    create_interactions_df,
    build_message_rows,
    watches,
)

MANY_USER_WATCHES = watches(**{f"u{n}": f"i{n % 7} i{n % 5}" for n in range(3000)})
CASES = {
    streams.stream_ingest: (streams_sql.VALID_EVENTS, "topic_messages"),
    streams.stream_interactions: (streams_sql.TOPIC_INTERACTIONS, "topic_messages"),
    streams.stream_recent_events: (streams_sql.RECENT_EVENTS, "topic_messages"),
    streams.stream_popularity: (streams_sql.LIVE_POPULARITY, "topic_messages"),
    streams.stream_item_cooccurrence: (
        streams_sql.WATCH_COOCCURRENCE,
        "watch_snapshots",
    ),
    streams.stream_user_activity: (streams_sql.USER_ACTIVITY, "interactions"),
    streams.stream_ab_counters: (experiment_sql.ARM_HIT_RATES, "service_log"),
    streams.stream_online_kpis: (streams_sql.HOURLY_KPIS, "reco_responses"),
    streams.stream_drift_monitor: (streams_sql.DAILY_ITEM_DRIFT, "watch_snapshots"),
    streams.stream_request_match: (
        streams_sql.REQUEST_OUTCOMES,
        "reco_requests",
        "reco_responses",
    ),
    streams.stream_serve_requests: (
        recommending_sql.ANSWERED_REQUESTS,
        "reco_requests",
    ),
}


def write_input_batch(
    source_dir: str, input_dir: Path, table: str, batch_index: int, num_batches: int = 3
) -> None:
    """Write one of ``num_batches`` random splits of a table to its folder in ``input_dir``."""
    rows = pq.read_table(table_path(source_dir, table))
    row_indices = np.random.default_rng(len(table)).permutation(len(rows))[
        batch_index::num_batches
    ]
    folder = Path(table_path(input_dir, table))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows.take(row_indices), folder / f"wave-{batch_index}.parquet")


@pytest.fixture
def stop_after_second_batch(monkeypatch):
    """Fail once, after the second micro-batch writes its output but before Spark commits it."""
    original_scope = runner.temporary_tables
    batches = []

    class FailingScope:
        def __init__(self, spark):
            self.inner = original_scope(spark)

        def __enter__(self):
            return self.inner.__enter__()

        def __exit__(self, *exc_info):
            self.inner.__exit__(*exc_info)
            batches.append(self)
            if len(batches) == 2 and exc_info[0] is None:
                raise InterruptedError("stopped by the test")

    monkeypatch.setattr(runner, "temporary_tables", FailingScope)


def test_response_predating_request_preserves_existing_match(spark, tmp_path):
    table_schemas = {
        "requests": schemas.REQUESTS_SCHEMA,
        "responses": "request_id string, ts double",
    }
    output_dir = str(tmp_path / "output")

    def run_batch(**rows_by_table):
        for name, schema in table_schemas.items():
            create_small_df(spark, rows_by_table[name], schema).write.parquet(
                str(tmp_path / name), "append"
            )
        sources = [
            stream_parquet(spark, str(tmp_path / name), table_schemas[name])
            for name in table_schemas
        ]
        monitors.start_request_matching(*sources, output_dir).awaitTermination()

    run_batch(
        requests=[("r", 100.0, None, 1)],
        responses=[("r", 120.0), ("r", 120.5), ("r", None)],
    )
    run_batch(requests=[], responses=[("r", 65.0)])
    outcomes = monitors.REQUEST_OUTCOMES.read(spark, output_dir)
    assert_same_rows(outcomes, [("r", 100.0, None, 1, True, 20.0)])


def test_hot_request_id_is_split_across_state_keys_and_counted_exactly(spark, tmp_path):
    request_rows = [
        ("busy", 5000.0, "u", 1),
        *((f"r{n}", n - 200.0, "u", 1) for n in range(400)),
    ]
    create_small_df(spark, request_rows, schemas.REQUESTS_SCHEMA).write.parquet(
        f"{tmp_path}/requests"
    )
    periodic_df = spark.range(100_000).selectExpr("'busy' request_id", "double(id) ts")
    duplicates_df = spark.range(200_000).selectExpr("'busy'", "5000.5D")
    boundary_df = spark.range(400).selectExpr(
        "'r' || id", "explode(array(id - 180D, id - 179.5D))"
    )
    periodic_df.union(duplicates_df).union(boundary_df).write.parquet(
        f"{tmp_path}/responses"
    )

    requests = stream_parquet(spark, f"{tmp_path}/requests", schemas.REQUESTS_SCHEMA)
    responses = stream_parquet(spark, f"{tmp_path}/responses", periodic_df.schema)
    query = monitors.start_request_matching(requests, responses, f"{tmp_path}/output")
    query.awaitTermination()
    assert_same_rows(
        monitors.REQUEST_OUTCOMES.read(spark, f"{tmp_path}/output").drop(
            "ts", "user_id"
        ),
        [("busy", 200_021, True, 0.0), *((f"r{n}", 1, True, 20.0) for n in range(400))],
    )
    assert get_state_row_counts(query)[2] > 400 + 500


def test_cooccurrence_pairs_streamed_events_with_training_events(spark, tmp_path):
    stored_df = create_interactions_df(spark, watches(a="i1 i1"))
    input_dir = str(tmp_path / "inbox")
    train_models(stored_df, str(tmp_path), ["item_item"])
    create_interactions_df(spark, watches(a="i2")).write.parquet(input_dir)
    stream_df = stream_parquet(spark, input_dir, schemas.INTERACTIONS_SCHEMA)
    live_models.start_cooccurrence_updates(
        stream_df, str(tmp_path), stored_df
    ).awaitTermination()
    model = load_model(spark, str(tmp_path), "item_item")
    assert_same_rows(model.similarities(), [("i1", "i2", 2.0), ("i2", "i1", 2.0)])


def test_serving_picks_up_model_updates_from_concurrent_stream(spark, tmp_path):
    input_dirs = {name: tmp_path / name for name in ("interactions", "reco_requests")}
    for input_dir in input_dirs.values():
        input_dir.mkdir()
    events, requests = (
        stream_parquet(spark, str(input_dirs[n]), schemas.TABLE_SCHEMAS[n])
        for n in input_dirs
    )
    models_dir = str(tmp_path / "models")
    output_dir = str(tmp_path / "output")
    empty_interactions = create_interactions_df(spark, [])
    build = BuildInfo("v7", "abc1234", "sha256:1")
    trigger_interval = "100 milliseconds"
    update_query = live_models.start_popularity_updates(
        events, models_dir, trigger_interval
    )
    serving_query = service.start_serving(
        requests,
        models_dir,
        empty_interactions,
        output_dir,
        trigger_interval,
        build=build,
    )
    try:
        for step in range(1, 6):
            input_batches = watches(fan=f"i{step} " * step), [
                (f"r{step}", 1.0, "u2", 1)
            ]
            for name, rows, query in zip(
                input_dirs, input_batches, (update_query, serving_query)
            ):
                batch_df = create_small_df(
                    spark, rows, schemas.TABLE_SCHEMAS[name]
                ).coalesce(1)
                batch_df.write.parquet(str(input_dirs[name]), "append")
                query.processAllAvailable()
    finally:
        update_query.stop()
        serving_query.stop()
    provenance = ("treatment", "als", "v7", "abc1234", "sha256:1")
    responses = spark.read.parquet(f"{output_dir}/responses")
    assert responses.select("version_id").distinct().count() == 5
    assert len(list(Path(output_dir).glob("lists/edition-*"))) <= 3
    assert_same_rows(
        responses.drop("user_id", "model", "personalized", "version_id", "batch"),
        [
            (f"r{step}", [(f"i{step}", float(step))], *provenance)
            for step in range(1, 6)
        ],
    )


def get_state_row_counts(query) -> tuple[int, int, int]:
    """Return the input, updated state and total state row counts of the last non-empty batch."""
    progress = [batch for batch in query.recentProgress if batch.numInputRows][-1]
    (state,) = progress.stateOperators
    return progress.numInputRows, state.numRowsUpdated, state.numRowsTotal


def test_watch_batch_reads_state_only_for_affected_users(spark, tmp_path, monkeypatch):
    stored_df = create_interactions_df(spark, MANY_USER_WATCHES)
    input_dir = str(tmp_path / "inbox")
    users_per_batch = []
    original_increment_by = ItemItemModel.increment_by

    def spy(model, changes):
        users_per_batch.append(
            {user for (user,) in collect_sorted_rows(changes.select("user_id"))}
        )
        return original_increment_by(model, changes)

    monkeypatch.setattr(ItemItemModel, "increment_by", spy)
    train_models(stored_df, str(tmp_path), ["item_item"])
    batches = [
        (watches(u5="i1 i5"), 2),
        (watches(u3="new", u5="i5"), 5),
        (watches(u5="new"), 1),
    ]
    for rows, slices in batches:
        create_interactions_df(spark, rows).write.parquet(input_dir, "append")
        events = stream_parquet(spark, input_dir, schemas.INTERACTIONS_SCHEMA)
        query = live_models.start_cooccurrence_updates(
            events, str(tmp_path), stored_df, None, slices
        )
        query.awaitTermination()

    _, updated_state_rows, total_state_rows = get_state_row_counts(query)
    assert users_per_batch == [{"u5"}, {"u3", "u5"}, {"u5"}]
    assert updated_state_rows == 5 and total_state_rows > 3000
    expected = brute_force_similarities(
        sum((rows for rows, _ in batches), MANY_USER_WATCHES)
    )
    similarities = load_model(spark, str(tmp_path), "item_item").similarities()
    assert_same_rows(similarities, [(*pair, value) for pair, value in expected.items()])


def collect_heavy_user_state(spark, folder: Path, slices: int) -> list:
    """Collect the state rows of one user with 600 items, each tagged with its partition ID."""
    events = spark.range(0, 300_000, 1, 2).selectExpr(
        "'busy' user_id", "string(id % 600) item_id"
    )
    events.write.parquet(f"{folder}/inbox", "ignore")
    stream_df = stream_parquet(spark, f"{folder}/inbox", events.schema)
    state_rows = []
    empty_stream_df = stream_df.filter("user_id = 'nobody'").selectExpr(
        "*", "1L AS events"
    )
    counts = histories.aggregate_user_histories(stream_df, empty_stream_df, slices)
    counts = counts.selectExpr("*", "spark_partition_id() AS task").filter("old > 0")
    runner.start_stream(
        counts,
        str(folder),
        lambda batch_df, _: state_rows.extend(batch_df.collect()),
        None,
        "update",
    ).awaitTermination()
    return state_rows


def test_heavy_user_is_split_across_partitions_and_counted_exactly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(histories, "ITEMS_PER_SLICE", 100)
    with pytest.raises(Exception, match="restart with more slices"):
        collect_heavy_user_state(spark, tmp_path, slices=2)
    state_rows = collect_heavy_user_state(spark, tmp_path, slices=16)
    assert len(state_rows) == 600 and {row.old for row in state_rows} == {500}
    assert max(Counter(row.task for row in state_rows).values()) < 300


def test_request_batch_does_not_rescan_histories_models_or_recommendations(
    spark, tmp_path, monkeypatch
):
    stored_df = create_interactions_df(spark, MANY_USER_WATCHES)
    output_dir = str(tmp_path / "output")
    train_models(stored_df, str(tmp_path), ["item_item"])

    def serve(users: range):
        rows = [(f"r{user}", 1.0, f"u{user}", 2) for user in users]
        create_small_df(spark, rows, schemas.REQUESTS_SCHEMA).write.parquet(
            f"{tmp_path}/inbox", "append"
        )
        requests = stream_parquet(spark, f"{tmp_path}/inbox", schemas.REQUESTS_SCHEMA)
        query = service.start_serving(requests, str(tmp_path), stored_df, output_dir)
        query.awaitTermination()
        return query

    serve(range(1))
    for target, name in ((service, "_all_lists"), (RecommendationFeed, "read")):
        monkeypatch.delattr(target, name)
    assert get_state_row_counts(serve(range(1, 1001))) == (
        1000,
        1000 + 1001,
        1001 + 3001,
    )
    responses = service.read_served_responses(spark, output_dir)
    assert_same_rows(
        responses.selectExpr("user_id", "inline(recommendations)"),
        [
            (user, item, float(rank))
            for user, rank, item, _ in brute_force_item_item_recommendations(
                MANY_USER_WATCHES, 2
            )
            if int(user[1:]) <= 1000
        ],
    )


def test_republishing_replaces_recommendations_and_drops_users_without_history(
    spark, tmp_path
):
    output_dir = tmp_path / "output"

    def train_and_serve(step: int, rows: list[tuple]) -> list[tuple]:
        stored_df = create_interactions_df(spark, rows)
        train_models(stored_df, str(tmp_path), ["popularity"])
        request_rows = [(f"{user}{step}", 1.0, user, 1) for user in "ab"]
        create_small_df(spark, request_rows, schemas.REQUESTS_SCHEMA).write.parquet(
            f"{tmp_path}/inbox", "append"
        )
        requests = stream_parquet(spark, f"{tmp_path}/inbox", schemas.REQUESTS_SCHEMA)
        service.start_serving(
            requests, str(tmp_path), stored_df, str(output_dir)
        ).awaitTermination()
        responses = service.read_served_responses(spark, str(output_dir)).filter(
            f"request_id LIKE '_{step}'"
        )
        return collect_sorted_rows(responses.select("user_id", "recommendations"))

    assert train_and_serve(1, watches(a="i1 i1", b="i2")) == [
        ("a", [("i2", 1.0)]),
        ("b", [("i1", 1.0)]),
    ]
    # Simulate the orphaned files left by a publish that was interrupted just before completion.
    orphaned_df = spark.read.parquet(f"{output_dir}/lists/edition-1").withColumn(
        "edition", expr("2L")
    )
    orphaned_df.write.parquet(f"{output_dir}/lists/edition-2")
    assert train_and_serve(2, watches(b="i3 i3 i3")) == [
        ("a", [("i3", 3.0)]),
        ("b", []),
    ]


def test_low_ranked_item_can_enter_daily_top_items_in_later_batch(spark, tmp_path):
    snapshot_date = date(2026, 3, 16)
    schema = "item_id string, snapshot_date date"
    stored_df = create_interactions_df(spark, watches(a="z"))
    output_dir = str(tmp_path / "output")
    for items in ([*map(str, range(20))] * 3 + ["z"] * 2, ["z"] * 2):
        batch_df = create_small_df(
            spark, [(item, snapshot_date) for item in items], schema
        )
        batch_df.write.parquet(f"{tmp_path}/inbox", "append")
        stream_df = stream_parquet(spark, f"{tmp_path}/inbox", schema)
        query = monitors.start_drift_monitor(stream_df, stored_df, output_dir)
        query.awaitTermination()
    (drift,) = monitors.DAILY_DRIFT.read(spark, output_dir).collect()
    assert get_state_row_counts(query) == (2, 2, 22)
    assert (drift.watches, len(drift.top_items), drift.top_items["z"]) == (64, 20, 4)
    assert drift.statistic == pytest.approx((19 * 3 + 60) / 64 / 2)


def test_serving_picks_up_new_model_version_without_restart(spark, tmp_path):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    live_service = service.LiveService(
        FolderTopics(spark, str(log_dir)),
        create_interactions_df(spark, watches(a="old")),
        ModelRegistry(spark, str(tmp_path / "registry")),
        str(tmp_path),
        build=BuildInfo(git_sha="abc1234"),
    )

    def publish_and_process(topic_suffix: str, *payloads: dict) -> None:
        rows = build_message_rows(f"vod.{topic_suffix}", list(payloads))
        create_small_df(spark, rows, schemas.MESSAGES_SCHEMA).coalesce(1).write.parquet(
            str(log_dir), "append"
        )
        for query in active_queries:
            query.processAllAvailable()

    def build_request(request_id: str) -> dict:
        return {
            "request_id": request_id,
            "timestamp": 1.0,
            "user_id": "visitor",
            "k": 1,
        }

    active_queries = [
        live_service.start_ingest("100 milliseconds"),
        live_service.start_serving("100 milliseconds"),
    ]
    try:
        publish_and_process("reco_requests", build_request("before any model"))
        first_version = live_service.retrain(at("2025-04-01"))
        publish_and_process(
            "watch",
            *[{"user_id": "b", "item_id": "hit", "timestamp": "2025-04-01"}] * 2,
        )
        publish_and_process("reco_requests", build_request("under the first"))
        second_version = live_service.retrain(at("2025-04-02"))
        publish_and_process(
            "reco_requests",
            build_request("under the second"),
            build_request("under the first"),
        )
    finally:
        for query in active_queries:
            query.stop()
    assert_same_rows(
        live_service.responses().select("request_id", "version_id", "recommendations"),
        [
            ("before any model", None, []),
            ("under the first", first_version, [("old", 1.0)]),
            ("under the second", second_version, [("hit", 2.0)]),
        ],
    )
    assert_same_rows(
        live_service.responses().select("git_sha").distinct(), [("abc1234",)]
    )
