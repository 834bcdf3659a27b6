"""Tests that ALS training shuffle size does not grow with the number of shards."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank import session
from reelrank.models.als import AlsSettings, iterations, least_squares
from reelrank.models.als.iterations import Factorization, compute_objective
from tests.dense import DenseModel
from tests.samples import create_history_df, watches
from tests.shuffles import measure_shuffle_bytes


def generate_watch_events(users: int, items: int, each: int) -> list:
    rng = np.random.default_rng(0)
    samples = (rng.choice(items, each, replace=False) for _ in range(users))
    return watches(
        **{
            f"u{n}": " ".join(f"i{i}" for i in sample)
            for n, sample in enumerate(samples)
        }
    )


def run_first_iteration(spark, rows: list, shards: int) -> tuple[int, DenseModel]:
    """Run one ALS iteration and return its shuffle size in bytes and the resulting factors."""
    shuffle_sizes = []
    original_materialize = iterations.materialize_measured

    def spy(state_df, **metrics):
        shuffle_sizes.append(measure_shuffle_bytes(state_df))
        return original_materialize(state_df, **metrics)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(iterations, "materialize_measured", spy)
        patch.setattr(iterations, "shard_count", lambda *args: shards)
        with Factorization(
            create_history_df(spark, rows), AlsSettings()
        ) as factorization:
            step = next(factorization.iterations())
            return shuffle_sizes[0], DenseModel.of(step.users(), step.items, rows)


def test_item_factors_are_not_replicated_per_shard(spark, monkeypatch):
    rows = generate_watch_events(users=40, items=400, each=150)
    size_with_broadcast, actual = run_first_iteration(spark, rows, shards=4)
    monkeypatch.setattr(session, "BROADCAST_BYTES", 0, raising=False)
    size_without_broadcast, expected = run_first_iteration(spark, rows, shards=4)
    assert size_with_broadcast < size_without_broadcast / 4
    np.testing.assert_allclose(actual.x, expected.x, atol=1e-6)
    np.testing.assert_allclose(actual.y, expected.y, atol=1e-6)


def test_more_solver_tasks_do_not_increase_user_vector_replication(spark, monkeypatch):
    rows = generate_watch_events(users=600, items=100, each=12) + watches(
        **{f"u{n}": "hit" for n in range(600)}
    )
    monkeypatch.setattr(iterations, "SUMMED_VIEWERS", 1)
    size_with_two_tasks, expected = run_first_iteration(spark, rows, shards=6)
    monkeypatch.setattr(iterations, "SHARDS_PER_SOLVER", 1)
    size_with_more_tasks, actual = run_first_iteration(spark, rows, shards=6)
    assert size_with_more_tasks < 1.05 * size_with_two_tasks
    np.testing.assert_allclose(actual.y, expected.y, atol=1e-6)


def test_batched_solve_preserves_item_factors_and_gram_matrix(monkeypatch):
    rng = np.random.default_rng(0)
    ids = [f"i{i:02}" for i in range(20)]
    (user_idx, item_idx), initial_factors = np.nonzero(
        rng.random((90, 20)) < 0.4
    ), rng.normal(size=(20, 4))
    item_factors = pa.table(
        {"id": [*ids, None], "factors": [*initial_factors, initial_factors.ravel()]}
    )
    pairs = {
        "user_id": user_idx.astype(str),
        "item_id": np.take(ids, item_idx),
        "weight": 1.0 + item_idx % 3,
    }
    zeros = np.zeros(len(user_idx), np.int32)
    layout = least_squares.lay_out(pa.table({**pairs, "shard": zeros, "solver": zeros}))
    terms = least_squares.item_terms(
        layout.filter(layout["user_id"].is_valid()), item_factors, 4, 0.05
    )
    viewers = layout.filter(layout["item_id"].is_valid())
    viewers = viewers.rename_columns({"item_id": "id", "shard": "source"})

    unbatched = least_squares.solve_items(viewers, terms, 4, 0.05).sort_by("id")
    monkeypatch.setattr(least_squares, "_PAIRS_PER_TURN", 100)
    batched = least_squares.solve_items(viewers, terms, 4, 0.05).sort_by("id")
    factors = np.array(unbatched["factors"][:20].to_pylist())
    gram_roots = np.reshape(batched["factors"][20:].to_pylist(), (-1, 4))
    assert len(batched) > len(unbatched)
    np.testing.assert_allclose(batched["factors"][:20].to_pylist(), factors, atol=1e-6)
    np.testing.assert_allclose(
        gram_roots.T @ gram_roots, factors.T @ factors, atol=1e-4
    )


def test_objective_does_not_shuffle_vectors_per_pair(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    pair_exprs = (
        "string(id div 100) AS user_id",
        "string(id % 100) AS item_id",
        "1D AS weight",
    )
    history_df = spark.range(20_000).selectExpr(*pair_exprs)
    shuffle_sizes = []
    factors_expr = "transform(sequence(1, 32), factor -> float(hash(id, factor) / 1e10)) AS factors"
    users_df = spark.range(200).selectExpr("string(id) AS user_id", factors_expr)
    items_df = spark.range(100).selectExpr("string(id) AS item_id", factors_expr)
    original_first = type(history_df).first

    def spy(df):
        shuffle_sizes.append(measure_shuffle_bytes(df, "dataSize"))
        return original_first(df)

    monkeypatch.setattr(type(history_df), "first", spy)
    assert compute_objective(users_df, items_df, history_df, AlsSettings()) > 0
    assert sum(shuffle_sizes) < 20_000 * 32 * 4


def test_long_tail_items_do_not_shuffle_partial_equations(spark, monkeypatch):
    item_expr = "explode(array('hit', string(id % 200))) AS item_id"
    history_df = spark.range(6_000).selectExpr(
        "string(id) AS user_id", item_expr, "1D AS weight"
    )
    shuffled_dfs = []
    original_meet = Factorization._meet

    def spy(*args):
        shuffled_dfs.append(original_meet(*args))
        return shuffled_dfs[-1]

    monkeypatch.setattr(Factorization, "_meet", spy)
    step = next(Factorization(history_df, AlsSettings(num_factors=2)).iterations())
    assert {row.id for row in shuffled_dfs[0].select("id").dropna().collect()} == {
        "hit"
    }
    assert step.items.count() == 201
