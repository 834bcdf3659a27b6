import re
from dataclasses import replace
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit
from reelrank.models.als import (
    AlsModel,
    AlsSettings,
    iterations,
    least_squares,
    scoring,
)
from reelrank.models.als.item_index import ItemIndex
from reelrank.models.als.iterations import Factorization, compute_objective
from reelrank.models.store import load_model, get_model_folder, save_model
from reelrank.scratch import new_scratch_path, temporary_tables
from tests.dense import DenseModel
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.samples import (
    START,
    brute_force_recommendations,
    create_history_df,
    random_interactions,
    watches,
)

SETTINGS = AlsSettings(num_factors=4, iterations=3)
ROWS = random_interactions(1)


@pytest.fixture(scope="module")
def history(spark):
    return create_history_df(spark, ROWS)


@pytest.fixture(scope="module")
def model(history):
    fitted = AlsModel.fit(history, SETTINGS)
    indexed_tables = fitted.tables()
    return replace(fitted, users=indexed_tables["users"], items=indexed_tables["items"])


@pytest.fixture
def model_dir(spark, tmp_path, model):
    save_model(get_model_folder(spark, str(tmp_path), "als"), model, 1.0, len(ROWS))
    return str(tmp_path)


def test_ids_are_indexed_in_sorted_order_and_have_factors(model):
    for side, position in (("user", 0), ("item", 1)):
        entities_df = model.entities().filter(col("side") == side)
        ids = sorted({row[position] for row in ROWS})
        assert_same_rows(
            entities_df.select("entity_index", "entity_id"), list(enumerate(ids))
        )
    dense = DenseModel.of(model.users, model.items, ROWS)
    assert not dense.users["unmoved"].any()
    assert dense.fit_loss() < dense.best_constant_loss()


def test_user_factors_match_least_squares_solution(model, history):
    dense = DenseModel.of(
        Factorization(history, SETTINGS).best_users(model.items), model.items, ROWS
    )
    np.testing.assert_allclose(dense.x, dense.best_users(), atol=1e-5)


def test_objective_decreases_and_matches_dense_reference(history):
    steps = list(islice(Factorization(history, SETTINGS).iterations(), 3))
    users_df = steps[-1].users()
    items_df = steps[-1].items
    dense = DenseModel.of(users_df, items_df, ROWS)
    assert steps[0].objective > steps[1].objective > steps[2].objective
    assert steps[-1].fit_loss == pytest.approx(dense.fit_loss(), rel=1e-6)
    assert steps[-1].penalty == pytest.approx(dense.penalty(), rel=1e-6)
    assert compute_objective(users_df, items_df, history, SETTINGS) == pytest.approx(
        steps[-1].objective
    )


@pytest.mark.parametrize(
    ("pairs_per_shard", "limits"),
    [
        (100, {}),
        (100, {"DIRECT_GRAM_SHARDS": 2}),
        (30, {}),
        (30, {"DIRECT_TERM_SHARDS": 2}),
    ],
    ids=["several shards", "gram summed once", "busy users spread", "through relays"],
)
def test_sharding_does_not_change_factors(
    history, monkeypatch, pairs_per_shard, limits
):
    *_, unsharded = islice(Factorization(history, SETTINGS).iterations(), 2)
    for name, limit in limits.items():
        monkeypatch.setattr(iterations, name, limit)
    factorization = Factorization(history, SETTINGS, pairs_per_shard)
    *_, sharded = islice(factorization.iterations(), 2)
    expected, actual = (
        DenseModel.of(step.users(), step.items, ROWS) for step in (unsharded, sharded)
    )
    assert factorization.shards > 2
    assert sharded.objective == pytest.approx(unsharded.objective, rel=1e-5)
    np.testing.assert_allclose(actual.x, expected.x, atol=1e-4)
    np.testing.assert_allclose(actual.y, expected.y, atol=1e-4)


def test_temporary_tables_from_earlier_iterations_are_deleted(spark, history):
    with temporary_tables(spark):
        scratch_dir = Path(new_scratch_path(spark)).parent
        steps = Factorization(history, SETTINGS).iterations()
        file_counts = [len(list(scratch_dir.rglob("part-*"))) for _ in islice(steps, 4)]
    assert file_counts[0] > 0 and file_counts[1:] == file_counts[:-1]


def test_iterations_do_not_shuffle_histories(spark, history, monkeypatch):
    plans = []
    original_materialize = iterations.materialize_measured

    def spy(state_df, **metrics):
        plans.append(state_df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(state_df, **metrics)

    monkeypatch.setattr(iterations, "materialize_measured", spy)
    with Factorization(history, SETTINGS, pairs_per_shard=100) as factorization:
        next(factorization.iterations())
    assert re.search(
        r"FlatMapCoGroupsInArrow(.*\n(?!.*Exchange))+.*InMemoryTableScan", plans[0]
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_recovers_synthetic_genre_preferences(spark):
    items_by_user = {
        f"{genre}{user_index}": " ".join(
            f"{genre}_{i}" for i in range(6) if i != user_index % 6
        )
        for genre in ("drama", "comedy")
        for user_index in range(12)
    }
    history_df = create_history_df(spark, watches(**items_by_user))
    recs_df = AlsModel.fit(
        history_df, AlsSettings(num_factors=2, iterations=8)
    ).recommend(history_df, 1)
    assert all(
        user[:5] == item[:5] for user, _, item, _ in collect_sorted_rows(recs_df)
    )


@pytest.mark.parametrize(("block_width", "k"), [(1000, 10), (4, 3), (16, 100)])
def test_recommendations_match_brute_force(
    model, like_a_cluster, monkeypatch, block_width, k
):
    monkeypatch.setattr(scoring, "ROWS_PER_TILE", 80)
    users_df = model.users.select("user_id", "factors", lit(k).alias("k"))
    seen_df = model.seen.select("user_id", "item_id")
    assert_same_rows(
        scoring.best_items(users_df, ItemIndex.of(model.items, block_width), seen_df),
        DenseModel.of(model.users, model.items, ROWS).lists(ROWS, k),
    )


def test_loaded_model_scores_match_fitted_model(spark, model, history, model_dir):
    assert_same_rows(
        load_model(spark, model_dir, "als").recommend(history), model.recommend(history)
    )


def test_recommend_excludes_newly_seen_items_and_unknown_users(spark, model, history):
    first, second = (
        row[2]
        for row in collect_sorted_rows(model.recommend(history, 2))
        if row[0] == "u3"
    )
    new_rows = [(user, first, START, 1.0, "watch") for user in ("u3", "stranger")]
    recs_df = model.recommend(create_history_df(spark, new_rows), 1)
    assert_same_rows(recs_df.drop("score"), [("u3", 1, second)])


def test_approximate_recommendations_return_k_unseen_items_with_high_recall(model):
    dense = DenseModel.of(model.users, model.items, ROWS)
    exact = dense.lists(ROWS, 10)
    approx = collect_sorted_rows(model.recommend_approximately(block_width=16))
    unseen_scores = {
        (user, item): score for user, _, item, score in dense.lists(ROWS, 1000)
    }
    cutoff_scores = {user: score for user, _, _, score in exact}
    hits = [
        unseen_scores[user, item] >= cutoff_scores[user] - 1e-9
        for user, _, item, _ in approx
    ]
    assert {row[:2] for row in approx} == {row[:2] for row in exact}
    assert sum(hits) >= 0.9 * len(hits)


@pytest.mark.parametrize(
    "rows", [[], [("a", "i1", START, 0.0, "rate"), ("b", "i2", START, None, "rate")]]
)
def test_fit_handles_data_without_positive_weights(spark, rows):
    history_df = create_history_df(spark, rows)
    model = AlsModel.fit(history_df, replace(SETTINGS, iterations=1))
    assert_same_rows(
        model.recommend(history_df),
        brute_force_recommendations(rows, lambda user, item: 0.0, 10),
    )


def test_rare_items_shuffle_vectors_per_user_not_per_pair(spark, monkeypatch):
    items_by_user = {
        f"u{n}": " ".join(f"i{(n * 31 + i) % 900}" for i in range(60))
        for n in range(50)
    }
    rows = watches(**items_by_user)
    shuffled_dfs = []
    original_meet = Factorization._meet

    def spy(*args):
        shuffled_dfs.append(original_meet(*args))
        return shuffled_dfs[-1]

    monkeypatch.setattr(Factorization, "_meet", spy)
    factorization = Factorization(
        create_history_df(spark, rows), AlsSettings(), pairs_per_shard=1000
    )
    step = next(factorization.iterations())
    assert shuffled_dfs[0].toArrow().nbytes < len(rows) * 32 * 4 / 8
    dense = DenseModel.of(step.users(), step.items, rows)
    expected_item_factors = DenseModel(
        dense.items, dense.users, dense.weights.T
    ).best_users()
    np.testing.assert_allclose(dense.y, expected_item_factors, atol=1e-5)


def test_vector_batches_and_partial_equations_give_same_item_factors(monkeypatch):
    monkeypatch.setattr(least_squares, "_VECTORS_PER_PACKET", 7)
    rng = np.random.default_rng(0)
    ids = [f"i{i:02}" for i in range(20)]
    user_idx, item_idx = np.nonzero(rng.random((90, 20)) < 0.4)
    weights = rng.integers(0, 4, len(user_idx)).astype(float)
    initial_factors = rng.normal(size=(20, 4))
    item_factors = pa.table(
        {"id": [*ids, None], "factors": [*initial_factors, initial_factors.ravel()]}
    )

    def solve_item_factors(solver_ids: np.ndarray) -> np.ndarray:
        columns = {
            "user_id": user_idx.astype(str),
            "item_id": np.take(ids, item_idx),
            "weight": weights,
        }
        pairs = pa.table(
            {**columns, "shard": np.int32(user_idx % 3), "solver": np.int32(solver_ids)}
        )
        shards = [
            least_squares.lay_out(pairs.filter(user_idx % 3 == shard))
            for shard in (2, 0, 1)
        ]
        user_shards = [
            shard.filter(shard["user_id"].is_valid())[::-1] for shard in shards
        ]
        terms = pa.concat_tables(
            least_squares.item_terms(shard, item_factors, 4, 0.05)
            for shard in user_shards
        )
        viewers = pa.concat_tables(shards).filter(pc.field("solver") == 0)
        viewers = viewers.rename_columns({"item_id": "id", "shard": "source"})
        items = least_squares.solve_items(viewers, terms[::-1], 4, 0.05).sort_by("id")[
            : len(ids)
        ]
        return np.column_stack(
            [items[name].to_pylist() for name in ("factors", "fit_loss")]
        )

    expected = solve_item_factors(np.full(len(item_idx), least_squares.NO_SOLVER))
    actual = solve_item_factors(np.where(item_idx < 5, least_squares.NO_SOLVER, 0))
    np.testing.assert_allclose(actual, expected, atol=1e-4)
