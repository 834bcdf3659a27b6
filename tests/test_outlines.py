"""Evaluation avoids materializing all item pairs and shuffling an item ID per event."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelrank.jobs.training import fit_models
from reelrank.models.item_item import ItemItemModel, cooccurrence, scoring
from reelrank.operators import interactions
from reelrank.operators.unseen import get_top_k_unseen
from reelrank.scratch import materialize, new_scratch_path, temporary_tables
from tests.helpers import assert_same_rows
from tests.samples import (
    brute_force_item_item_recommendations,
    brute_force_similarities,
    create_history_df,
    random_interactions,
    watches,
)
from tests.shuffles import generate_events_with_long_ids, measure_shuffle_bytes


def test_fit_models_materializes_similarities_only_for_first_block(spark):
    items_by_user = {
        f"u{n}": " ".join(f"i{n * 30 + i}" for i in range(40)) for n in range(20)
    }
    rows = watches(**items_by_user)
    with temporary_tables(spark):
        model = fit_models(create_history_df(spark, rows), ["item_item"])["item_item"]
        scratch_tables = map(
            pq.read_table, Path(new_scratch_path(spark)).parent.rglob("part-*.parquet")
        )
        stored_rows = [row for table in scratch_tables for row in table.to_pylist()]
        assert {row["block"] for row in stored_rows if row.get("similarities")} == {0}
        expected = [
            (*pair, value) for pair, value in brute_force_similarities(rows).items()
        ]
        assert_same_rows(model.similarities(), expected)


@pytest.mark.parametrize(("seed", "longest_history"), [(1, 12), (2, 100)])
def test_outlined_model_recommendations_match_brute_force(
    spark, monkeypatch, seed, longest_history
):
    monkeypatch.setattr("reelrank.models.item_item.model.WHOLE_PAIRS_PER_ROW", 0)
    monkeypatch.setattr(scoring, "DENSE_CELLS_PER_TILE", 8 * longest_history)
    monkeypatch.setattr(cooccurrence, "PRODUCTS_PER_TASK", 1_000)
    rows = random_interactions(seed)
    history = create_history_df(spark, rows)
    recommendations = ItemItemModel.fit(history, 8, outlined=True).recommend(history, 5)
    assert_same_rows(recommendations, brute_force_item_item_recommendations(rows, 5))


def test_recomputes_only_requested_stripes(spark):
    pairs_expr = "stack(5, 'a', 0, 'a', 1, 'a', 5, 'b', 1, 'c', 3) AS (owner, item)"
    entries = spark.range(1).selectExpr(pairs_expr, "2L AS left", "3L AS right")
    requested_df = spark.range(1).selectExpr(
        "explode(array(1, 3)) AS item", "2 AS block"
    )
    stripes = cooccurrence.some_stripes(entries, 6, 2, requested_df, requested_df)
    assert [tuple(row) for row in stripes.collect()] == [(1, 2, [1], [6.0], 6.0)]


def test_position_lookup_does_not_shuffle_seen_item_ids(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    seen_df = generate_events_with_long_ids(spark)
    ranking = spark.range(50).selectExpr(
        "sha2(string(id), 512) AS item_id", "id + 1 AS position"
    )
    recommendations = get_top_k_unseen(
        spark.range(1).selectExpr("'0' AS user_id", "3 AS k"), seen_df, ranking
    )
    assert measure_shuffle_bytes(recommendations, "dataSize") < seen_df.count() * 128


def test_bucketed_check_detects_heavy_users(spark):
    events = spark.range(2_000).selectExpr(
        "if(id <= 100, 'busy', string(id)) AS user_id"
    )
    assert interactions.may_have_heavy_users(events, 2_000, 100)
    assert not interactions.may_have_heavy_users(
        events.filter("user_id != 'busy'"), 2_000, 100
    )
