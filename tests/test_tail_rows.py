"""Tests for similarities to the catalog's tail blocks, which only some users need."""

from reelrank.models import search
from reelrank.models.item_item import ItemItemModel
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.samples import (
    brute_force_item_item_recommendations,
    create_history_df,
    watches,
)


def test_tail_blocks_encode_small_counts_as_single_bytes(spark, monkeypatch):
    rows = watches(**{f"u{n}": f"i{n % 30} i{n % 7} i{n % 11}" for n in range(60)})
    history = create_history_df(spark, rows)
    captured_dfs = []
    original_score = search.Tiles.score

    def spy(tiles, model_df, *args):
        captured_dfs.append(model_df)
        return original_score(tiles, model_df, *args)

    monkeypatch.setattr(search.Tiles, "score", spy)
    recommendations = ItemItemModel.fit(history, 8).recommend(history, 5)
    assert_same_rows(recommendations, brute_force_item_item_recommendations(rows, 5))
    tail_blocks = captured_dfs[-1].filter("block > 0 AND item_id IS NULL")
    assert "similarities" not in tail_blocks.columns
    assert set(collect_sorted_rows(tail_blocks.selectExpr("length(cells)"))) == {(8,)}
