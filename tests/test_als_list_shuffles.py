"""Tests for the shuffle size of seen user-item pairs during ALS top-k search."""

import pytest

from reelrank.models import search
from reelrank.models.als import scoring
from reelrank.models.als.item_index import ItemIndex
from reelrank.scratch import materialize
from tests.shuffles import generate_events_with_long_ids, measure_shuffle_bytes

FACTORS_EXPR = (
    "transform(sequence(1, 4), factor -> float(hash(id, factor) / 1e9)) AS factors"
)


@pytest.mark.parametrize("block_width", [50, 10])
def test_item_ids_are_not_shuffled_per_seen_pair(
    spark, configure, monkeypatch, block_width
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    seen_df = generate_events_with_long_ids(spark).select("user_id", "item_id")
    users_df = spark.range(100).selectExpr(
        "string(id) AS user_id", "3 AS k", FACTORS_EXPR
    )
    items_df = spark.range(50).selectExpr(
        "sha2(string(id), 512) AS item_id", FACTORS_EXPR
    )
    shuffle_sizes = []
    original_complete_lists = search.complete_lists

    def spy(head_recs_df, *args):
        shuffle_sizes.append(measure_shuffle_bytes(head_recs_df, "dataSize"))
        return original_complete_lists(head_recs_df, *args)

    monkeypatch.setattr(search, "complete_lists", spy)
    recs_df = materialize(
        scoring.best_items(users_df, ItemIndex.of(items_df, block_width), seen_df)
    )
    assert shuffle_sizes[0] < seen_df.count() * 128
    assert (
        recs_df.join(seen_df, ["user_id", "item_id"], "anti").count()
        == recs_df.count()
        == 300
    )
