"""Tests for which co-occurrence matrix rows are shuffled and which are computed in one task."""

import pytest

from reelrank.models.item_item import ItemItemModel, cooccurrence
from reelrank.scratch import materialize
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.samples import brute_force_similarities, create_history_df, watches
from tests.shuffles import measure_shuffle_bytes


@pytest.mark.parametrize(
    ("per_task", "shuffled_items"), [(1_000_000, set()), (1_000, {(0,)})]
)
def test_only_hot_items_shuffle_partial_sums(
    spark, monkeypatch, per_task, shuffled_items
):
    rows = watches(**{f"u{n}": f"hit i{n} i{n} i{n + 1} i{n + 7}" for n in range(60)})
    captured_items = set()
    original_add_stripes = cooccurrence.add_stripes

    def spy(stripes_df, *args):
        captured_items.update(collect_sorted_rows(stripes_df.select("item")))
        return original_add_stripes(stripes_df, *args)

    monkeypatch.setattr(cooccurrence, "add_stripes", spy)
    monkeypatch.setattr(cooccurrence, "PRODUCTS_PER_TASK", per_task)
    model = ItemItemModel.fit(create_history_df(spark, rows), 8)
    assert captured_items == shuffled_items
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force_similarities(rows).items()
    ]
    assert_same_rows(model.similarities(), expected)


def test_larger_workload_does_not_replicate_histories_to_more_tasks(spark, monkeypatch):
    items_by_user = {
        f"u{n}": " ".join(f"i{(n * 7 + i) % 120}" for i in range(50)) for n in range(30)
    }
    rows = watches(**items_by_user)
    num_cores = max(spark.sparkContext.defaultParallelism, 2)
    monkeypatch.setattr(cooccurrence, "shard_count", lambda *args: 3 * num_cores)
    model = ItemItemModel.fit(create_history_df(spark, rows), 8)
    assert len(model.stripes.inputFiles()) <= num_cores
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force_similarities(rows).items()
    ]
    assert_same_rows(model.similarities(), expected)


def test_item_indexing_does_not_shuffle_histories(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    history_df = materialize(create_history_df(spark, watches(a="i1 i2", b="i1 i3")))
    shuffle_sizes = []

    def spy(entries_df, *args):
        shuffle_sizes.append(measure_shuffle_bytes(entries_df))
        return cooccurrence.sum_of_products(entries_df, *args)

    monkeypatch.setattr("reelrank.models.item_item.model.sum_of_products", spy)
    assert ItemItemModel.fit(history_df).similarities().count() == 4
    assert shuffle_sizes == [0]
