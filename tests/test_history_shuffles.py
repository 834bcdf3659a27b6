"""Tests that ALS preprocessing does not shuffle an item ID per event or user-item pair."""

from reelrank.jobs import training
from reelrank.models.als import AlsSettings, iterations
from reelrank.operators import interactions
from reelrank.scratch import materialize, materialize_measured
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.shuffles import generate_events_with_long_ids, measure_shuffle_bytes


def test_history_is_aggregated_by_item_index(spark, monkeypatch):
    events_df = generate_events_with_long_ids(spark)
    shuffle_sizes = []

    def spy(df, **metrics):
        shuffle_sizes.append(measure_shuffle_bytes(df, "dataSize"))
        return materialize_measured(df, **metrics)

    monkeypatch.setattr(training, "materialize_measured", spy)
    monkeypatch.setattr(interactions, "FEWEST_NUMBERED_ROWS", 0, raising=False)
    (history_df, count), expected_df = training.materialize_history(
        events_df
    ), interactions.to_history(events_df)
    assert shuffle_sizes[0] < measure_shuffle_bytes(expected_df, "dataSize") / 3
    assert count == 3_000
    assert_same_rows(history_df, collect_sorted_rows(expected_df))


def test_pairs_are_shuffled_to_shards_once_using_item_indices(spark, monkeypatch):
    history_df = materialize(
        interactions.to_history(generate_events_with_long_ids(spark)).dropna()
    )
    shuffle_sizes, layouts = [], []

    def spy(df):
        shuffle_sizes.append(measure_shuffle_bytes(df, "dataSize"))
        layouts.append(materialize(df))
        return layouts[-1]

    monkeypatch.setattr(iterations, "materialize", spy)
    for min_rows in (10**9, 0):
        monkeypatch.setattr(
            interactions, "FEWEST_NUMBERED_ROWS", min_rows, raising=False
        )
        iterations.Factorization(history_df, AlsSettings(), pairs_per_shard=1_000)
    assert shuffle_sizes[1] < shuffle_sizes[0] / 3
    assert (
        layouts[0].count() == layouts[1].count()
        and layouts[0].exceptAll(layouts[1]).isEmpty()
    )
