"""Tests for the tables that training writes to the shared scratch directory."""

from pathlib import Path

import pyarrow.parquet as pq

from reelrank.jobs.training import materialize_history, train_models
from reelrank.models.store import get_model_folder
from reelrank.scratch import new_scratch_path, temporary_tables
from tests.helpers import assert_same_rows
from tests.samples import (
    brute_force_similarities,
    create_interactions_df,
    random_interactions,
)


def test_similarities_are_written_only_to_model_folder(spark, tmp_path):
    rows = random_interactions(1)
    with temporary_tables(spark):
        models = train_models(
            create_interactions_df(spark, rows), str(tmp_path), ["item_item"]
        )
        scratch_files = Path(new_scratch_path(spark)).parent.rglob("part-*.parquet")
        columns = {
            name for file in scratch_files for name in pq.read_schema(file).names
        }
    assert "user_id" in columns and "similarities" not in columns
    expected = [
        (*pair, value) for pair, value in brute_force_similarities(rows).items()
    ]
    assert_same_rows(models["item_item"].similarities(), expected)
    assert (
        get_model_folder(spark, str(tmp_path), "item_item").metadata["train_seconds"]
        > 0
    )


def assert_files_sorted_by_item(history):
    assert history.inputFiles()
    for file in history.inputFiles():
        item_ids = pq.read_table(file)["item_id"].to_pylist()
        assert item_ids == sorted(item_ids)


def test_materialized_history_files_are_sorted_by_item(spark):
    assert_files_sorted_by_item(
        materialize_history(create_interactions_df(spark, random_interactions(2)))[0]
    )
