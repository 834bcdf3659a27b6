"""Tests for the intermediate state written between ALS iterations."""

from itertools import islice
from pathlib import Path

import pyarrow.parquet as pq

from reelrank.models.als import AlsSettings, iterations
from reelrank.models.als.iterations import Factorization
from reelrank.scratch import new_scratch_path, temporary_tables


def test_state_does_not_store_shard_lists_per_item(spark, monkeypatch):
    pair_exprs = (
        "string(id div 10) AS user_id",
        "string(id % 30) AS item_id",
        "1D AS weight",
    )
    monkeypatch.setattr(iterations, "shard_count", lambda *args: 4)
    with temporary_tables(spark):
        factorization = Factorization(
            spark.range(600).selectExpr(*pair_exprs), AlsSettings(num_factors=2)
        )
        first_step, second_step = islice(factorization.iterations(), 2)
        assert (
            second_step.objective < first_step.objective
            and second_step.items.count() == 30
        )
        scratch_tables = map(
            pq.read_table, Path(new_scratch_path(spark)).parent.rglob("part-*.parquet")
        )
        state_rows = [
            row
            for table in scratch_tables
            for row in table.to_pylist()
            if "fit_loss" in row
        ]
    assert state_rows and not any(row["shards"] for row in state_rows)
