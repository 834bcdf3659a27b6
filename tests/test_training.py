"""Tests for saving, updating and registering models, and the related commands."""

import json
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from reelrank import schemas
from reelrank.jobs import training
from reelrank.models.als import AlsModel
from reelrank.models.store import load_model
from reelrank.sources.registry import ModelRegistry
from reelrank.sources.tables import create_small_df
from tests.helpers import assert_same_rows, at, read_report
from tests.samples import (
    EVENTS_SCHEMA,
    START,
    brute_force_similarities,
    create_interactions_df,
    watches,
)

ROOT = Path(__file__).parents[1]
STORED_INTERACTIONS = watches(a="i1 i1 i2", b="i1 i3")
MONDAY_EVENTS = [
    ("watch", date(2026, 3, 16), "a", "new", None, "2026-03-16"),
    ("watch", date(2026, 3, 16), "a", "lost", None, "junk"),
    ("rate", date(2026, 3, 16), "c", "i3", -1.0, "2026-03-16"),
]
TUESDAY_EVENTS = [("rate", date(2026, 3, 17), "a", "i3", 4.5, "2026-03-17")]


def metadata(folder, model_name) -> dict:
    return json.loads((folder / model_name / "metadata.json").read_text())


def test_retraining_overwrites_saved_model(spark, tmp_path):
    training.train_models(
        create_interactions_df(spark, watches(z="gone")), str(tmp_path), ["popularity"]
    )
    rows = [*STORED_INTERACTIONS, ("c", "unrated", START, None, "rate")]
    training.train_models(
        create_interactions_df(spark, rows), str(tmp_path), ["popularity"]
    )
    expected_ranking = [
        ("i1", 3.0, 1),
        ("i2", 1.0, 2),
        ("i3", 1.0, 3),
        ("unrated", 0.0, 4),
    ]
    assert_same_rows(
        load_model(spark, str(tmp_path), "popularity").ranking, expected_ranking
    )
    exported_rows = read_report(tmp_path / "popularity" / "top_items.csv")
    assert [tuple(row.values()) for row in exported_rows] == [
        tuple(map(str, row)) for row in expected_ranking
    ]
    saved_metadata = metadata(tmp_path, "popularity")
    assert (saved_metadata["model_name"], saved_metadata["num_interactions"]) == (
        "popularity",
        6,
    )
    assert saved_metadata["train_seconds"] > 0


def test_training_recovers_from_corrupt_model_metadata(spark, tmp_path):
    (tmp_path / "popularity").mkdir()
    # The metadata JSON is deliberately truncated.
    (tmp_path / "popularity" / "metadata.json").write_text('{"model_na')
    training.train_models(
        create_interactions_df(spark, STORED_INTERACTIONS),
        str(tmp_path),
        ["popularity"],
    )
    assert load_model(spark, str(tmp_path), "popularity").ranking.count() == 3


def test_popularity_update_is_idempotent_per_snapshot_date(spark, tmp_path):
    training.train_models(
        create_interactions_df(spark, STORED_INTERACTIONS),
        str(tmp_path),
        ["popularity"],
    )
    assert_same_rows(
        training.update_popularity(
            str(tmp_path), create_small_df(spark, MONDAY_EVENTS, EVENTS_SCHEMA)
        ),
        [
            ("i1", 3.0, 3.0, "kept", 1),
            ("i2", 1.0, 1.0, "kept", 2),
            ("i3", 1.0, 1.0, "updated", 3),
            ("new", None, 1.0, "inserted", 4),
        ],
    )
    for _ in range(2):
        training.update_popularity(
            str(tmp_path),
            create_small_df(spark, MONDAY_EVENTS + TUESDAY_EVENTS, EVENTS_SCHEMA),
        )
    expected = [("i3", 5.5, 1), ("i1", 3.0, 2), ("i2", 1.0, 3), ("new", 1.0, 4)]
    assert_same_rows(load_model(spark, str(tmp_path), "popularity").ranking, expected)
    assert metadata(tmp_path, "popularity")["num_interactions"] == 8
    with pytest.raises(ValueError, match="rate/2026-03-17"):
        training.update_popularity(
            str(tmp_path), create_small_df(spark, TUESDAY_EVENTS * 2, EVENTS_SCHEMA)
        )


def test_incremental_item_item_updates_match_full_recompute(spark, tmp_path):
    stored_df = create_interactions_df(spark, STORED_INTERACTIONS)
    training.train_models(stored_df, str(tmp_path), ["item_item"])
    change_counts = [
        training.update_item_item(
            str(tmp_path), stored_df, create_small_df(spark, events, EVENTS_SCHEMA)
        ).count()
        for events in (MONDAY_EVENTS, MONDAY_EVENTS + TUESDAY_EVENTS, TUESDAY_EVENTS)
    ]
    expected = brute_force_similarities(
        STORED_INTERACTIONS + watches(a="new i3", c="i3")
    )
    model = load_model(spark, str(tmp_path), "item_item")
    assert change_counts == [4, 6, 0]
    assert_same_rows(
        model.similarities(), [(*pair, value) for pair, value in expected.items()]
    )
    assert_same_rows(
        model.catalog.select("item_id"), [("i1",), ("i2",), ("i3",), ("new",)]
    )


def test_interrupted_retraining_keeps_previous_version_as_latest(
    spark, tmp_path, monkeypatch
):
    registry = ModelRegistry(spark, str(tmp_path))
    stored_df = create_interactions_df(spark, STORED_INTERACTIONS)
    previous_record = ("v1", at("2025-04-01"), "abc", "7", ["als"])
    registry.register(
        create_small_df(spark, [previous_record], schemas.VERSIONS_SCHEMA)
    )

    def interrupt_fit(history):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AlsModel, "fit", interrupt_fit)
        training.retrain(stored_df, registry, at("2025-04-02 06:00"))
    assert registry.latest_version() == "v1"

    for _ in range(2):
        version = training.retrain(
            stored_df, registry, at("2025-04-02 06:00"), "def", "8"
        )
    new_record = (
        version,
        at("2025-04-02 06:00"),
        "def",
        "8",
        ["popularity", "item_item", "als"],
    )
    assert registry.latest_version() == version == "v20250402060000"
    assert_same_rows(
        registry.versions(), [(*previous_record, None, False), (*new_record, 5, True)]
    )
    assert load_model(spark, registry.model_dir(version), "als").users.count() == 2
