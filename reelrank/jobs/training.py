"""Fit, save, update and register models."""

import time
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, zeroifnull

from reelrank.functions.labels import MODEL_NAMES
from reelrank.models.base import Recommender
from reelrank.models.item_item import ItemItemModel
from reelrank.models.store import (
    MODEL_TYPES,
    load_added_history,
    load_model,
    get_model_folder,
    save_increment,
    save_model,
    save_updated_ranking,
)
from reelrank.operators.interactions import (
    build_interactions,
    apply_with_encoded_item_ids,
    cluster_by_item,
    to_history,
)
from reelrank.scratch import materialize_measured
from reelrank.session import run_concurrently
from reelrank.sources.registry import ModelRegistry
from reelrank.sources.table_set import TableSet


def materialize_history(
    interactions: DataFrame, read_once: bool = False
) -> tuple[DataFrame, int]:
    """Materialize the interaction history for reuse and return it with the interaction count.

    Use ``read_once`` when the interactions are expensive to compute; it requires a larger shuffle.
    """
    history = (
        to_history(interactions)
        if read_once
        else apply_with_encoded_item_ids(interactions, to_history)
    )
    history, metrics = materialize_measured(
        cluster_by_item(history), events=zeroifnull(F.sum("events"))
    )
    return history, metrics["events"]


def fit_models(
    history: DataFrame, names: Iterable[str] = MODEL_NAMES
) -> dict[str, Recommender]:
    """Fit models concurrently on the same history, for generating recommendations without saving."""
    options = {ItemItemModel.name: {"outlined": True}}
    fit_tasks = [
        partial(MODEL_TYPES[name].fit, history, **options.get(name, {}))
        for name in names
    ]
    return {
        model.name: model for model in run_concurrently(history.sparkSession, fit_tasks)
    }


def train_models(
    interactions: DataFrame, model_dir: str, names: Iterable[str] = MODEL_NAMES
) -> dict[str, Recommender]:
    """Fit models on all interactions, save each with its metadata, and return the reloaded models.

    Each model's ``train_seconds`` includes the shared scan and aggregation.
    """
    spark, names, start_time = (
        interactions.sparkSession,
        list(names),
        time.perf_counter(),
    )
    if names == ["popularity"]:
        # Popularity ignores users, so a constant user id reduces the history to one row per item.
        interactions = interactions.withColumn("user_id", lit(""))
    history, num_events = materialize_history(interactions)

    def elapsed() -> float:
        return time.perf_counter() - start_time

    def train(name: str) -> Recommender:
        folder = get_model_folder(spark, model_dir, name, replacing=True)
        if name == ItemItemModel.name:
            # Similarities are larger than the history, so write them directly to the model folder.
            save_model(
                folder, ItemItemModel.fit(history, lazily=True), elapsed, num_events
            )
        else:
            save_model(folder, MODEL_TYPES[name].fit(history), elapsed(), num_events)
        return MODEL_TYPES[name].load(folder)

    return dict(
        zip(names, run_concurrently(spark, [partial(train, name) for name in names]))
    )


def update_popularity(model_dir: str, events: DataFrame) -> DataFrame:
    """Incrementally update the popularity model with complete daily snapshots of raw ``events``.

    Returns the new ranking with each item's ``old_score`` and ``outcome``.
    """
    spark = events.sparkSession
    folder = get_model_folder(spark, model_dir, "popularity")
    new_history, metadata = _get_unapplied_history(folder, events)
    model = load_model(spark, model_dir, "popularity").updated(new_history)
    if metadata:
        save_updated_ranking(folder, model, **metadata)
    return model.ranking


def update_item_item(
    model_dir: str, interactions: DataFrame, events: DataFrame
) -> DataFrame:
    """Incrementally update the item-item model with complete daily snapshots of raw ``events``.

    ``interactions`` is the data the model was fitted on. Returns the item pairs that changed.
    """
    spark = events.sparkSession
    folder = get_model_folder(spark, model_dir, "item_item")
    model: ItemItemModel = load_model(spark, model_dir, "item_item")
    new_history, metadata = _get_unapplied_history(folder, events)
    history = (
        to_history(interactions).drop("weight").unionByName(load_added_history(folder))
    )
    increment = model.increment(history, new_history)
    if metadata:
        save_increment(folder, increment, new_history, **metadata)
    return model.changed_similarities(increment)


def retrain(
    interactions: DataFrame,
    registry: ModelRegistry,
    trained_at: datetime,
    git_sha: str = "unknown",
    run_id: str = "1",
) -> str:
    """Train all models as a new registry version and return the version id.

    The version is registered only after all its models are saved, so an interrupted run leaves the
    previous version active. A naive ``trained_at`` is interpreted as UTC.
    """
    trained_at = (
        trained_at.astimezone(UTC)
        if trained_at.tzinfo
        else trained_at.replace(tzinfo=UTC)
    )
    version_id = f"v{trained_at:%Y%m%d%H%M%S}"
    model_dir = registry.model_dir(version_id)
    models = train_models(interactions, model_dir)
    metadata = get_model_folder(registry.spark, model_dir, "popularity").metadata
    record = {
        "version_id": version_id,
        "trained_at": trained_at,
        "git_sha": git_sha,
        "run_id": run_id,
        "models": list(models),
        "num_interactions": metadata["num_interactions"],
    }
    columns = [lit(value).alias(name) for name, value in record.items()]
    registry.register(registry.spark.range(1, numPartitions=1).select(*columns))
    return version_id


def _get_unapplied_history(
    folder: TableSet, events: DataFrame
) -> tuple[DataFrame, dict]:
    """Return the history from snapshots not yet applied to a model, and the metadata to save.

    The model's metadata tracks the row count of each applied daily snapshot. A replayed snapshot is
    skipped. A changed row count raises ``ValueError``, since applied events cannot be rolled back.
    """
    snapshot_key = concat_ws("/", "event_type", "snapshot_date")
    applied = folder.metadata.get("applied_snapshots", {})
    incoming = dict(events.groupBy(snapshot_key).count().collect())
    if changed := sorted(
        key for key, count in incoming.items() if applied.get(key, count) != count
    ):
        raise ValueError(
            f"Snapshots changed after they were applied, so retrain: {changed}"
        )
    new_history, num_added = materialize_history(
        build_interactions(events.filter(~snapshot_key.isin(list(applied))))
    )
    if incoming.keys() <= applied.keys():
        return new_history, {}
    return new_history, {
        "num_interactions": folder.metadata.get("num_interactions", 0) + num_added,
        "applied_snapshots": {**applied, **incoming},
    }
