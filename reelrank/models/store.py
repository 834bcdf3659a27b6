"""Save and load models. Each is stored as a ``TableSet`` in ``<model_dir>/<name>/``."""

import logging
from collections.abc import Callable, Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelrank.functions.labels import MODEL_NAMES, validate_model_name
from reelrank.models.als import AlsModel
from reelrank.models.base import Recommender
from reelrank.models.item_item import ItemItemModel
from reelrank.models.popularity import PopularityModel
from reelrank.sources.reports import write_csv
from reelrank.sources.table_set import TableSet

MODEL_TYPES = {cls.name: cls for cls in (PopularityModel, ItemItemModel, AlsModel)}
MAX_INCREMENTS = 64

_PAIR_KEYS = ("user_id", "item_id")

logger = logging.getLogger(__name__)


def get_model_folder(
    spark: SparkSession, model_dir: str, name: str, replacing: bool = False
) -> TableSet:
    return TableSet(spark, f"{model_dir}/{validate_model_name(name)}", replacing)


def save_model(
    folder: TableSet,
    model: Recommender,
    train_seconds: float | Callable[[], float],
    num_interactions: int,
    **metadata,
) -> None:
    """Save a model and its metadata, overwriting any previous version.

    Pass a callable as ``train_seconds`` if the model is computed lazily during the write.
    """
    folder.reset(
        model.tables(),
        model_name=model.name,
        train_seconds=train_seconds,
        num_interactions=num_interactions,
        parameters=model.parameters(),
        **metadata,
    )
    if isinstance(model, PopularityModel):
        _export_ranking(folder)


def save_updated_ranking(folder: TableSet, model: PopularityModel, **metadata) -> None:
    """Replace the scores of a saved popularity model, keeping the rest of its metadata."""
    folder.commit(model.tables(), model_name=model.name, **metadata)
    _export_ranking(folder)


def save_increment(
    folder: TableSet, increment: ItemItemModel, new_history: DataFrame, **metadata
) -> None:
    """Append an increment to a saved item-item model, and its source events to the added history.

    Only the changes are written. After ``MAX_INCREMENTS``, the model is compacted by a full rewrite.
    """
    model = ItemItemModel.load(folder)
    new_history = new_history.select(*_PAIR_KEYS, "events")
    metadata = {
        "model_name": increment.name,
        "parameters": increment.parameters(),
        **metadata,
    }
    if len(folder.parts("stripes")) > MAX_INCREMENTS:
        history = load_added_history(folder).union(new_history).groupBy(*_PAIR_KEYS)
        history = history.agg(F.sum("events").alias("events"))
        folder.commit(
            {**model.plus(increment).tables(), "history": history}, **metadata
        )
    else:
        new_items = increment.catalog.filter(col("item") >= model.items)
        changes = {
            "catalog": new_items,
            "stripes": increment.stripes,
            "history": new_history,
        }
        folder.commit(append=changes, **metadata)


def load_added_history(folder: TableSet) -> DataFrame:
    """Load the events added to a saved item-item model since it was fitted."""
    return folder.read("history", "user_id string, item_id string, events bigint")


def load_model(spark: SparkSession, model_dir: str, name: str) -> Recommender:
    """Load a saved model. Raises an ``OSError`` if it is missing or its files are corrupt."""
    folder = get_model_folder(spark, model_dir, name)
    if "tables" not in folder.metadata:
        raise FileNotFoundError(f"No model is saved in {folder.path}")
    folder.verify()
    return MODEL_TYPES[name].load(folder)


def load_available_models(
    spark: SparkSession, model_dir: str, names: Iterable[str] = MODEL_NAMES
) -> dict[str, Recommender]:
    """Load models keyed by name, skipping any that fail to load so that serving can continue."""
    models = {}
    for name in names:
        try:
            models[name] = load_model(spark, model_dir, name)
        except (
            OSError,
            ValueError,
            TypeError,
            KeyError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            logger.warning("Continuing without the %s model: %s", name, error)
    return models


def _export_ranking(folder: TableSet) -> None:
    write_csv(PopularityModel.load(folder).ranking, f"{folder.path}/top_items.csv")
