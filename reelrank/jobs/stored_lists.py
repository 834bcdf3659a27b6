"""Store and refresh precomputed recommendation lists for all users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_except, coalesce, col, count_if, when

from reelrank.jobs.prepare import read_interactions
from reelrank.jobs.training import materialize_history
from reelrank.models.base import DEFAULT_K
from reelrank.models.item_item import ItemItemModel
from reelrank.models.lists import to_stretches, whole_list
from reelrank.operators.interactions import build_interactions
from reelrank.scratch import materialize_measured
from reelrank.sources.snapshots import SnapshotFolders
from reelrank.sources.table_set import TableSet

LISTS_SCHEMA = "user_id string, items array<string>"
CHANGES_SCHEMA = (
    "user_id string, list_change string, items array<string>, "
    "added array<string>, dropped array<string>"
)


def store_lists(interactions: DataFrame, lists_dir: str, k: int = DEFAULT_K) -> None:
    """Initialize the table with each user's item-item recommendations.

    Users who have seen every item get an empty list.
    """
    TableSet(interactions.sparkSession, lists_dir).reset(
        {"lists": _lists_of(interactions, k)}
    )


def read_lists(spark: SparkSession, lists_dir: str) -> DataFrame:
    return TableSet(spark, lists_dir).read("lists", LISTS_SCHEMA)


def refresh_lists(
    spark: SparkSession,
    interactions_path: str,
    snapshots_dir: str,
    lists_dir: str,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Retrain on the interactions and all snapshots, update the stored lists and report changes.

    All users are rescored, because a list also depends on other users' events. The report marks
    each list as ``new``, ``changed`` or ``same``, and is committed atomically with the lists.
    """
    new_events = build_interactions(SnapshotFolders(spark, snapshots_dir).read())
    new_lists = _lists_of(
        read_interactions(spark, interactions_path).unionByName(new_events), k
    )
    tables = TableSet(spark, lists_dir)
    joined = new_lists.join(
        tables.read("lists", LISTS_SCHEMA).toDF("user_id", "old"), "user_id", "full"
    )
    items = coalesce("items", "old")
    old_items = coalesce("old", array())
    change_type = (
        when(col("old").isNull(), "new")
        .when(items == old_items, "same")
        .otherwise("changed")
    )
    report, metrics = materialize_measured(
        joined.select(
            "user_id",
            change_type.alias("list_change"),
            items.alias("items"),
            array_except(items, old_items).alias("added"),
            array_except(old_items, items).alias("dropped"),
        ),
        changes=count_if(col("list_change") != "same"),
    )
    updates = {"lists": report.select("user_id", "items")} if metrics["changes"] else {}
    tables.commit({**updates, "changes": report})
    return tables.read("changes", CHANGES_SCHEMA)


def _lists_of(interactions: DataFrame, k: int) -> DataFrame:
    history, _ = materialize_history(interactions)
    chunks = to_stretches(ItemItemModel.fit(history).recommend(history, k), "user_id")
    all_users = chunks.unionByName(
        history.select("user_id").distinct(), allowMissingColumns=True
    )
    return (
        all_users.repartition("user_id")
        .groupBy("user_id")
        .agg(whole_list().alias("items"))
    )
