"""A fitted item-item model."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    lit,
    row_number,
    sort_array,
    zeroifnull,
)

from reelrank.models.base import DEFAULT_K, resolve_target_users
from reelrank.models.item_item.cooccurrence import (
    STRIPES_SCHEMA,
    add_stripes,
    build_stripe_outline,
    some_stripes,
    sum_of_products,
)
from reelrank.models.item_item.scoring import StripeScorer
from reelrank.operators.ordering import with_global_row_number
from reelrank.scratch import materialize, materialize_with_count
from reelrank.session import ID_BYTES, broadcast_if_small
from reelrank.sources.table_set import TableSet

CATALOG_SCHEMA = "item_id string, item int"

BLOCK_WIDTH = 512
# Materialize full stripes up to this many item pairs per history row; an outline saves too little.
WHOLE_PAIRS_PER_ROW = 8


@dataclass(frozen=True)
class ItemItemModel:
    """Item-item model with a zero-based item index (``catalog``) and similarities (``stripes``).

    The most watched items are indexed first, since they have the highest similarities. Updates are
    stored as additional stripes, so multiple stripes for the same item and block are summed.
    """

    name: ClassVar[str] = "item_item"
    catalog: DataFrame
    stripes: DataFrame
    items: int
    block_width: int = BLOCK_WIDTH
    has_updates: bool = False
    scorer: StripeScorer | None = None

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        block_width: int = BLOCK_WIDTH,
        lazily: bool = False,
        outlined: bool = False,
    ) -> ItemItemModel:
        """Fit the model on an interaction history.

        With ``lazily``, stripes are recomputed on each use, so use it only when saving the model.

        Use ``outlined`` when generating recommendations. For a large catalog the stripes are larger
        than the history, and a search reads few beyond block 0. All stripes are computed, but only
        their outline (block 0 and the other blocks' peaks) is materialized, and the model's
        ``scorer`` recomputes the rest on demand. The recommendations are identical.
        """
        catalog, num_items = _build_item_catalog(history, 0)
        entries = _with_item_index(history, catalog, num_items).selectExpr(
            "user_id AS owner", "item", "events AS left", "events AS right"
        )
        stripes = sum_of_products(entries, num_items, block_width)
        if (
            outlined
            and num_items > block_width
            and num_items**2 > WHOLE_PAIRS_PER_ROW * history.count()
        ):
            outline = materialize(build_stripe_outline(stripes))
            recompute_stripes = partial(some_stripes, entries, num_items, block_width)
            scorer = StripeScorer(
                catalog, outline, num_items, block_width, remake=recompute_stripes
            )
            return cls(catalog, stripes, num_items, block_width, scorer=scorer)
        return cls(
            catalog, stripes if lazily else materialize(stripes), num_items, block_width
        )

    @classmethod
    def from_similarities(cls, pairs: DataFrame) -> ItemItemModel:
        """Build a model from ``item_id, other_item_id, similarity``, with no negative values."""
        item_weights = pairs.selectExpr(
            "explode(array(item_id, other_item_id)) item_id", "similarity events"
        )
        catalog, num_items = _build_item_catalog(item_weights, 0)
        other_items = catalog.selectExpr("item_id AS other_item_id", "item AS other")
        indexed_pairs = pairs.join(catalog, "item_id").join(
            other_items, "other_item_id"
        )
        stripes = indexed_pairs.filter("similarity > 0 AND item != other").selectExpr(
            "item",
            f"int(other div {BLOCK_WIDTH}) AS block",
            f"array(other % {BLOCK_WIDTH}) AS slots",
            "array(double(similarity)) AS similarities",
        )
        return cls(
            catalog,
            materialize(add_stripes(stripes, num_items, BLOCK_WIDTH)),
            num_items,
        )

    @classmethod
    def load(cls, table_set: TableSet) -> ItemItemModel:
        return cls(
            table_set.read("catalog", CATALOG_SCHEMA),
            table_set.read("stripes", STRIPES_SCHEMA),
            has_updates=len(table_set.parts("stripes")) > 1,
            **table_set.metadata.get("parameters", {"items": 0}),
        )

    def parameters(self) -> dict:
        return {"items": self.items, "block_width": self.block_width}

    def tables(self) -> dict[str, DataFrame]:
        return {"catalog": self.catalog, "stripes": self.compacted().stripes}

    def increment(self, history: DataFrame, new_history: DataFrame) -> ItemItemModel:
        """Compute the delta to a model of ``history``, processing only users with new events."""
        affected_history = history.join(
            new_history.select("user_id").distinct(), "user_id", "semi"
        )
        return self.increment_by(
            affected_history.selectExpr(
                "user_id", "item_id", "events AS old", "0L AS new"
            ).union(
                new_history.selectExpr(
                    "user_id", "item_id", "0L AS old", "events AS new"
                )
            )
        )

    def increment_by(self, changes: DataFrame) -> ItemItemModel:
        """Compute an extended catalog and delta stripes from ``old`` and ``new`` event counts.

        A user with old counts ``o`` and new counts ``d`` adds ``outer(d, o + d) + outer(o, d)``, so
        pairs of old events are not recomputed.
        """
        new_events = changes.filter("new > 0").selectExpr("item_id", "new AS events")
        new_items, num_added = _build_item_catalog(
            new_events.join(self.catalog, "item_id", "anti"), self.items
        )
        catalog = self.catalog.unionByName(new_items)
        num_items = self.items + num_added
        counts = changes.groupBy("user_id", "item_id").agg(
            F.sum("old").alias("old"), F.sum("new").alias("new")
        )
        entries = materialize(
            counts.join(catalog, "item_id").drop("item_id")
        ).selectExpr(
            "item",
            """stack(2, 'new:' || user_id, new, old + new, 'old:' || user_id, old, new)
               AS (owner, left, right)""",
        )
        stripes = materialize(sum_of_products(entries, num_items, self.block_width))
        return ItemItemModel(catalog, stripes, num_items, self.block_width)

    def plus(self, increment: ItemItemModel) -> ItemItemModel:
        """Return the model with ``increment`` applied."""
        stripes = self.stripes.unionByName(increment.stripes)
        return replace(increment, stripes=stripes, has_updates=True)

    def compacted(self) -> ItemItemModel:
        """Return an equivalent model with one stripe per item and block."""
        if not self.has_updates:
            return self
        stripes = add_stripes(self.stripes, self.items, self.block_width)
        return replace(self, stripes=stripes, has_updates=False)

    def similarities(self) -> DataFrame:
        """Return ``item_id, other_item_id, similarity`` for each ordered pair sharing a user."""
        return self._pairs(self.compacted().stripes)

    def changed_similarities(self, increment: ItemItemModel) -> DataFrame:
        """Return the pairs changed by ``increment``, with ``old_similarity`` and ``similarity``."""
        old_stripes = self.compacted().stripes.selectExpr(
            "item", "block", "slots AS old_slots", "similarities AS old_values"
        )
        old_similarity_sql = (
            "coalesce(get(old_values, int(array_position(old_slots, slot)) - 1), 0)"
        )
        joined_stripes = increment.stripes.join(old_stripes, ["item", "block"], "left")
        changes = increment._pairs(
            joined_stripes, old_similarity=expr(old_similarity_sql)
        )
        return changes.withColumn(
            "similarity", col("old_similarity") + col("similarity")
        )

    def neighbours(self, k: int = DEFAULT_K) -> DataFrame:
        """Return each item's top ``k`` neighbours as ``item_id, rank, other_item_id, similarity``.

        The k-th largest value in an item's head stripe is a lower bound on its neighbours'
        similarities. Most other stripes have a ``peak`` below that bound and are pruned.
        """
        stripes = self.compacted().stripes
        lower_bounds = stripes.filter("block = 0").select(
            "item", get(sort_array("similarities", asc=False), k - 1).alias("floor")
        )
        lower_bound = zeroifnull("floor")
        candidate_stripes = stripes.join(lower_bounds, "item", "left").filter(
            col("peak") >= lower_bound
        )
        pairs = self._pairs(candidate_stripes, floor=lower_bound).filter(
            "similarity >= floor"
        )
        rank_window = Window.partitionBy("item_id").orderBy(
            desc("similarity"), "other_item_id"
        )
        rank = row_number().over(rank_window).alias("rank")
        ranked = pairs.select("item_id", rank, "other_item_id", "similarity")
        return ranked.filter(col("rank") <= k)

    def recommend(
        self,
        history: DataFrame,
        k: int = DEFAULT_K,
        users: DataFrame | None = None,
        tolerance: float = 0.0,
    ) -> DataFrame:
        """Return the top ``k`` unseen items for users with a catalog item in their history.

        Items with score 0 are eligible. Results are exact unless ``tolerance`` is set, in which
        case at most that fraction of all rows scores below the exact result. This bound is
        guaranteed, not estimated.
        """
        entries = _with_item_index(history, self.catalog, self.items)
        entries = entries.select("user_id", "item", "events")
        if users is None:
            entries = entries.withColumn("k", lit(k))
            num_entries = history.count()
        else:
            target_entries = entries.join(
                resolve_target_users(history, k, users), "user_id"
            )
            entries, num_entries = materialize_with_count(target_entries)
        scorer = self.scorer or StripeScorer(
            self.catalog, self.stripes, self.items, self.block_width, self.has_updates
        )
        return scorer.best_items(entries, num_entries, history, tolerance)

    def _pairs(self, stripes: DataFrame, **extra_columns: Column) -> DataFrame:
        """Explode stripes into rows with both item ids. ``extra_columns`` may use ``slot``."""
        other_items = self.catalog.selectExpr(
            "item AS other", "item_id AS other_item_id"
        )
        return (
            stripes.join(self.catalog, "item")
            .selectExpr("*", "posexplode(slots) AS (pos, slot)")
            .withColumn("other", col("block") * self.block_width + col("slot"))
            .withColumns({"similarity": expr("similarities[pos]"), **extra_columns})
            .join(other_items, "other")
            .select("item_id", "other_item_id", *extra_columns, "similarity")
        )


def _with_item_index(
    history: DataFrame, catalog: DataFrame, num_items: int
) -> DataFrame:
    """Add the ``item`` index column. Several steps repeat this join, so it should not shuffle."""
    return history.join(broadcast_if_small(catalog, num_items * ID_BYTES), "item_id")


def _build_item_catalog(history: DataFrame, start_index: int) -> tuple[DataFrame, int]:
    """Index items by descending event count and return the catalog and its row count."""
    event_counts = history.groupBy("item_id").agg(F.sum("events").alias("events"))
    indexed, num_items = with_global_row_number(
        event_counts, [desc("events"), "item_id"], "item", start_index
    )
    return indexed.selectExpr("item_id", "int(item) AS item"), num_items
