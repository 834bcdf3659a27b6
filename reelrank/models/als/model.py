"""A fitted ALS model."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from reelrank.models.als.fitting import fit_factors, with_entity_index
from reelrank.models.als.item_index import BLOCK_WIDTH, ItemIndex
from reelrank.models.als.iterations import (
    ITEM_FACTORS_SCHEMA,
    USER_FACTORS_SCHEMA,
    Factorization,
)
from reelrank.models.als.scoring import best_items, calibrate_reach
from reelrank.models.als.settings import AlsSettings
from reelrank.models.base import DEFAULT_K, resolve_target_users
from reelrank.scratch import materialize
from reelrank.session import ID_BYTES, broadcast_if_small
from reelrank.sources.table_set import TableSet

# Target recall and sample size for calibrating approximate search. With these values, recall over
# all users has a standard error under 1% and is more than six standard errors above 90%.
SAMPLE_RECALL = 0.96
CALIBRATION_USERS = 500


@dataclass(frozen=True)
class AlsModel:
    """``users`` and ``items`` hold an id and ``factors``; ``seen`` holds the training interactions."""

    name: ClassVar[str] = "als"
    users: DataFrame
    items: DataFrame
    seen: DataFrame
    settings: AlsSettings

    @classmethod
    def fit(cls, history: DataFrame, settings: AlsSettings = AlsSettings()) -> AlsModel:
        return cls(*fit_factors(history, settings), history, settings)

    @classmethod
    def load(cls, table_set: TableSet) -> AlsModel:
        return cls(
            table_set.read("users", f"{USER_FACTORS_SCHEMA}, entity_index bigint"),
            table_set.read("items", f"{ITEM_FACTORS_SCHEMA}, entity_index bigint"),
            table_set.read("seen", "user_id string, item_id string"),
            AlsSettings(**table_set.metadata["parameters"]),
        )

    def parameters(self) -> dict:
        return asdict(self.settings)

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to save. The factor tables also map each id to an ``entity_index``."""

        def ensure_entity_index(factors: DataFrame, id_column: str) -> DataFrame:
            has_index = "entity_index" in factors.columns
            return factors if has_index else with_entity_index(factors, id_column)[0]

        return {
            "users": ensure_entity_index(self.users, "user_id"),
            "items": ensure_entity_index(self.items, "item_id"),
            "seen": self.seen.select("user_id", "item_id"),
        }

    def entities(self) -> DataFrame:
        """Return the union of user and item factors, keyed by ``side`` and ``entity_id``."""
        users = self.users.selectExpr(
            "'user' AS side", "user_id AS entity_id", "* EXCEPT (user_id)"
        )
        items = self.items.selectExpr(
            "'item' AS side", "item_id AS entity_id", "* EXCEPT (item_id)"
        )
        return users.unionByName(items)

    def fold_in(self, new_history: DataFrame) -> AlsModel:
        """Return a model containing only the new users that have positive weight on known items.

        Their factors minimise the objective with the item factors held fixed.
        """
        new_user_history = new_history.join(self.users, "user_id", "anti")
        known_items = broadcast_if_small(
            self.items.select("item_id"), self.items.count() * ID_BYTES
        )
        pairs = materialize(new_user_history.join(known_items, "item_id", "semi"))
        users = Factorization(pairs.filter("weight > 0"), self.settings).best_users(
            self.items
        )
        return replace(self, users=users, seen=pairs.join(users, "user_id", "semi"))

    def recommend(
        self, history: DataFrame, k: int = DEFAULT_K, users: DataFrame | None = None
    ) -> DataFrame:
        """Return the exact top-k items for known users, excluding their history and training items."""
        user_factors = self.users.select("user_id", "factors")
        index = ItemIndex.of(self.items)
        seen = self.seen.select("user_id", "item_id")
        if history is not self.seen:
            seen = seen.union(history.select("user_id", "item_id"))
        elif users is None:
            return best_items(user_factors.withColumn("k", lit(k)), index, seen)
        user_factors = materialize(
            user_factors.join(resolve_target_users(history, k, users), "user_id")
        )
        return best_items(
            user_factors, index, materialize(seen.join(user_factors, "user_id", "semi"))
        )

    def recommend_approximately(
        self,
        k: int = DEFAULT_K,
        recall: float = SAMPLE_RECALL,
        block_width: int = BLOCK_WIDTH,
    ) -> DataFrame:
        """Return approximate top-k items for all known users by pruning less promising index cells.

        Pruning is calibrated to meet ``recall`` against exact results for a random sample of users.
        """
        user_factors = self.users.select("user_id", "factors", lit(k).alias("k"))
        seen = self.seen.select("user_id", "item_id")
        index = ItemIndex.of(self.items, block_width)
        sample = user_factors.orderBy(xxhash64("user_id"), "user_id").limit(
            CALIBRATION_USERS
        )
        reach = calibrate_reach(sample, index, seen, recall)
        return best_items(user_factors.withColumn("reach", lit(reach)), index, seen)
