"""The popularity model: a global ranking of items by total weight."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, zeroifnull

from reelrank.models.base import DEFAULT_K, resolve_target_users
from reelrank.operators.ordering import with_global_row_number
from reelrank.operators.unseen import get_top_k_unseen
from reelrank.sources.table_set import TableSet

RANKING_SCHEMA = "item_id string, score double, rank bigint"


@dataclass(frozen=True)
class PopularityModel:
    """Global ``ranking`` of ``item_id, score, rank``, ordered by descending score, then by id."""

    name: ClassVar[str] = "popularity"
    ranking: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> PopularityModel:
        """Sum ``weight`` by ``item_id``; no other column is needed."""
        return cls.from_scores(
            history.groupBy("item_id").agg(F.sum("weight").alias("score"))
        )

    @classmethod
    def from_scores(cls, scores: DataFrame) -> PopularityModel:
        """Rank a table of ``item_id, score``, preserving any other columns."""
        ranking, _ = with_global_row_number(scores, [desc("score"), "item_id"], "rank")
        return cls(ranking)

    @classmethod
    def load(cls, table_set: TableSet) -> PopularityModel:
        return cls(table_set.read("ranking", RANKING_SCHEMA))

    def parameters(self) -> dict:
        return {}

    def tables(self) -> dict[str, DataFrame]:
        return {"ranking": self.ranking}

    def updated(self, new_history: DataFrame) -> PopularityModel:
        """Add new weights and re-rank. The result includes ``old_score`` and ``outcome``."""
        score_deltas = new_history.groupBy("item_id").agg(
            F.sum("weight").alias("added")
        )
        old_scores = self.ranking.select("item_id", col("score").alias("old_score"))
        outcome = (
            when(col("old_score").isNull(), "inserted")
            .when(col("added").isNull(), "kept")
            .otherwise("updated")
        )
        scores = old_scores.join(score_deltas, "item_id", "full").select(
            "item_id",
            "old_score",
            (zeroifnull("old_score") + zeroifnull("added")).alias("score"),
            outcome.alias("outcome"),
        )
        return self.from_scores(scores)

    def recommend(
        self, history: DataFrame, k: int = DEFAULT_K, users: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``k`` unseen items per user, including cold-start users."""
        ranking = self.ranking.select("item_id", "score", col("rank").alias("position"))
        return get_top_k_unseen(
            resolve_target_users(history, k, users), history, ranking
        )
