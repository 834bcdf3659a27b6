"""The common recommender interface and shared helpers."""

from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DEFAULT_K = 10
RECOMMENDATIONS_SCHEMA = "user_id string, rank int, item_id string, score double"


class Recommender(Protocol):
    """A fitted model. Implementations also provide ``fit(history)`` and ``load(table_set)``."""

    name: ClassVar[str]

    def parameters(self) -> dict:
        """Return the settings to record in the saved model's metadata."""

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames to save, keyed by table name."""

    def recommend(
        self, history: DataFrame, k: int = DEFAULT_K, users: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``k`` items not in each user's ``history``, breaking ties by lowest item id.

        ``users`` has one row per target ``user_id`` and an optional per-user ``k`` column. It
        defaults to all users in ``history``. Users unknown to the model get no rows.
        """


def resolve_target_users(
    history: DataFrame, k: int, users: DataFrame | None
) -> DataFrame:
    """Resolve the arguments of ``recommend`` into a DataFrame of ``user_id, k``."""
    users = history.select("user_id").distinct() if users is None else users
    return users.select("user_id", "k" if "k" in users.columns else lit(k).alias("k"))
