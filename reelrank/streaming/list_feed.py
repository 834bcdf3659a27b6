"""Precompute recommendations once per model version and publish them to the serving stream."""

from collections.abc import Callable
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.models.lists import CODES, with_codes
from reelrank.operators.serving import LISTS
from reelrank.scratch import temporary_tables
from reelrank.sources import files

EDITIONS_SCHEMA = f"{LISTS}, {CODES}, version_id string, edition bigint"


class RecommendationFeed:
    """A directory of numbered *editions*: Parquet snapshots of a model version's recommendations.

    ``get_active_version`` is called on every micro-batch, so it must be cheap.
    ``build_recommendations`` returns that version's lists in the ``operators.serving.LISTS`` schema.
    An edition also has a tombstone row (null model) for each user who was in the previous edition
    but no longer has any history. Only one feed may use a given directory.

    The stream keeps all lists in its state, so they are encoded using ``with_codes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        get_active_version: Callable[[], str | None],
        build_recommendations: Callable[[str | None], DataFrame],
    ):
        self._spark, self._folder = spark, folder
        self._version_in_force = get_active_version
        self._lists_of = build_recommendations
        self._own_editions: list[int] = []
        self.publishing = RLock()

    def refresh(self, wait: bool = True) -> int:
        """Publish an edition for the active version if needed and return the latest edition number.

        If another thread holds the ``publishing`` lock and ``wait`` is false, return the last
        published number without blocking.
        """
        if self.publishing.acquire(blocking=wait):
            try:
                version_id = self._version_in_force()
                max_edition = max(self._editions(), default=0)
                if self._published() != {
                    "edition": max_edition,
                    "version_id": version_id,
                }:
                    self._publish(max_edition + 1, version_id)
            finally:
                self.publishing.release()
        return self._published()["edition"]

    def read(self, *editions: int) -> DataFrame:
        return self._spark.read.schema(EDITIONS_SCHEMA).parquet(
            *map(self._path, editions)
        )

    def stream(self) -> DataFrame:
        """Stream the rows of all existing and future editions."""
        return self._spark.readStream.schema(EDITIONS_SCHEMA).parquet(self._path("*"))

    def release(self, before: int) -> None:
        """Delete the editions older than ``before`` that this instance wrote.

        Call this only after the stream has consumed them.
        """
        while self._own_editions and self._own_editions[0] < before:
            filesystem, path = files.resolve_path(
                self._spark, self._path(self._own_editions.pop(0))
            )
            filesystem.delete(path, True)

    def _publish(self, edition: int, version_id: str | None) -> None:
        """Write an edition and mark it as published.

        Edition numbers are never reused, since the stream may have read an interrupted write.
        """
        last_published = self._published().get("edition", 0)
        with temporary_tables(self._spark):
            recommendations = with_codes(self._lists_of(version_id))
            if previous_editions := [
                number for number in self._editions() if number >= last_published
            ]:
                previous_users = (
                    self.read(*previous_editions)
                    .select("user_id", "model")
                    .dropna()
                    .drop("model")
                )
                tombstones = previous_users.join(
                    recommendations, "user_id", "anti"
                ).distinct()
                recommendations = recommendations.unionByName(
                    tombstones, allowMissingColumns=True
                )
            version_columns = lit(version_id).cast("string"), lit(edition).cast(
                "bigint"
            )
            recommendations = recommendations.withColumns(
                dict(zip(("version_id", "edition"), version_columns))
            )
            recommendations.write.parquet(self._path(edition))
        self._own_editions.append(edition)
        record = {"edition": edition, "version_id": version_id}
        files.write_json(self._spark, f"{self._folder}/published.json", record)

    def _published(self) -> dict:
        return files.read_json(self._spark, f"{self._folder}/published.json") or {}

    def _editions(self) -> list[int]:
        edition_dirs = files.glob_paths(self._spark, self._path("*"))
        return [int(edition_dir.rsplit("-", 1)[1]) for edition_dir in edition_dirs]

    def _path(self, edition: int | str) -> str:
        return f"{self._folder}/edition-{edition}"
