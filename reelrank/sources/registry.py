"""Model registry: one JSON record per training run, plus a pointer to the latest version."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct, to_json

from reelrank.functions.times import UTC_TIME_OPTIONS
from reelrank.sources import files
from reelrank.sources.tables import empty_table

_RECORD_SCHEMA = (
    "version string, trained_at timestamp, git_sha string, run_id string, models array<string>, "
    "num_interactions bigint"
)
_WRITE_OPTIONS = {"pretty": "true", "ignoreNullFields": "false", **UTC_TIME_OPTIONS}


@dataclass(frozen=True)
class ModelRegistry:
    """A model registry stored in a directory.

    ``version_id=<id>/`` holds a version's record and ``models/<id>/`` its saved models.
    ``latest.json`` is a copy of the latest record and determines which version is served.
    """

    spark: SparkSession
    path: str

    def model_dir(self, version_id: str) -> str:
        return f"{self.path}/models/{version_id}"

    def latest_version(self) -> str | None:
        """Return the active version ID, or ``None`` if there is none."""
        record = files.read_json(self.spark, f"{self.path}/latest.json")
        return record["version"] if record else None

    def versions(self) -> DataFrame:
        """Return all records, with ``is_latest`` set on the most recently trained version."""
        records = self._records()
        latest_version_id = _get_latest_record(records).select("version").scalar()
        flagged = records.withColumn(
            "is_latest", col("version").eqNullSafe(latest_version_id)
        )
        return flagged.withColumnRenamed("version", "version_id")

    def register(self, versions: DataFrame) -> None:
        """Upsert one record per row, and update ``latest.json`` only after they are written."""
        records = empty_table(self.spark, _RECORD_SCHEMA).unionByName(
            versions.withColumn("version", col("version_id")), allowMissingColumns=True
        )
        writer = records.write.mode("overwrite").partitionBy("version_id")
        writer.options(partitionOverwriteMode="dynamic", **_WRITE_OPTIONS).json(
            self.path
        )
        latest_row = (
            _get_latest_record(self._records())
            .select(to_json(struct("*"), _WRITE_OPTIONS))
            .first()
        )
        if latest_row:
            files.write_json(
                self.spark, f"{self.path}/latest.json", json.loads(latest_row[0])
            )

    def _records(self) -> DataFrame:
        if not (record_paths := files.glob_paths(self.spark, f"{self.path}/v*/*.json")):
            return empty_table(self.spark, _RECORD_SCHEMA)
        reader = self.spark.read.schema(_RECORD_SCHEMA)
        return reader.options(multiLine="true", mode="FAILFAST", timeZone="UTC").json(
            record_paths
        )


def _get_latest_record(records: DataFrame) -> DataFrame:
    timestamped = records.filter(col("trained_at").isNotNull())
    return timestamped.orderBy(desc("trained_at"), desc("version")).limit(1)
