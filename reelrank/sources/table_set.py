"""Groups of tables that are committed atomically, such as the tables of one model."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import run_concurrently
from reelrank.sources import files
from reelrank.sources.tables import empty_table

# The current generation, plus the previous one for in-flight readers.
RETAINED_GENERATIONS = 2


class TableSet:
    """A directory of Parquet tables, with a ``metadata.json`` listing their current partitions.

    Commits are atomic: new data is written alongside the current data and the metadata is written
    last, so a reader or a job restarted after a crash never sees a partial change. Each table has
    a fixed number of directories, its ``generations``, which replacements overwrite round-robin.
    This bounds storage regardless of which process writes, and a reader stays valid until its
    generation is reused. Concurrent writers are not supported. Callable metadata values are
    evaluated after the tables are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        replacing: bool = False,
        generations: int = RETAINED_GENERATIONS,
    ):
        """Load the metadata. Corrupt metadata raises unless the caller is ``replacing`` all data."""
        if generations < 2:
            raise ValueError("A replacement needs a generation beside the current one")
        self.spark = spark
        self.path = path
        self._generations = generations
        try:
            self.metadata = files.read_json(spark, f"{path}/metadata.json") or {}
        except ValueError:
            if not replacing:
                raise
            self.metadata = {}

    def parts(self, table: str) -> list[str]:
        return self.metadata.get("tables", {}).get(table, [])

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a table's current partitions. The result is empty if it was never written."""
        if not (partition_dirs := self._folders({table: self.parts(table)})):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*partition_dirs)

    def current_bytes(self) -> int:
        """Return the directory size, excluding old generations retained for in-flight readers."""
        table_dirs = (f"{self.path}/{table}" for table in self.metadata["tables"])
        table_bytes = sum(
            files.size_bytes(self.spark, table_dir) for table_dir in table_dirs
        )
        return (
            files.size_bytes(self.spark, self.path)
            - table_bytes
            + self.metadata["size_bytes"]
        )

    def verify(self) -> None:
        """Raise ``OSError`` if the data size has changed since the last commit.

        A mismatch indicates missing, truncated or replaced files.
        """
        actual_bytes = self._size_bytes(self.metadata["tables"])
        if actual_bytes != self.metadata["size_bytes"]:
            raise OSError(
                f"{self.path} has {actual_bytes} bytes of {self.metadata['size_bytes']} saved"
            )

    def commit(
        self,
        replace: dict[str, DataFrame] | None = None,
        append: dict[str, DataFrame] | None = None,
        **properties,
    ) -> None:
        """Atomically replace some tables, append to others and update metadata ``properties``."""
        self._write(replace or {}, append or {}, {**self.metadata, **properties})

    def reset(self, tables: dict[str, DataFrame], **properties) -> None:
        """Atomically replace all tables and metadata with ``tables`` and ``properties``."""
        self._write(tables, {}, properties)

    def _write(self, replace: dict, append: dict, metadata: dict) -> None:
        replace = replace | {
            table: df for table, df in append.items() if not self.parts(table)
        }
        generation_ids = self.metadata.get("generation", {})
        generation_ids = generation_ids | {
            table: (generation_ids.get(table, 0) + 1) % self._generations
            for table in replace
        }
        changes = append | replace
        writes = [
            partial(
                self._replace if table in replace else self._append,
                table,
                generation_ids,
                df,
            )
            for table, df in changes.items()
        ]
        tables = metadata.get("tables", {}) | dict(
            zip(changes, run_concurrently(self.spark, writes))
        )
        metadata = {
            name: value() if callable(value) else value
            for name, value in metadata.items()
        }
        metadata = metadata | {
            "tables": tables,
            "generation": generation_ids,
            "size_bytes": self._size_bytes(tables),
            "commit_id": uuid.uuid4().hex,
        }
        files.write_json(self.spark, f"{self.path}/metadata.json", metadata)
        self.metadata = metadata

    def _replace(self, table: str, turns: dict[str, int], df: DataFrame) -> list[str]:
        generation_dir = f"{self.path}/{table}/{turns[table]}"
        if files.exists(self.spark, generation_dir):
            empty_df = empty_table(self.spark, "part int, value int")
            writer = empty_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(generation_dir, "overwrite", "part")
        # Write directly to the partition path, since a partitioned write would sort all rows first.
        df.write.parquet(f"{generation_dir}/part=0")
        return [f"{turns[table]}/part=0"]

    def _append(self, table: str, turns: dict[str, int], df: DataFrame) -> list[str]:
        part = f"{turns.get(table, 0)}/part={len(self.parts(table))}"
        df.write.parquet(f"{self.path}/{table}/{part}", "overwrite")
        return [*self.parts(table), part]

    def _folders(self, tables: dict[str, list[str]]) -> list[str]:
        return [
            f"{self.path}/{table}/{part}" for table in tables for part in tables[table]
        ]

    def _size_bytes(self, tables: dict[str, list[str]]) -> int:
        return sum(
            files.size_bytes(self.spark, partition_dir)
            for partition_dir in self._folders(tables)
        )
