"""Intermediate tables materialized in the cluster's shared directory, ``spark.checkpoint.dir``.

A materialized table survives executor loss, truncates lineage, and gives the optimizer accurate
size statistics, so that a later join broadcasts it only if it is small.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelrank.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to local disk."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="reelrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_scope.get() or get_scratch_root(spark)}/reelrank-{uuid.uuid4().hex}"


class TempTableGroup:
    """A group of intermediate tables that are deleted together when no longer in use."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Add intermediate tables created inside the ``with`` block to this group."""
        token = _scope.set(self._folder)
        try:
            yield
        finally:
            _scope.reset(token)

    def remove(self) -> None:
        fs, path = files.resolve_path(self._spark, self._folder)
        fs.delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a dedicated directory and delete it on exit.

    DataFrames created inside the block must not be used after it exits.
    """
    group = TempTableGroup(spark)
    try:
        with group.collecting():
            yield
    finally:
        group.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, using ``spark`` if given or its own session."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with ``metrics`` observed in the same pass."""
    observation = Observation()
    metric_columns = [expr.alias(name) for name, expr in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized_df, metrics = materialize_measured(rows, rows=count("*"))
    return materialized_df, metrics["rows"]
