"""Spark session setup, and sizing helpers for stages that Spark cannot size automatically."""

import contextvars
import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Broadcast size limit for item tables, and the estimated bytes an ID adds to a row.
BROADCAST_BYTES = 96 << 20
ID_BYTES = 64


def build_session(conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("reelrank")
    return builder.config(map={**SPARK_CONF, **(conf or {})}).getOrCreate()


def shard_count(spark: SparkSession, rows: int, min_rows: int, max_rows: int) -> int:
    """Return the number of shards to split ``rows`` rows into.

    The average shard never exceeds ``max_rows``, which bounds task memory. Within that limit, use
    one shard per core, as long as each gets about ``min_rows`` to justify the task overhead.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, math.ceil(rows / min_rows))
    return max(1, parallelism, math.ceil(rows / max_rows))


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` bytes fit the broadcast limit and broadcast joins are enabled."""
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return size <= BROADCAST_BYTES and not is_disabled


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if ``size`` bytes fit, to avoid shuffling the larger side of a join."""
    return rows.hint("broadcast") if fits_broadcast(rows.sparkSession, size) else rows


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
        return [future.result() for future in futures]
