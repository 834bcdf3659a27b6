"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reelrank.scratch import new_scratch_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily let Spark clean up each table's shuffle files as soon as the table is written."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_bucketed(df: DataFrame, *keys: str) -> DataFrame:
    """Write ``df`` with one bucket per shuffle partition and return a scan of the table.

    A join on ``keys`` then shuffles only the other side. The scan retains the bucket spec and file
    locations, so the table is dropped from the catalog immediately.
    """
    spark = df.sparkSession
    table_name = f"reelrank_{uuid.uuid4().hex}"
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = num_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    num_buckets = min(
        int(num_partitions),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark))
    table = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return table


def unwrap_with_columns(df: DataFrame, /, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, replacing fields with the same names."""
    retained_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    columns = {**{name: col("row")[name] for name in retained_fields}, **new_columns}
    return df.select(*(column.alias(name) for name, column in columns.items()))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key``, independent of partitioning."""
    sample_hash = xxhash64(key, lit("sample"))
    prefiltered = df.filter(
        pmod(sample_hash, lit(max(df.count(), 1))) < 2 * max_rows + 32
    )
    return prefiltered.orderBy(sample_hash, *df.columns).limit(max_rows)
