"""Batch and streaming I/O for Parquet tables with explicit schemas."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank import schemas
from reelrank.sources import files

FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``schemas.TABLE_SCHEMAS``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``schemas.TABLE_SCHEMAS`` as a file stream."""
    return stream_parquet(
        spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name]
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a Parquet file or directory, limiting the number of new files per micro-batch."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so operations on it are pruned."""
    fields = StructType.fromDDL(schema).fields
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*columns).limit(0)


def create_small_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid a Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns of a Parquet table. The result is empty if it does not exist."""
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads the written files."""
    rows.write.parquet(path, "overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
