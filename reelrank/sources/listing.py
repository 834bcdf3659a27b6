"""Directory listings as DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
)

from reelrank.sources import files


def list_model_files(spark: SparkSession, model_dir: str) -> DataFrame:
    """List the files in a model directory as ``schemas.MODEL_FILES_SCHEMA`` rows.

    Only metadata files are opened. Superseded table generations, which are retained only for
    existing readers, are excluded.
    """
    fs, path = files.resolve_path(spark, model_dir)
    root = fs.makeQualified(path).toString()
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(model_dir)
    )
    files_df = files_df.select(
        substr("path", lit(len(root) + 2)).alias("file_path"),
        col("length").alias("size_bytes"),
        col("content").cast("string").alias("file_text"),
        (col("_metadata.file_name") == "metadata.json").alias("is_metadata"),
    )
    data_files_df = files_df.filter("NOT is_metadata").withColumn(
        "file_text", lit(None)
    )
    listing_df = files_df.filter("is_metadata").union(data_files_df).drop("is_metadata")

    generation_map = from_json("file_text", "generation map<string, string>")[
        "generation"
    ]
    current_df = files_df.filter("is_metadata").select(
        "file_path", explode(generation_map)
    )
    table_path = concat(regexp_replace("file_path", r"metadata\.json$", ""), "key")
    current_df = current_df.select(
        table_path.alias("table"), col("value").alias("generation")
    )
    table_path, generation = (
        regexp_extract("file_path", r"(.+)/(\d+)/part=", idx) for idx in (1, 2)
    )
    is_superseded = (table_path == col("table")) & (generation != col("generation"))
    return listing_df.join(current_df, is_superseded, "anti")
