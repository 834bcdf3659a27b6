"""Small-file I/O and listings via the Hadoop FileSystem API, for any URI that Spark can read."""

import json
import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``(FileSystem, Path)`` for a local path or storage URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, with its scheme and absolute path."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_path(spark, location)
    return fs.isFile(path)


def make_directory(spark: SparkSession, location: str) -> None:
    fs, path = resolve_path(spark, location)
    fs.mkdirs(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match a glob pattern."""
    fs, path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a path, or 0 if it does not exist."""
    fs, path = resolve_path(spark, location)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else 0


def write_json(spark: SparkSession, location: str, document: dict) -> None:
    """Write a JSON document via a temporary file, so readers never see a partial write."""
    fs, temp_path = resolve_path(spark, _draft_path(location))
    stream = fs.create(temp_path, True)
    try:
        stream.write(json.dumps(document, indent=2, ensure_ascii=False).encode())
    finally:
        stream.close()
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    rename_enum = hadoop_fs.Options.Rename
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context = hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, hadoop_fs.Path(location), rename_options)


def read_json(spark: SparkSession, location: str) -> dict | None:
    """Read a JSON document, or return ``None`` if it does not exist.

    Rename is not atomic on some stores. If only the fully written temporary file exists, it is read
    instead. A read that fails because of a concurrent rename is retried once.
    """
    try:
        return _read_current(spark, location)
    except Py4JJavaError:
        time.sleep(1)
        return _read_current(spark, location)


def _read_current(spark: SparkSession, location: str) -> dict | None:
    for candidate in (location, _draft_path(location), location):
        if exists(spark, candidate):
            try:
                return json.loads(_read_bytes(spark, candidate))
            except ValueError:
                if candidate == location:
                    raise
    return None


def _draft_path(location: str) -> str:
    return f"{location}.draft"


def _read_bytes(spark: SparkSession, location: str) -> bytes:
    fs, path = resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
