"""Tests for snapshots, processed tables, table sets, the model registry and scratch tables."""

import json
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from reelrank import schemas, scratch
from reelrank.sources import files
from reelrank.sources.registry import ModelRegistry
from reelrank.sources.table_set import TableSet
from reelrank.sources.tables import create_small_df
from tests.helpers import assert_same_rows, at, collect_sorted_rows

MONDAY = date(2026, 3, 16)
TUESDAY = date(2026, 3, 17)
ROWS = [
    ("watch", MONDAY, "u1", "i2", None, "2026-03-16T10:05:00Z"),
    ("watch", TUESDAY, "u1", "i1", None, "2026-03-16T10:00:00Z"),
    ("watch", TUESDAY, "u1", "i1", None, "junk"),
    ("rate", MONDAY, "u1", "i1", -2.0, "2026-03-16T10:10:00Z"),
    ("rate", TUESDAY, "u2", "i1", None, "2026-03-17"),
]


def stored(snapshots, **options):
    return snapshots.read(**options).drop("partition_id", "msg_offset")


def get_data_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


@pytest.mark.parametrize("change", ["replace", "append"])
def test_failed_commit_leaves_tables_unchanged(spark, tmp_path, change):
    TableSet(spark, str(tmp_path)).commit(
        {"left": spark.range(2)}, {"right": spark.range(1)}, step=1
    )
    failing_df = spark.range(1).selectExpr(
        "if(id = 0, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(PySparkException):
        changes = {change: {"left": spark.range(5), "right": failing_df}}
        TableSet(spark, str(tmp_path)).commit(**changes, step=2)
    tables = TableSet(spark, str(tmp_path))
    tables.verify()
    assert tables.metadata["step"] == 1
    assert [tables.read(name, "id bigint").count() for name in ("left", "right")] == [
        2,
        1,
    ]

    tables.commit(append={"left": spark.range(1)})
    assert tables.read("left", "id bigint").count() == 3


def test_overwriting_table_from_itself_uses_bounded_storage(spark, tmp_path):
    (tmp_path / "numbers" / "put here by hand").mkdir(parents=True)
    for _ in range(4):
        tables = TableSet(spark, str(tmp_path))
        tables.commit(append={"numbers": spark.range(1)})
        tables.commit(
            {"numbers": tables.read("numbers", "id bigint").selectExpr("id + 1 AS id")}
        )
    assert collect_sorted_rows(tables.read("numbers", "id bigint")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    remaining_dirs = {path.name for path in (tmp_path / "numbers").iterdir()}
    assert remaining_dirs == {"put here by hand", "0", "1"}
    assert len(list(tmp_path.glob("numbers/*/part=*"))) == 3


@pytest.mark.parametrize("generations", [2, 4])
def test_reader_stays_valid_until_its_generation_is_overwritten(
    spark, tmp_path, generations
):
    tables = TableSet(spark, str(tmp_path), generations=generations)
    tables.reset({"numbers": spark.range(1)})
    first_generation_df = tables.read("numbers", "id bigint")
    for _ in range(generations - 1):
        tables.reset({"numbers": spark.range(5)})
    assert collect_sorted_rows(first_generation_df.select("*")) == [(0,)]
    tables.reset({"numbers": spark.range(0)})
    assert tables.read("numbers", "id bigint").isEmpty()
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        first_generation_df.select("*").collect()


def test_read_json_recovers_from_interrupted_rename(spark, tmp_path):
    (tmp_path / "whole.json.draft").write_text('{"step": 2}')
    (tmp_path / "cut.json.draft").write_text('{"ste')
    assert files.read_json(spark, str(tmp_path / "whole.json")) == {"step": 2}
    assert files.read_json(spark, str(tmp_path / "cut.json")) is None


def test_registry_persists_records_and_tracks_latest_version(spark, tmp_path):
    timestamp = at("2025-04-01 12:00:00.000123")
    records = [
        ("v1", timestamp, "abc", None, ["als", "als", None]),
        ("v1/2 é", timestamp, None, "7", []),
        ("v9", None, "", "8", None),
    ]
    registry = ModelRegistry(spark, str(tmp_path))
    registry.register(create_small_df(spark, records[2:], schemas.VERSIONS_SCHEMA))
    assert registry.latest_version() is None
    assert not registry.versions().first()["is_latest"]

    registry.register(create_small_df(spark, records, schemas.VERSIONS_SCHEMA))
    expected = [(*record, None, record[0] == "v1/2 é") for record in records]
    assert_same_rows(registry.versions(), expected)
    assert json.loads((tmp_path / "latest.json").read_text())["run_id"] == "7"
    assert all(
        "\n " in path.read_text() for path in tmp_path.glob("version_id=*/*.json")
    )


def test_temporary_tables_remove_only_their_own_folder(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary_tables(spark):
        temp_file = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert temp_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not temp_file.exists()
    assert outer_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_table_overwrite_avoids_partitioned_write(spark, tmp_path, monkeypatch):
    df = spark.range(5)
    tables = TableSet(spark, str(tmp_path))
    partitioned_rows = []
    original_parquet = type(df.write).parquet

    def spy(writer, path, mode=None, partition_cols=None):
        if partition_cols:
            partitioned_rows.extend(writer._df.collect())
        original_parquet(writer, path, mode, partition_cols)

    monkeypatch.setattr(type(df.write), "parquet", spy)
    tables.reset({"numbers": df})
    tables.commit(append={"numbers": df})
    for count in (3, 2):
        tables.reset({"numbers": spark.range(count)})
    assert not partitioned_rows and tables.read("numbers", "id bigint").count() == 2
    assert not list(tmp_path.glob("numbers/*/part=1"))
