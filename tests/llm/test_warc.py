"""Tests for WARC archives. All pages and records, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import json
import zlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnotnull, lit

from reelrank.llm import warc
from reelrank.sources.tables import create_small_df
from tests.helpers import assert_same_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def build_warc_record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


BLOCKS = [b"", b"\r\n\r\nWARC/1.0\r\n\x1f\x8b\xff", bytes(range(256)) * 10_000, b"last"]
RECORDS = [
    build_warc_record(record_id, block) for record_id, block in enumerate(BLOCKS)
]


def archive_and_describe(spark, folder, rows: list[tuple]):
    pages_df = create_small_df(spark, rows, PAGES_SCHEMA).repartition(2)
    pages_df = pages_df.withColumns(
        {name: lit(1) for name in ("size", "digest", "payload", "path")}
    )
    archives_df = warc.write_archives(pages_df, f"{folder}/whole", archive_bytes=3000)
    warc.normalise_archives(archives_df, f"{folder}/seekable")
    return warc.describe_pages(
        warc.read_records(warc.read_index(spark, f"{folder}/seekable"))
    )


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>\r\n\r\nWARC/1.1\r\n🎬" * 200_000
    rows = [
        *(
            (page_id, "http://example.org/a b\r\nX: é", large_html)
            for page_id in (3, 9, 9, 5, 5, None)
        ),
        *((page_id, None, small_html) for page_id in (10, 11)),
        *((12, "", None), (13, "u", ""), (14, "u", huge_html)),
    ]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 9) if page_id in (3, 5) else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_same_rows(archive_and_describe(spark, tmp_path / "my pages", rows), expected)
    archive_contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/seekable/*.gz")
    ]
    assert b"".join(archive_contents).count(large_html.encode()) == 3


def test_empty_input_produces_no_records(spark, tmp_path):
    assert archive_and_describe(spark, tmp_path, []).isEmpty()


def test_each_record_becomes_gzip_member_indexed_by_sidecar(spark, tmp_path):
    source_dir = tmp_path / "source"
    target_dir = tmp_path / "target"
    warc_bytes = b"".join(RECORDS)
    (source_dir / "other").mkdir(parents=True)
    (source_dir / "a.warc.gz").write_bytes(gzip.compress(warc_bytes))
    (source_dir / "other/a.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:99]) + gzip.compress(warc_bytes[99:])
    )
    (source_dir / "plain.warc").write_bytes(warc_bytes)
    for _ in range(2):
        report_df = warc.normalise_archives(
            warc.list_archives(spark, str(source_dir)), str(target_dir)
        )
    assert collect_sorted_rows(report_df.select("records", "damage")) == [(4, None)] * 3

    sidecars = list(target_dir.glob(f"*{warc.INDEX_SUFFIX}"))
    assert len(sidecars) == 3 and len(list(target_dir.iterdir())) == 6
    for sidecar in sidecars:
        entries = [json.loads(line) for line in sidecar.read_text().splitlines()]
        data = (target_dir / entries[0]["file"]).read_bytes()
        members = [data[entry["offset"] :][: entry["length"]] for entry in entries]
        assert b"".join(members) == data
        assert [zlib.decompress(member, 31) for member in members] == RECORDS
    second_record_df = warc.read_index(spark, str(target_dir)).filter(
        "record_id = '<urn:test:1>'"
    )
    assert (
        collect_sorted_rows(warc.read_records(second_record_df).select("payload"))
        == [(BLOCKS[1],)] * 3
    )


def test_corrupt_archive_raises_unless_salvage_is_enabled(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"".join(RECORDS))[:-2000])
    (tmp_path / "junk.warc").write_bytes(RECORDS[0] + b"<html>")
    paths = [
        (str(tmp_path / name),) for name in ("cut.warc.gz", "junk.warc", "junk.warc")
    ]
    archives_df = create_small_df(spark, [*paths, (None,)], "path string")
    with pytest.raises(PySparkException, match="is damaged"):
        warc.normalise_archives(archives_df, str(tmp_path / "strict"))
    assert not list(tmp_path.glob("strict/*.warc*"))
    report_df = warc.normalise_archives(
        archives_df, str(tmp_path / "salvaged"), salvage=True
    )
    assert collect_sorted_rows(report_df.select("records", isnotnull("damage"))) == [
        (1, True),
        (2, True),
    ]
