"""Tests for importing folders with mixed file formats, column names, column order and types."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from reelrank.jobs.import_folder import read_data_folder, import_data_folder
from tests.helpers import assert_same_rows, at

DAY = date(2026, 3, 16)
NOON = at("2026-03-16 12:00")
EPOCH = int(NOON.timestamp())
INTERACTION = {
    "user_id": ["old"],
    "item_id": ["i"],
    "interaction": [1.0],
    "event_type": ["watch"],
}
FILES = {
    "watch/text.parquet": {
        "user_id": ["a"],
        "item_id": ["i"],
        "timestamp": [NOON.isoformat()],
    },
    "watch/integer.parquet": {"ts": [EPOCH], "item_id": [7], "user_id": ["b"]},
    "watch/instant.parquet": {
        "user_id": ["c"],
        "item_id": ["i"],
        "timestamp": pa.array([NOON], pa.timestamp("ns", "UTC")),
    },
    "watch/[1] short.csv": f"user_id,item_id,timestamp\nd,007,{EPOCH}\n,i,\n",
    "watch/windows.csv": f'\ufeffitem_id,device,user_id,ts\r\n"i,\n""j""",tv,e,{EPOCH}\r\n',
    "watch/empty.csv": "",
    "rate/whole.parquet": {
        "user_id": ["f"],
        "item_id": ["i"],
        "rating": [4],
        "ts": [float(EPOCH)],
    },
    "rate/unrated.parquet": {
        "user_id": ["g"],
        "item_id": ["i"],
        "rating": [None],
        "ts": [EPOCH],
    },
    "rate/reordered.csv": f"timestamp,rating,item_id,user_id\n{EPOCH},2.5,i,h\n",
}
EXPECTED = [
    ("a", "i", NOON, 1.0, "watch"),
    ("b", "7", NOON, 1.0, "watch"),
    ("c", "i", NOON, 1.0, "watch"),
    ("d", "007", NOON, 1.0, "watch"),
    ("e", 'i,\n"j"', NOON, 1.0, "watch"),
    ("f", "i", NOON, 4.0, "rate"),
    ("g", "i", NOON, None, "rate"),
    ("h", "i", NOON, 2.5, "rate"),
]


def write(path: Path, content: dict | str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, str):
        path.write_bytes(content.encode())
    else:
        pq.write_table(pa.table(content), path)


def read_directory_contents(folder: Path) -> dict:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.fixture
def source(tmp_path) -> Path:
    for name, content in FILES.items():
        write(
            tmp_path / "source/snapshots" / name.replace("/", f"/date={DAY}/"), content
        )
    return tmp_path / "source"


@pytest.mark.parametrize(
    ("name", "content", "lacking"),
    [
        (
            "watch/date=2026-03-17/a.csv",
            "user_id,item_id,time\nu,i,1\n",
            "timestamp or ts",
        ),
        ("rate/date=2026-03-17/a.parquet", FILES["watch/text.parquet"], "rating"),
    ],
)
def test_import_raises_on_missing_required_column(
    spark, source, name, content, lacking
):
    write(source / "snapshots" / name, content)
    with pytest.raises(ValueError, match=f"{name} lacks the column {lacking}"):
        import_data_folder(spark, str(source), str(source.parent / "target"))
    assert not (source.parent / "target").exists()


def test_import_preserves_files_without_date_partition(spark, tmp_path):
    source = tmp_path / f"date={DAY}" / "a source"
    target = tmp_path / "target"
    for name in ("b.parquet", "old/a.parquet", f"old/date={DAY}/deep/c.parquet"):
        write(source / "snapshots/watch" / name, FILES["watch/text.parquet"])
    for _ in range(2):
        import_data_folder(spark, str(source), str(target))
    snapshot_dates_df = read_data_folder(spark, str(target)).select("snapshot_date")
    assert_same_rows(snapshot_dates_df, [(None,), (None,), (DAY,)])
