"""Test that exactly the duplicate-key records are returned, regardless of partitioning or skew."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm.collisions import (
    BUFFER_BYTES,
    find_duplicate_key_records,
    partition_records,
    record_type,
)
from tests.helpers import assert_same_rows

RECORDS_SCHEMA = pa.schema({"key": pa.int64(), "id": pa.int32()})


def find_collisions(df, expected_records):
    def extract_columns(batches):
        return (batch.columns for batch in batches)

    return find_duplicate_key_records(
        df, extract_columns, RECORDS_SCHEMA, expected_records
    )


@pytest.mark.parametrize(("partitions", "expected_records"), [(1, 0), (7, 10**6)])
def test_collisions_match_brute_force(spark, partitions, expected_records):
    rng = random.Random(0)
    keys = [rng.randrange(-2000, 2000) for _ in range(2000)] + [5] * 1000
    keys += [-(2**63), 2**63 - 1, 2**63 - 1]
    rows = [(key, i % 2500) for i, key in enumerate(keys)]
    counts = Counter(keys)
    df = spark.createDataFrame(rows, "key long, id int").repartition(partitions)
    expected = [row for row in rows if counts[row[0]] > 1]
    assert_same_rows(find_collisions(df, expected_records), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_collisions(spark.createDataFrame([], "key long, id int"), 0).count() == 0
    )


def test_detects_collision_across_buffer_flushes_in_one_task(spark):
    last_id = 2 * BUFFER_BYTES // record_type(RECORDS_SCHEMA).itemsize
    df = spark.range(0, last_id + 1, 1, 1).selectExpr(
        f"id % {last_id} AS key", "int(id) AS id"
    )
    assert_same_rows(find_collisions(df, last_id), [(0, 0), (0, last_id)])


def test_hot_key_does_not_skew_partitions():
    records = np.zeros(90_000, record_type(RECORDS_SCHEMA))
    records["key"][30_000:] = np.arange(1, 60_001) << 20
    partition_ids, payloads = partition_records(records, 30)
    assert partition_ids.tolist() == list(range(30))
    assert sum(map(len, payloads)) == records.nbytes
    assert max(map(len, payloads)) < 1.1 * records.nbytes / 30
