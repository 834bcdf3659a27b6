"""Tests that shards are contiguous, balanced and independent of partitioning."""

import random
import zlib
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from reelrank.llm.queries import balanced_shards, read_corpus_table
from reelrank.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)

RNG = random.Random(0)
ROWS = [
    (seed, generate_text(seed, RNG.choice([1, 30, 400])))
    for seed in RNG.sample(range(999), 300)
]


def assign_shards_sequentially(sizes: list[int], num_shards: int) -> list[tuple]:
    """Return ``(shard, slot, offset)`` for each size. ``sizes`` must already be in row order."""
    assignments, total = [], sum(sizes)
    for size, end in zip(sizes, accumulate(sizes)):
        shard = (2 * end - size) * num_shards // (2 * total)
        sizes_in_shard = [
            prev_size
            for prev_size, assignment in zip(sizes, assignments)
            if assignment[0] == shard
        ]
        assignments.append((shard, len(sizes_in_shard), sum(sizes_in_shard)))
    return assignments


def document_size_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 1


@pytest.mark.parametrize(("partitions", "shards"), [(1, 8), (13, 8), (5, 1), (7, 500)])
def test_shard_assignment_matches_sequential_prefix_sum(
    spark, configure, like_a_cluster, partitions, shards
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"})
    ids, sizes = zip(
        *((doc_id, document_size_bytes(text)) for doc_id, text in sorted(ROWS))
    )
    sharded_df = assign_shards(documents(spark, ROWS), shards)
    assert_same_rows(
        sharded_df.select("doc_id", "shard", "slot", "offset"),
        [
            (doc_id, *assignment)
            for doc_id, assignment in zip(
                ids, assign_shards_sequentially(sizes, shards)
            )
        ],
    )
    for _, size in collect_sorted_rows(sharded_df.groupBy("shard").sum("size")):
        assert abs(size - sum(sizes) / shards) <= max(sizes)


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    sharded_df = assign_shards(docs_df, 4)
    replaced_cols = ["size", "offset"]
    assert sharded_df.columns == [
        *docs_df.drop(*replaced_cols).columns,
        "size",
        "shard",
        "slot",
        "offset",
    ]
    assert_same_rows(
        sharded_df.select(*docs_df.drop(*replaced_cols).columns),
        docs_df.drop(*replaced_cols),
    )
    sorted_rows = (
        sharded_df.orderBy("shard", "slot")
        .drop(*set(CONFLICTING_COLUMN_NAMES) - set(replaced_cols))
        .collect()
    )
    assert [row.doc_id for row in sorted_rows] == [None, None, -8, *range(-8, 0)]
    sizes = [document_size_bytes(row.text) for row in sorted_rows]
    assert [tuple(row)[-3:] for row in sorted_rows] == assign_shards_sequentially(
        sizes, 4
    )
    assert assign_shards(docs_df.limit(0), 4).count() == 0
    assert assign_shards(docs_df.limit(0), shard_bytes=10).count() == 0


def test_large_duplicate_group_is_split_evenly_across_shards(spark, like_a_cluster):
    duplicates_df = spark.range(0, 8000, 1, 16).select(
        lit(7).alias("doc_id"), lit("x").alias("text")
    )
    slot_stats_df = (
        assign_shards(duplicates_df, 8)
        .groupBy("shard")
        .agg(count_distinct("slot"), F.max("slot"))
    )
    assert_same_rows(slot_stats_df, [(shard, 1000, 999) for shard in range(8)])


def test_shard_arithmetic_beyond_64_bits_does_not_overflow(spark):
    df = spark.range(1000).toDF("doc_id")
    sharded_df = assign_shards(df, 1000, order=[col("doc_id")], size=lit(10**15))
    assert sharded_df.filter("shard != doc_id OR slot != 0").count() == 0


def test_written_shards_contain_all_documents_in_order(spark, tmp_path):
    total_bytes = sum(document_size_bytes(text) for _, text in ROWS)
    manifest_df = write_shards(
        documents(spark, ROWS), str(tmp_path), shard_bytes=total_bytes // 5
    )
    manifest = sorted(manifest_df.collect())
    stored_df = spark.read.parquet(f"{tmp_path}/rows").orderBy("shard", "slot")
    assert [
        tuple(row) for row in stored_df.select("doc_id", "text").collect()
    ] == sorted(ROWS)
    assert [row.shard for row in manifest] == list(
        range(-(-total_bytes // (total_bytes // 5)))
    )
    assert (sum(row.rows for row in manifest), sum(row.bytes for row in manifest)) == (
        300,
        total_bytes,
    )
    assert all(
        prev.last_doc_id < curr.first_doc_id
        for prev, curr in zip(manifest, manifest[1:])
    )


@pytest.mark.parametrize("sizes", [{}, {"shards": 0}, {"shards": 2, "shard_bytes": 9}])
def test_requires_exactly_one_positive_sharding_target(spark, sizes):
    with pytest.raises(ValueError, match="either shards or shard_bytes"):
        assign_shards(documents(spark, ROWS[:1]), **sizes)


def test_balanced_shards_query_assigns_every_document(spark, data_dir):
    docs = sorted(
        collect_sorted_rows(
            read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    assignments = assign_shards_sequentially(
        [document_size_bytes(text) for _, text in docs], 8
    )
    assert_same_rows(
        balanced_shards(spark, data_dir),
        [
            (
                doc_id,
                document_size_bytes(text),
                zlib.crc32((text or "").encode()),
                "bytes",
                shard,
                slot,
                None,
            )
            for (doc_id, text), (shard, slot, _) in zip(docs, assignments)
        ],
    )
