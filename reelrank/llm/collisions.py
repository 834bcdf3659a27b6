"""Duplicate key detection for large datasets in which most keys are unique.

A corpus has far more band keys and window digests than documents, and nearly all occur once.
Sorting them as rows costs more than computing them, so they are shuffled as *packets*, one binary
value per partition of the key space. Only records with duplicate keys are unpacked into rows.

A task sends one record per key to that key's partition. Its other records with that key are known
duplicates, so they are salted across all partitions to prevent skew from hot keys.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.batches import map_batches, map_groups, run_bounds
from reelrank.llm.words import concat_bytes, mix_uint64
from reelrank.scratch import materialize
from reelrank.session import shard_count

PACKETS_SCHEMA = pa.schema({"part": pa.int32(), "records": pa.binary()})
BYTES_PER_PARTITION = 16 << 20
MIN_BYTES_PER_PARTITION = 1 << 18
# Bytes of records that a task buffers before partitioning them into packets.
BUFFER_BYTES = 4 << 20


def find_duplicate_key_records(
    df: DataFrame, func: Callable, schema: pa.Schema, expected_records: int
) -> DataFrame:
    """Return a materialized DataFrame of exactly the records whose ``key`` occurs more than once.

    ``func`` generates the records from ``df``, as in ``map_batches``. All fields of ``schema`` must
    be numeric and non-null, and ``key`` must be a 64-bit integer. ``expected_records`` only sets
    the partition count and does not affect the result.
    """
    record_dtype = record_type(schema)
    expected_bytes = expected_records * record_dtype.itemsize
    num_partitions = shard_count(
        df.sparkSession, expected_bytes, MIN_BYTES_PER_PARTITION, BYTES_PER_PARTITION
    )

    def to_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            partition_records(records, num_partitions)
            for records in _buffer_records(func(batches), record_dtype)
        )

    def select_duplicates(packets: pa.RecordBatch) -> list[np.ndarray]:
        records = np.frombuffer(concat_bytes(packets["records"])[0], record_dtype)
        duplicate_indices = np.flatnonzero(
            _duplicate_key_masks(records["key"])[1] | records["collides"]
        )
        return [records[name][duplicate_indices] for name in schema.names]

    packets = map_batches(df, to_packets, PACKETS_SCHEMA).repartitionById(
        num_partitions, "part"
    )
    return materialize(map_groups(packets, ["part"], select_duplicates, schema))


def record_type(schema: pa.Schema) -> np.dtype:
    """Return the dtype for ``schema``, plus a flag for duplicates detected before the shuffle."""
    fields = [(field.name, field.type.to_pandas_dtype()) for field in schema]
    return np.dtype([*fields, ("collides", bool)])


def partition_records(
    records: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, list[bytes]]:
    """Hash-partition records, returning the non-empty partition ids and a packet for each."""
    is_extra, records["collides"] = _duplicate_key_masks(records["key"])
    salted_keys = records["key"] + np.arange(len(records)) * is_extra
    partition_ids = (mix_uint64(salted_keys.view(np.uint64)) % num_partitions).astype(
        np.min_scalar_type(num_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    starts = run_bounds(partition_ids[order])[:-1]
    sorted_records = records.view(f"V{records.itemsize}").take(order)
    packets = [packet.tobytes() for packet in np.split(sorted_records, starts[1:])]
    return partition_ids[order[starts]].astype(np.int32), packets


def _buffer_records(
    batches: Iterable[Sequence], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Buffer columnar batches into non-empty record arrays of about ``BUFFER_BYTES`` each."""
    buffer = bytearray()
    for columns in batches:
        records = np.zeros(len(columns[0]), record_dtype)
        for name, column in zip(record_dtype.names, columns):
            records[name] = column
        buffer += records.tobytes()
        if len(buffer) >= BUFFER_BYTES:
            yield np.frombuffer(buffer, record_dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, record_dtype)


def _duplicate_key_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all but one occurrence of each duplicate key, and every occurrence."""
    order = np.argsort(keys := np.ascontiguousarray(keys))
    tie_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_extra, has_next_duplicate = np.zeros((2, len(keys)), bool)
    has_next_duplicate[order[tie_indices]] = is_extra[order[tie_indices + 1]] = True
    return is_extra, is_extra | has_next_duplicate
