"""Conversions between Arrow-backed Spark array columns and NumPy arrays."""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Candidate dtypes for ``downcast_lossless``, keyed by item size in bytes.
NARROW_TYPES = {1: np.uint8, 2: np.uint16, 4: np.uint32, 8: np.float64}

_HEADER_FORMAT = "<3sq"


def make_empty_table(schema: str) -> pa.Table:
    """Return an empty Arrow table with the given DDL schema, for tasks that produce no rows."""
    return to_arrow_schema(StructType.fromDDL(schema)).empty_table()


def unpack_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each list and the flattened values."""
    return pc.list_value_length(lists).to_numpy(), pc.list_flatten(lists).to_numpy()


def pack_lists(lengths: np.ndarray, values) -> pa.ListArray:
    """Build a list array from lengths and flattened values. Inverse of ``unpack_lists``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Flatten a list column into a float64 matrix with ``width`` columns."""
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(-1, width)


def to_float_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an ``array<float>`` column."""
    return pack_lists(
        np.full(len(matrix), matrix.shape[1]), matrix.astype(np.float32).ravel()
    )


def downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Cast to the smallest dtype in ``NARROW_TYPES`` that represents every value exactly."""
    max_value = values.max(initial=0)
    if values.min(initial=0) >= 0 and max_value < 2**32:
        int_values = values.astype(np.min_scalar_type(int(max_value)))
        if np.array_equal(int_values, values):
            return int_values
    return values.astype(np.float64)


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array losslessly with zstd, splitting it into byte planes for a better ratio."""
    byte_planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    header = struct.pack(_HEADER_FORMAT, values.dtype.str.encode(), values.nbytes)
    return header + pa.compress(byte_planes, "zstd", asbytes=True)


def decompressed(payload: bytes) -> np.ndarray:
    """Decompress the output of ``compress_array`` into a flat array."""
    dtype_code, num_bytes = struct.unpack_from(_HEADER_FORMAT, payload)
    byte_planes = pa.decompress(
        payload[struct.calcsize(_HEADER_FORMAT) :], num_bytes, "zstd", asbytes=True
    )
    byte_planes = np.frombuffer(byte_planes, np.uint8).reshape(
        np.dtype(dtype_code.decode()).itemsize, -1
    )
    return np.stack(list(byte_planes), axis=1).ravel().view(dtype_code.decode())


def encode(ids: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ids, returning their indices and the sorted distinct ids."""
    distinct_ids = pc.unique(ids).sort()
    return pc.index_in(ids, distinct_ids).to_numpy(), distinct_ids


def batch_equal_size_groups(
    group_idx: np.ndarray, num_groups: int, elements_per_batch: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch groups of equal size, so that one matrix operation can handle a whole batch.

    ``group_idx`` assigns each element to a group below ``num_groups``. Yields group indices and a
    matrix with one row of element indices per group, about ``elements_per_batch`` elements at a time.
    """
    order = np.argsort(group_idx, kind="stable")
    sizes = np.bincount(group_idx, minlength=num_groups)
    offsets = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        matching_groups = np.flatnonzero(sizes == size)
        groups_per_batch = max(1, elements_per_batch // max(size, 1))
        for start in range(0, len(matching_groups), groups_per_batch):
            batch = matching_groups[start : start + groups_per_batch]
            yield batch, order[offsets[batch, None] + np.arange(size)]
