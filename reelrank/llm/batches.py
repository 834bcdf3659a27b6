"""Helpers for running NumPy over Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

SLICE_BYTES = 1 << 20


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def runs(sizes: np.ndarray, budget: int) -> Iterable[tuple[int, int]]:
    """Split a list into ``(start, end)`` ranges that exceed ``budget`` by at most one element."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise(
        [*np.flatnonzero(np.diff(offsets // budget, prepend=-1)).tolist(), len(sizes)]
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``most_bytes`` of ``text`` each, without splitting any text."""
    for batch in batches:
        for start, end in runs(pc.binary_length(batch["text"]).to_numpy(), most_bytes):
            yield batch[start:end]


def map_text_column(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    column: str = "text",
    most_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF. Other columns stay in the JVM."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in runs(pc.binary_length(texts).to_numpy(), most_bytes):
                yield func(texts[start:end])

    return arrow_udf(apply_to_slices, from_arrow_type(return_type))(
        text_or_empty(column)
    )


def map_batches(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    """Run ``mapInArrow`` with a generator that yields ``schema``'s columns as plain sequences."""

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=schema)

    return df.mapInArrow(apply_to_batches, from_arrow_schema(schema))


def map_groups(
    df: DataFrame, keys: list[str], func: Callable, schema: pa.Schema
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns columns. Callers must bound group size."""

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.table(
            list(func(group.combine_chunks().to_batches()[0])), schema=schema
        )

    return df.groupBy(*keys).applyInArrow(apply_to_group, from_arrow_schema(schema))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum(dtype=np.int64))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def find_segment_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment, or 0 if empty. ``bounds`` must span ``values``."""
    is_nonempty = bounds[:-1] < bounds[1:]
    sums = np.zeros(len(is_nonempty), np.int64)
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of consecutive equal values."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )
