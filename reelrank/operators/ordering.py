"""Compute order-dependent columns without shuffling a whole table or key to a single task.

A window function sorts each window partition in a single task. These operators instead sort across
the cluster into *runs* (range partitions), compute within each run, and propagate one summary row
per run to subsequent runs. The runs are materialized so task retries cannot change their
boundaries. Keys must not be null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from reelrank.scratch import materialize, materialize_measured


def with_global_row_number(
    df: DataFrame, order_by: list[Column | str], output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Number rows consecutively from ``start`` in ``order_by`` order. Also return the row count."""
    aggregates = {
        "run": F.max("_run"),
        "first_place": F.min("_place"),
        "size": count("*"),
    }
    runs, metrics = materialize_measured(_build_sorted_runs(df, order_by), **aggregates)
    if metrics["run"]:
        run_stats = (
            runs.groupBy("_run").agg(*aggregates.values()).drop("_run").collect()
        )
    else:
        run_stats = [(0, metrics["first_place"] or 0, metrics["size"])]
    offsets = [0] * (1 + (metrics["run"] or 0))
    row_count = 0
    for run_id, first_row_id, size in sorted(run_stats):
        offsets[run_id] = start + row_count - first_row_id
        row_count += size
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_run]")
    return (
        runs.select(*df.columns, (col("_place") + offset).alias(output_col)),
        row_count,
    )


def with_running_sum(
    df: DataFrame, keys: list[str], order_by: list[Column | str], amount: Column
) -> DataFrame:
    """Add the per-key cumulative sum (``running_sum``) and ``total`` of ``amount``."""
    runs, keys = _materialize_keyed_runs(df, keys, order_by)
    key_window = Window.partitionBy(*keys)
    preceding_runs = key_window.orderBy("_run").rowsBetween(
        Window.unboundedPreceding, -1
    )
    runs = _with_cross_run_columns(
        runs,
        keys,
        F.sum(amount),
        _earlier=F.sum("_summary").over(preceding_runs),
        _total=F.sum("_summary").over(key_window),
    )
    run_window = Window.partitionBy("_run", *keys).orderBy("_place")
    local_running_sum = F.sum(amount).over(
        run_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    local_total = F.sum(amount).over(
        run_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return runs.select(
        *df.columns,
        (coalesce("_earlier", lit(0)) + local_running_sum).alias("running_sum"),
        coalesce("_total", local_total).alias("total"),
    )


def fill_forward(
    df: DataFrame, keys: list[str], order_by: list[Column | str], column: str
) -> DataFrame:
    """Forward-fill nulls in ``column`` with the last non-null value for the same key."""
    runs, keys = _materialize_keyed_runs(df, keys, order_by)
    preceding_runs = (
        Window.partitionBy(*keys)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = _with_cross_run_columns(
        runs,
        keys,
        max_by(column, when(col(column).isNotNull(), col("_place"))),
        _earlier=last("_summary", ignorenulls=True).over(preceding_runs),
    )
    run_window = Window.partitionBy("_run", *keys).orderBy("_place")
    last_non_null = last(column, ignorenulls=True).over(
        run_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return runs.withColumn(column, coalesce(last_non_null, "_earlier")).select(
        *df.columns
    )


def _build_sorted_runs(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Sort rows, adding a partition id (``_run``) and a row id consecutive within it (``_place``).

    Ties are broken by source partition to avoid skew: even a large group of identical rows is
    spread across many runs.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    return sorted_df.select(
        *df.columns,
        spark_partition_id().alias("_run"),
        monotonically_increasing_id().alias("_place"),
    )


def _materialize_keyed_runs(
    df: DataFrame, keys: list[str], order_by: list[Column | str]
) -> tuple[DataFrame, list[str]]:
    """Return the materialized runs and their keys, using a constant key if ``keys`` is empty."""
    runs = _build_sorted_runs(df, [*keys, *order_by]).withColumn("_all", lit(0))
    return materialize(runs), keys or ["_all"]


def _with_cross_run_columns(
    runs: DataFrame, keys: list[str], summary: Column, **columns: Column
) -> DataFrame:
    """Add ``columns``, computed over each key's per-run ``_summary``, for keys that span runs.

    Only the first and last key of a run can span runs, so the broadcast table has at most two rows
    per run, regardless of row count or key cardinality.
    """
    boundary_keys = (
        runs.groupBy("_run", *keys)
        .agg(summary.alias("_summary"))
        .withColumns(
            {"_spans": count("*").over(Window.partitionBy(*keys)) > 1, **columns}
        )
        .filter("_spans")
        .select("_run", *keys, *columns)
    )
    return runs.join(broadcast(boundary_keys), ["_run", *keys], "left")
