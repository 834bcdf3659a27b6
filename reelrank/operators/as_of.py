"""As-of join: look up the value in effect at the time of each event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, max_by

from reelrank.operators.ordering import fill_forward

MAX_INLINE_CHANGES = 256


def with_as_of_value(
    events: DataFrame,
    event_time: Column,
    changes: DataFrame,
    output_col: str,
    default: str,
    max_inline_changes: int = MAX_INLINE_CHANGES,
) -> DataFrame:
    """Add ``output_col``: the value of the latest change at or before each event, or ``default``.

    ``changes`` has the columns ``since``, a number in the same unit as ``event_time``;
    ``precedence``, which breaks ties on ``since`` (highest wins); and the string ``value``.

    A timeline of up to ``max_inline_changes`` timestamps is inlined as a binary search expression,
    which avoids shuffling the events. A longer one is unioned with the events and forward-filled.
    """
    timeline = changes.groupBy("since").agg(
        max_by("value", "precedence").alias(output_col)
    )
    timed_events = events.withColumn("_time", event_time)
    first_changes = timeline.orderBy("since").take(max_inline_changes + 1)
    if len(first_changes) <= max_inline_changes:
        values = lit([default, *(change[output_col] for change in first_changes)])
        index = expr(
            _build_binary_search_sql(
                [change["since"] for change in first_changes], 0, len(first_changes)
            )
        )
        return timed_events.select(
            *events.columns, get(values, index).alias(output_col)
        )
    merged = timed_events.withColumn("_is_event", lit(True)).unionByName(
        timeline.select(
            col("since").alias("_time"), output_col, lit(False).alias("_is_event")
        ),
        allowMissingColumns=True,
    )
    filled = fill_forward(merged, [], ["_time", "_is_event"], output_col).filter(
        "_is_event"
    )
    return filled.select(
        *events.columns, coalesce(output_col, lit(default)).alias(output_col)
    )


def _build_binary_search_sql(times: list[float], low: int, high: int) -> str:
    """Build SQL counting the sorted ``times`` at or before ``_time``, within ``[low, high]``."""
    if low == high:
        return str(low)
    middle = (low + high) // 2
    suffix = "D" if isinstance(times[middle], float) else "L"
    left_sql = _build_binary_search_sql(times, low, middle)
    right_sql = _build_binary_search_sql(times, middle + 1, high)
    return f"if(_time < {times[middle]!r}{suffix}, {left_sql}, {right_sql})"
