"""Merge ``start, end`` spans and remove or replace them in texts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    count_if,
    length,
    lit,
    size,
    when,
    zip_with,
)


def merge_spans(spans: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans into one row. ``keys`` must identify a single text."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", col("start") > prev_max_end)
    with_group_ids = flagged.withColumn("stretch", count_if("opens").over(window_spec))
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return (
        with_group_ids.groupBy(*keys, "stretch")
        .agg(*bounds, *aggregates)
        .drop("stretch")
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span with ``replacement``. Spans must be sorted and disjoint. Null stays null."""
    starts = array_prepend(spans["end"], lit(0))
    ends = array_append(spans["start"], length(text))
    retained_segments = zip_with(
        starts, ends, lambda start, end: text.substr(start + 1, end - start)
    )
    return when(size(spans) > 0, array_join(retained_segments, replacement)).otherwise(
        text
    )
