"""Helpers for measuring a DataFrame's shuffle size."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.scratch import materialize


def generate_events_with_long_ids(spark: SparkSession) -> DataFrame:
    """Generate events whose 128-character item IDs dominate the row size. Some IDs are null."""
    events_df = spark.range(3_000).selectExpr(
        "string(id div 30) AS user_id",
        "sha2(string(nullif(pmod(hash(id), 51), 50)), 512) AS item_id",
        "timestamp_seconds(id) AS ts",
        "double(nullif(id % 4, 3)) AS interaction",
        "'rate' AS event_type",
    )
    return materialize(events_df)


def measure_shuffle_bytes(df: DataFrame, metric: str = "shuffleBytesWritten") -> int:
    """Execute ``df`` and sum the bytes written by its exchanges. Reused exchanges count once.

    Set ``metric`` to "dataSize" to get the uncompressed size.
    """

    def sum_exchange_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_exchange_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_exchange_bytes(node.plan())
        children = node.children()
        child_bytes = sum(
            sum_exchange_bytes(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() != "Exchange":
            return child_bytes
        return child_bytes + node.metrics().apply(metric).value()

    df.toArrow()
    return sum_exchange_bytes(df._jdf.queryExecution().executedPlan())
