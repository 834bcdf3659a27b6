from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr, timestamp_seconds
from reelrank.operators import sketches
from reelrank.operators.kpis import select_dated_responses
from reelrank.sources.tables import read_table
from tests.helpers import assert_same_rows, at, collect_sorted_rows
from tests.samples import START


def build_chronological_interactions(*pairs: tuple[str, str]) -> list[tuple]:
    return [
        (*pair, START + timedelta(hours=n), 1.0, "watch")
        for n, pair in enumerate(pairs)
    ]


@pytest.mark.parametrize(
    "item",
    [
        "if(id % 3 = 0, '', string(floor(120000 / (id + 1))))",
        "if(id % 3 = 0, 'hit', string(id))",
        "string(id % 3)",
    ],
    ids=["long tail", "flat but for one", "three items"],
)
def test_estimated_top_items(spark, item):
    events_df = spark.range(120_000).selectExpr(f"{item} AS item_id")
    shares = {
        item_id: count / 120_000
        for item_id, count in collect_sorted_rows(events_df.groupBy("item_id").count())
    }
    top_items = sorted(collect_sorted_rows(sketches.estimate_frequent_items(events_df)))
    top_ids = [item_id for _, item_id, _ in top_items]
    assert [rank for rank, _, _ in top_items] == list(
        range(1, min(20, len(shares)) + 1)
    )
    assert len(set(top_ids)) == len(top_ids)
    assert top_items == sorted(top_items, key=lambda row: (-row[2], row[1]))
    assert all(
        abs(estimate - shares[item_id]) <= 0.001 for _, item_id, estimate in top_items
    )
    max_excluded_share = max(
        (shares[item_id] for item_id in shares.keys() - top_ids), default=0
    )
    assert max_excluded_share <= min(map(shares.get, top_ids)) + 0.002


def test_estimated_cardinalities_ignore_order_and_duplicates(spark):
    events_df = spark.range(300_000).select(
        expr("string(id % 100003) AS user_id"),
        expr("repeat('x', int(id % 5)) AS item_id"),
        timestamp_seconds(expr("(id % 14) * 86400") + int(START.timestamp())).alias(
            "ts"
        ),
    )
    baseline, with_duplicates = (
        sorted(
            collect_sorted_rows(
                sketches.estimate_weekly_cardinality(sketches.build_daily_sketches(df))
            )
        )
        for df in (events_df, events_df.union(events_df).repartition(3))
    )
    assert [row[2:] for row in baseline] == [row[2:] for row in with_duplicates]
    for week, (_, row_count, user_count, item_count, _, _) in enumerate(baseline):
        exact_user_count = len(
            {n % 100003 for n in range(300_000) if n % 14 // 7 == week}
        )
        assert (user_count, item_count) == (
            pytest.approx(exact_user_count, rel=0.05),
            5,
        )
        assert row_count == Counter(n % 14 // 7 for n in range(300_000))[week]
    assert baseline[0][4:] == (None, None)
    assert baseline[1][4:] == (abs(baseline[1][2] - baseline[0][2]) / baseline[0][2], 0)


def test_estimated_latency_percentiles(spark, data_dir):
    responses_df = read_table(spark, data_dir, "reco_responses")
    latencies = {}
    dated_df = select_dated_responses(responses_df).select("ts", "model", "latency_ms")
    for epoch_seconds, model, latency in collect_sorted_rows(dated_df):
        day = (at("1970-01-01") + timedelta(seconds=int(epoch_seconds))).date()
        latencies.setdefault((day, model), []).append(latency)
    estimates = collect_sorted_rows(
        sketches.estimate_daily_latency_percentiles(responses_df)
    )
    assert {row[:3] for row in estimates} == {
        (*key, len(group)) for key, group in latencies.items()
    }
    for day, model, count, *percentiles in estimates:
        values = np.array(latencies[day, model])
        for quantile, estimate in zip((0.5, 0.95), percentiles):
            assert (values < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_near_uniform_items_fall_back_to_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TRACKED_ITEMS", 20)
    events_df = spark.range(3020).selectExpr("string(3999 - id % 3000) AS item_id")
    expected = [(rank, str(3979 + rank), 2 / 3020) for rank in range(1, 21)]
    assert_same_rows(sketches.estimate_frequent_items(events_df), expected)
