"""Tests for named queries with no exact SQL equivalent, using small, skewed and dirty tables."""

import json
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from reelrank import schemas
from reelrank.plans import drift, ingest
from reelrank.sources.tables import create_small_df, table_path
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.samples import (
    random_interactions,
)

ROWS = random_interactions(9)
DAY = date(2025, 4, 7)
NEW_ROWS = [
    ("fresh", "i1", None, 1.0, "watch"),
    ("fresh", "premiere", None, 1.0, "watch"),
    ("lost", "premiere", None, 1.0, "watch"),
    ("fresh", "i2", None, 4.5, "rate"),
    ("idle", "i2", None, 0.0, "rate"),
]
REQUESTS = [
    ("known", 1.0, "u3", 4),
    ("treated", 1.0, "u2", None),
    ("seen all", 1.0, "completist", 5),
    ("new", 1.0, "stranger", 2),
    ("new", 1.0, "stranger", 2),
    ("refused", 1.0, None, 0),
]
TABLES = {
    "interactions": ROWS,
    "watch_snapshots": [
        *((user, item, "2025-04-07", DAY) for user, item, *_ in NEW_ROWS[:3]),
        ("unreadable", "i1", "yesterday", DAY),
    ],
    "rate_snapshots": [
        ("fresh", "i2", 4.5, "1744000000", DAY),
        ("idle", "i2", -3.0, "0", DAY),
    ],
    "reco_requests": REQUESTS,
    "reco_responses": [(None, 1e30, 'x,"y"\\\n', *[None] * 6)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, rows in TABLES.items():
        create_small_df(spark, rows, schemas.TABLE_SCHEMAS[name]).write.parquet(
            table_path(tables_dir, name)
        )
    return str(tables_dir)


def check_and_score_recommendations(
    recs: list[tuple], ranked_unseen_items: list[tuple]
) -> float:
    """Assert that recommendations are complete, unique and unseen; return tie-aware recall@10."""
    scores = {(user, item): score for user, _, item, score in ranked_unseen_items}
    exact = [row for row in ranked_unseen_items if row[1] <= 10]
    cutoff_scores = {user: score for user, _, _, score in exact}
    assert sorted(row[:2] for row in recs) == sorted(row[:2] for row in exact)
    assert len({(user, item) for user, _, item, _ in recs}) == len(recs)
    return np.mean(
        [scores[user, item] >= cutoff_scores[user] - 1e-9 for user, _, item, _ in recs]
    )


def test_event_publish(spark, tables):
    messages = collect_sorted_rows(ingest.event_publish(spark, tables))
    assert_same_rows(
        [
            (topic, request_id, tuple(json.loads(body).values()))
            for topic, request_id, body in messages
        ],
        [
            (f"vod.{message_type}", row[0], row)
            for message_type in ("reco_requests", "reco_responses")
            for row in TABLES[message_type]
        ],
    )


def test_sketches_are_exact_on_a_small_table(spark, tables):
    counts = sorted(
        Counter(row[1] for row in ROWS).items(), key=lambda pair: (-pair[1], pair[0])
    )
    top_items = sorted(collect_sorted_rows(drift.approx_top_items(spark, tables)))
    assert [share for *_, share in top_items] == [
        count / len(ROWS) for _, count in counts[:20]
    ]
    assert all(dict(counts)[item] / len(ROWS) == share for _, item, share in top_items)

    pairs_by_week = defaultdict(list)
    for user, item, ts, *_ in ROWS:
        pairs_by_week[ts.date() - timedelta(days=ts.weekday())].append((user, item))
    assert_same_rows(
        drift.approx_cardinality_drift(spark, tables).drop(
            "users_delta", "items_delta"
        ),
        [
            (week, len(pairs), *(len(set(ids)) for ids in zip(*pairs)))
            for week, pairs in pairs_by_week.items()
        ],
    )
