"""Small synthetic datasets and brute-force reference implementations of the models."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta

from reelrank import schemas
from reelrank.operators.interactions import to_history
from reelrank.scratch import materialize
from reelrank.sources.tables import create_small_df
from tests.helpers import at

START = at("2025-03-03 10:00:00")
EVENTS_SCHEMA = (
    "event_type string, snapshot_date date, user_id string, item_id string, "
    "rating double, ts string"
)

# IDs that differ only in case, whitespace or Unicode normalisation, or sort differently in UTF-16.
EDGE_CASE_IDS = [
    "",
    " ",
    "10",
    "2",
    "02",
    "a",
    "A",
    "a ",
    'x,"y"\\',
    "l\nb",
    "é",
    "é",
    "Ｖ",
    "🎬",
]


def watches(**items_by_user: str) -> list[tuple]:
    """Build watch interactions from each user's items in time order, e.g. ``a="i1 i1 i2"``."""
    return [
        (user, item, START + timedelta(minutes=minute), 1.0, "watch")
        for user, items in items_by_user.items()
        for minute, item in enumerate(items.split())
    ]


def random_interactions(
    seed: int, num_users: int = 60, num_items: int = 45, num_rows: int = 600
) -> list[tuple]:
    """Generate interactions with skewed keys, ties, duplicates and null weights.

    One hot user and one hot item each account for a third of the rows. With an odd seed, one user
    has seen every item; with an even seed, two users share no items with any other user.
    """
    rng = random.Random(seed)
    user_ids = EDGE_CASE_IDS + [f"u{i}" for i in range(num_users)]
    item_ids = EDGE_CASE_IDS[::-1] + [f"i{i}" for i in range(num_items)]

    def sample_skewed_id(ids: list[str]) -> str:
        return (
            ids[0] if rng.random() < 1 / 3 else ids[int(len(ids) * rng.random() ** 2)]
        )

    def build_row(user: str, item: str) -> tuple:
        ts = START + timedelta(days=rng.randrange(30), hours=rng.randrange(2))
        if rng.random() < 0.7:
            return user, item, ts, 1.0, "watch"
        return user, item, ts, rng.choice([None, 0.0, 0.5, 4.0, 9.0]), "rate"

    rows = [
        build_row(sample_skewed_id(user_ids), sample_skewed_id(item_ids))
        for _ in range(num_rows)
    ]
    rows += rows[:20] + [
        build_row("loner", "own"),
        ("unmoved", "dull", START, 0.0, "rate"),
    ]
    if seed % 2:
        rows += [
            build_row("completist", item) for item in sorted({row[1] for row in rows})
        ]
    return rows


def create_interactions_df(spark, rows: list[tuple]):
    return create_small_df(spark, rows, schemas.INTERACTIONS_SCHEMA)


def create_history_df(spark, rows: list[tuple]):
    return materialize(to_history(create_interactions_df(spark, rows)))


def build_message_rows(
    topic: str, payloads: list, first_offset: int = 0
) -> list[tuple]:
    """Build messages one second apart. Dict payloads are serialised as JSON; others are sent as is."""
    encoded = (
        json.dumps(body) if isinstance(body, dict) else body for body in payloads
    )
    encoded = (body.encode() if isinstance(body, str) else body for body in encoded)
    return [
        (0, offset, START + timedelta(seconds=offset), body, topic)
        for offset, body in enumerate(encoded, first_offset)
    ]


def counts_by_user(rows: list[tuple]) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for user, item, *_ in rows:
        counts[user][item] += 1
    return counts


def brute_force_popularity(rows: list[tuple]) -> dict[str, float]:
    scores = defaultdict(float)
    for _, item, _, weight, _ in rows:
        scores[item] += weight or 0.0
    return scores


def brute_force_similarities(rows: list[tuple]) -> Counter:
    similarities = Counter()
    for counts in counts_by_user(rows).values():
        for item in counts:
            for other_item in counts.keys() - {item}:
                similarities[item, other_item] += float(
                    counts[item] * counts[other_item]
                )
    return similarities


def brute_force_recommendations(rows: list[tuple], score_fn, k: int) -> list[tuple]:
    """Return each user's top-k rows, ranking every unseen item by ``score_fn(user, item)``."""
    catalog = {row[1] for row in rows}
    recommendations = []
    for user, seen_items in counts_by_user(rows).items():
        top_k = sorted(
            (-score_fn(user, item), item) for item in catalog - seen_items.keys()
        )[:k]
        recommendations += [
            (user, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(top_k, 1)
        ]
    return recommendations


def brute_force_item_item_recommendations(rows: list[tuple], k: int) -> list[tuple]:
    counts = counts_by_user(rows)
    similarities = brute_force_similarities(rows)

    def score(user: str, item: str) -> float:
        return float(
            sum(
                n * similarities[seen_item, item]
                for seen_item, n in counts[user].items()
            )
        )

    return brute_force_recommendations(rows, score, k)
