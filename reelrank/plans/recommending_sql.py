"""DuckDB reference SQL for the expected results of the recommendation queries."""

from reelrank.plans.shared_sql import (
    ACCEPTED_REQUESTS_CTE,
    REPLIES_CTE,
    SNAPSHOTS_CTE,
    TOPIC_EVENTS_CTE,
    cooccurrence_sql,
    ranked_lists_ctes,
)

USER_HISTORIES = """SELECT user_id, list(item_id ORDER BY ts, item_id) AS history,
    count(*) AS history_count, count(DISTINCT item_id) AS distinct_items
FROM interactions GROUP BY user_id"""

UNSEEN_CANDIDATES = f"""WITH {REPLIES_CTE},
candidates AS (
    SELECT request_id, generate_subscripts(items, 1)::INT AS old_rank, user_id,
        unnest(items) item_id
    FROM replies)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY old_rank)::INT AS rank,
    old_rank, user_id, item_id
FROM candidates ANTI JOIN interactions USING (user_id, item_id) WHERE item_id IS NOT NULL"""

_ALL_USER_LISTS_CTES = ranked_lists_ctes("interactions", "interactions", "interactions")
_SELECT_TOP_TEN = "SELECT user_id, rank, item_id, score FROM lists WHERE rank <= 10"

POPULARITY_LISTS = (
    f"WITH {_ALL_USER_LISTS_CTES} {_SELECT_TOP_TEN} AND model = 'popularity'"
)

ITEM_ITEM_LISTS = (
    f"WITH {_ALL_USER_LISTS_CTES} {_SELECT_TOP_TEN} AND model = 'item_item'"
)

POPULARITY_LISTS_FROM_TOPICS = f"""WITH {TOPIC_EVENTS_CTE},
{ranked_lists_ctes("topic_interactions", "topic_interactions", "topic_interactions")}
{_SELECT_TOP_TEN} AND model = 'popularity'"""

ITEM_NEIGHBOURS = f"""SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_item_id)::INT AS rank,
    other_item_id, similarity
FROM ({cooccurrence_sql("interactions")}) QUALIFY rank <= 10"""

LISTS_WITH_FALLBACK = f"""WITH {ranked_lists_ctes("interactions", "interactions", "reco_requests")}
SELECT user_id, rank, item_id, score, if(known, 'item_item', 'popularity') AS model
FROM lists WHERE rank <= 10 AND lists.model = 'item_item'"""

ANSWERED_REQUESTS = f"""WITH {ACCEPTED_REQUESTS_CTE},
{ranked_lists_ctes("interactions", "interactions", "accepted")}
SELECT request_id, accepted.user_id, if(bool_or(known), 'item_item', 'popularity') AS model,
    coalesce(bool_or(known), false) AS personalized,
    coalesce(
        list(struct_pack(item_id, score := if(known, rank, score)) ORDER BY rank)
        FILTER (rank IS NOT NULL), []) AS recommendations
FROM accepted LEFT JOIN lists
    ON lists.user_id = accepted.user_id AND rank <= k AND lists.model = 'item_item'
GROUP BY request_id, accepted.user_id"""


def _stored_lists_sql(events_table: str) -> str:
    return f"""WITH {ranked_lists_ctes(events_table, events_table, events_table)}
SELECT user_id, coalesce(list(item_id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS items
FROM (SELECT DISTINCT user_id FROM {events_table})
    LEFT JOIN (FROM lists WHERE rank <= 10 AND model = 'item_item') USING (user_id)
GROUP BY user_id"""


LIST_CHANGES = f"""WITH {SNAPSHOTS_CTE},
all_events AS (
    SELECT user_id, item_id, interaction FROM interactions
    UNION ALL SELECT user_id, item_id, interaction FROM new_events)
SELECT user_id,
    CASE WHEN stored IS NULL THEN 'new' WHEN stored = items THEN 'same' ELSE 'changed' END
        AS list_change,
    items,
    [item FOR item IN items IF NOT list_contains(coalesce(stored, []), item)] AS added,
    [item FOR item IN coalesce(stored, []) IF NOT list_contains(items, item)] AS dropped
FROM ({_stored_lists_sql("all_events")})
    LEFT JOIN ({_stored_lists_sql("interactions")}) earlier(user_id, stored) USING (user_id)"""
