"""DuckDB reference SQL for the expected results of the training queries."""

from reelrank.plans.shared_sql import SNAPSHOTS_CTE, cooccurrence_sql, to_utc_sql

POPULARITY_RANKING = """SELECT item_id, sum(coalesce(interaction, 0)) AS score,
    row_number() OVER (ORDER BY sum(coalesce(interaction, 0)) DESC, item_id) AS rank
FROM interactions GROUP BY item_id"""

ITEM_SIMILARITIES = cooccurrence_sql("interactions")

_ALL_EVENTS_CTE = f"""{SNAPSHOTS_CTE},
everything AS (
    SELECT user_id, item_id, coalesce(interaction, 0) AS weight, false AS is_new FROM interactions
    UNION ALL SELECT user_id, item_id, coalesce(interaction, 0), true FROM new_events)"""

UPDATED_POPULARITY = f"""WITH {_ALL_EVENTS_CTE}
SELECT item_id, sum(weight) FILTER (NOT is_new) AS old_score, sum(weight) AS score,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
        AS outcome,
    row_number() OVER (ORDER BY sum(weight) DESC, item_id) AS rank
FROM everything GROUP BY item_id"""

CHANGED_SIMILARITIES = f"""WITH {_ALL_EVENTS_CTE},
earlier AS ({cooccurrence_sql("interactions")}), later AS ({cooccurrence_sql("everything")})
SELECT item_id, other_item_id, coalesce(earlier.similarity, 0) AS old_similarity, later.similarity
FROM later LEFT JOIN earlier USING (item_id, other_item_id)
WHERE later.similarity IS DISTINCT FROM earlier.similarity"""

_IS_LATEST = """trained_at IS NOT NULL
    AND row_number() OVER (ORDER BY trained_at DESC NULLS LAST, version_id DESC) = 1 AS is_latest"""

_REGISTRY_RECORDS = (
    f"SELECT * REPLACE ({to_utc_sql('trained_at')} AS trained_at) FROM model_registry"
)

REGISTERED_VERSIONS = f"SELECT *, {_IS_LATEST} FROM ({_REGISTRY_RECORDS})"

VERSIONS_AFTER_RETRAINING = f"""SELECT *, {_IS_LATEST} FROM (
    SELECT *, NULL::BIGINT AS num_interactions FROM ({_REGISTRY_RECORDS})
        WHERE version_id != 'v20250421060000'
    UNION ALL
    SELECT 'v20250421060000', TIMESTAMP '2025-04-21 06:00:00', 'unknown', '1',
        ['popularity', 'item_item', 'als'], count(*)
    FROM interactions)"""
