"""Reference DuckDB SQL for the evaluation queries."""

from reelrank.plans.shared_sql import (
    REPLIES_CTE,
    SNAPSHOTS_CTE,
    ranked_lists_ctes,
    activity_segment_sql,
    to_utc_sql,
)

FLAGGED_HOLDOUT = f"""SELECT * REPLACE ({to_utc_sql("ts")} AS ts), row_number() OVER (
    PARTITION BY user_id ORDER BY ts DESC, item_id DESC, event_type, interaction DESC NULLS LAST
) = 1 AS is_holdout FROM interactions"""

TRAINING_SEGMENTS = f"""SELECT user_id, count(*) - 1 AS history_count,
    {activity_segment_sql("count(*) - 1")} AS subpopulation
FROM interactions GROUP BY user_id"""


def _scored_targets_cte(k: int) -> str:
    return f"""scored AS (
    SELECT model, targets.*, rank AS target_rank, (rank IS NOT NULL)::INT AS hit,
        coalesce(1 / log2(rank + 1), 0) AS ndcg
    FROM targets CROSS JOIN (VALUES ('popularity'), ('item_item')) models(model)
    LEFT JOIN (SELECT model, user_id, item_id AS target_item, rank FROM lists WHERE rank <= {k})
        USING (model, user_id, target_item))"""


def _leave_last_out_ctes(fitted_on: str = "train", k: int = 10) -> str:
    return f"""WITH flagged AS MATERIALIZED ({FLAGGED_HOLDOUT}),
train AS (SELECT * FROM flagged WHERE NOT is_holdout),
targets AS (SELECT user_id, item_id AS target_item FROM flagged WHERE is_holdout),
{ranked_lists_ctes(fitted_on, "train", "targets")}, {_scored_targets_cte(k)}"""


_METRIC_AGGREGATES = (
    "avg(hit) AS hr_at_k, avg(ndcg) AS ndcg_at_k, count(*) AS num_users"
)

TARGET_RANKS = f"{_leave_last_out_ctes()} SELECT * FROM scored"

METRICS_OF_DEPLOYED_MODELS = f"""{_leave_last_out_ctes(fitted_on="interactions")}
SELECT model, 10 AS k, {_METRIC_AGGREGATES}, 'chronological_leave_last' AS split FROM scored GROUP BY model"""

METRICS_BY_SEGMENT = f"""{_leave_last_out_ctes()}
SELECT model, subpopulation, 10 AS k, {_METRIC_AGGREGATES}
FROM scored JOIN ({TRAINING_SEGMENTS}) USING (user_id) GROUP BY model, subpopulation"""

METRICS_BY_CUTOFF = f"""{_leave_last_out_ctes(k=100)}
SELECT model, k, avg(if(target_rank <= k, hit, 0)) AS hr_at_k,
    avg(if(target_rank <= k, ndcg, 0)) AS ndcg_at_k, count(*) AS num_users
FROM scored CROSS JOIN unnest([1, 5, 10, 20, 50, 100]) cutoffs(k) GROUP BY model, k"""

METRICS_ON_NEW_EVENTS = f"""WITH {SNAPSHOTS_CTE},
latest AS (SELECT user_id, max({to_utc_sql("ts")}) AS latest FROM interactions GROUP BY user_id),
targets AS (
    SELECT user_id, latest IS NOT NULL AS known_user,
        first(item_id ORDER BY ts, item_id) AS target_item
    FROM new_events LEFT JOIN latest USING (user_id)
    WHERE event_type = 'watch' AND (latest IS NULL OR ts > latest) GROUP BY ALL),
{ranked_lists_ctes("interactions", "interactions", "targets")}, {_scored_targets_cte(10)}
SELECT model, known_user, {_METRIC_AGGREGATES} FROM scored GROUP BY ALL"""

WEEKLY_POPULARITY_METRICS = f"""WITH weekly AS (
    SELECT *, date_trunc('week', {to_utc_sql("ts")})::DATE AS week FROM interactions),
targets AS (
    SELECT week AS week_start, user_id, first(item_id ORDER BY ts, item_id) AS item_id
    FROM weekly GROUP BY ALL),
train AS (SELECT * FROM (SELECT DISTINCT week_start FROM targets) JOIN weekly ON week < week_start),
scores AS (SELECT week_start, item_id, sum(coalesce(interaction, 0)) score FROM train GROUP BY ALL),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY week_start, user_id ORDER BY score DESC, item_id) rank
    FROM (SELECT week_start, user_id FROM targets) JOIN scores USING (week_start)
    ANTI JOIN train USING (week_start, user_id, item_id) QUALIFY rank <= 10)
SELECT week_start, train_rows, count(*) AS num_users, count(rank) / count(*) AS hr_at_k,
    avg(coalesce(1 / log2(rank + 1), 0)) AS ndcg_at_k
FROM targets JOIN (SELECT week_start, count(*) train_rows FROM train GROUP BY ALL)
    USING (week_start)
LEFT JOIN lists USING (week_start, user_id, item_id) GROUP BY ALL"""

SERVED_LIST_METRICS = f"""WITH {SNAPSHOTS_CTE}, {REPLIES_CTE},
targets AS (
    SELECT request_id, first(item_id ORDER BY ts, item_id) AS target
    FROM replies JOIN new_events USING (user_id)
    WHERE event_type = 'watch' AND epoch_us(ts) - epoch_us(finished_at) BETWEEN 1 AND 86400000000
    GROUP BY request_id)
SELECT coalesce(body ->> 'model', 'unknown') AS model, count(*) AS calls,
    count(target) AS scored_calls,
    avg((list_position(items, target) IS NOT NULL)::INT) FILTER (target IS NOT NULL) AS hit_rate,
    avg(coalesce(1 / log2(list_position(items, target) + 1), 0)) FILTER (target IS NOT NULL) AS ndcg
FROM replies LEFT JOIN targets USING (request_id)
WHERE status_code = 200 AND body IS NOT NULL GROUP BY ALL"""

CATALOG_COVERAGE = f"""WITH {ranked_lists_ctes("interactions", "interactions", "interactions")},
listings AS (
    SELECT model, count(*) AS n, row_number() OVER (PARTITION BY model ORDER BY count(*) DESC) place
    FROM lists WHERE rank <= 10 GROUP BY model, item_id)
SELECT model, (SELECT count(*) FROM popularity) AS catalog_items,
    coalesce(sum(n), 0)::BIGINT AS list_entries, count(n) AS listed_items,
    count(n) / greatest((SELECT count(*) FROM popularity), 1) AS coverage,
    coalesce(sum(n) FILTER (place <= 20) / sum(n), 0) AS top20_share
FROM (VALUES ('popularity'), ('item_item')) models(model) LEFT JOIN listings USING (model)
GROUP BY model"""
