"""DuckDB reference SQL for the expected results of the ingest queries."""

from reelrank.plans.shared_sql import (
    REPLIES_CTE,
    SNAPSHOTS_CTE,
    TOPIC_EVENTS_CTE,
    TOPIC_RESPONSES_CTE,
    event_time,
)

REJECTED_MESSAGES = f"""WITH {TOPIC_EVENTS_CTE}
SELECT topic, partition_id, msg_offset,
    CASE WHEN body IS NULL THEN ['bad_payload'] ELSE list_filter([
        CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
        CASE WHEN item_id IS NULL THEN 'missing_item_id' END,
        CASE WHEN ts IS NULL THEN 'missing_timestamp' END,
        CASE WHEN event_type = 'watch' OR rating BETWEEN 0 AND 5 THEN NULL
            WHEN (body ->> 'rating') IS NULL THEN 'missing_rating' ELSE 'bad_rating' END
    ], lambda reason: reason IS NOT NULL) END AS reasons
FROM checked WHERE NOT valid"""

DAILY_INGEST_LOSSES = f"""WITH {TOPIC_EVENTS_CTE}
SELECT topic, arrived_at::DATE AS arrival_date, count(*) AS messages,
    count(*) FILTER (body IS NULL) AS undecodable,
    count(*) FILTER (body IS NOT NULL AND NOT valid) AS invalid,
    count(*) FILTER (valid AND event_time IS NULL) AS unreadable_time,
    count(*) FILTER (valid AND event_time IS NOT NULL) AS usable,
    avg((NOT valid OR event_time IS NULL)::INT) AS loss_rate
FROM checked GROUP BY ALL"""

TYPED_RESPONSES = f"WITH {TOPIC_RESPONSES_CTE} SELECT * FROM topic_responses"

FLATTENED_REPLIES = f"""WITH {REPLIES_CTE}
SELECT request_id, epoch_us(finished_at) / 1e6 AS ts, user_id,
    CASE WHEN failed THEN 'error'
        WHEN json_type(body, '$.model') = 'VARCHAR' THEN body ->> 'model'
            ELSE 'unknown' END AS model,
    if(failed, 0, coalesce(json_array_length(body, '$.recommendations'), 0))::BIGINT AS num_results,
    coalesce(NOT failed AND (body -> 'personalized')::VARCHAR = 'true', false) AS personalized,
    trunc((epoch_us(finished_at) - epoch_us(started_at)) / 1000)::BIGINT AS latency_ms,
    coalesce(status_code, 599) AS status_code,
    CASE WHEN failed THEN coalesce(
        error_text, if(status_code IS NULL, 'no reply', 'reply is not a JSON object')
    ) END AS error_text
FROM (SELECT *, status_code IS NULL OR body IS NULL AS failed FROM replies)"""

ALL_SNAPSHOT_ROWS = f"WITH {SNAPSHOTS_CTE} SELECT * FROM snapshots"

SNAPSHOTS_AFTER_CORRECTION = f"""WITH {SNAPSHOTS_CTE},
last_day AS (SELECT *, event_type = 'rate'
    AND snapshot_date = (SELECT max(snapshot_date) FROM rate_snapshots) AS replaced FROM snapshots)
SELECT * EXCLUDE (replaced) FROM last_day
WHERE NOT replaced OR rating BETWEEN 0 AND 5
    OR NOT EXISTS (SELECT 1 FROM last_day WHERE replaced AND rating BETWEEN 0 AND 5)"""

SNAPSHOT_QUALITY_COUNTS = f"""WITH {SNAPSHOTS_CTE}
SELECT event_type, snapshot_date, count(*) AS row_count,
    count(*) FILTER (event_time IS NULL) AS unreadable_rows,
    count(*) FILTER (event_time::DATE < snapshot_date) AS late_rows,
    count(*) FILTER (event_type = 'rate' AND coalesce(rating, -1) NOT BETWEEN 0
        AND 5) AS bad_ratings,
    count(*) - count(DISTINCT (user_id, item_id, rating, ts)) AS repeated_rows
FROM (SELECT *, {event_time("ts")} AS event_time FROM snapshots) GROUP BY ALL"""

SNAPSHOT_INTERACTIONS = f"WITH {SNAPSHOTS_CTE} SELECT * FROM new_events"

MERGED_DAILY_TOTALS = f"""WITH {SNAPSHOTS_CTE}
SELECT make_timestamp(time)::DATE AS event_date, event_type, count(*) AS row_count,
    count(*) FILTER (is_new) AS new_rows, count(DISTINCT user_id) AS users,
    sum(coalesce(interaction, 0)) AS total_weight
FROM (
    SELECT user_id, epoch_us(ts) AS time, interaction, event_type, false AS is_new FROM interactions
    UNION ALL SELECT user_id, epoch_us(ts), interaction, event_type, true FROM new_events)
GROUP BY ALL"""
