"""DuckDB reference SQL for the expected streaming output after all input is processed."""

from reelrank.plans.shared_sql import (
    DATED_RESPONSES_CTE,
    RESPONSE_RATE_AGGREGATES,
    SNAPSHOTS_CTE,
    TOPIC_EVENTS_CTE,
    cooccurrence_sql,
    activity_segment_sql,
    to_utc_sql,
)

VALID_EVENTS = f"""WITH {TOPIC_EVENTS_CTE}
SELECT event_type, partition_id, msg_offset, arrived_at::DATE AS snapshot_date,
    user_id, item_id, rating, ts
FROM checked WHERE valid"""

TOPIC_INTERACTIONS = f"WITH {TOPIC_EVENTS_CTE} SELECT * FROM topic_interactions"

RECENT_EVENTS = f"""WITH {TOPIC_EVENTS_CTE}
SELECT event_type, row_number() OVER (
        PARTITION BY event_type ORDER BY arrived_at DESC, partition_id DESC, msg_offset DESC
    )::INT AS recency, arrived_at, partition_id, msg_offset, user_id, item_id, rating, ts
FROM checked WHERE valid QUALIFY recency <= 100"""

LIVE_POPULARITY = f"""WITH {TOPIC_EVENTS_CTE}
SELECT item_id, sum(coalesce(interaction, 0)) AS score, count(*) FILTER (streamed) AS stream_events
FROM (
    SELECT item_id, interaction, false AS streamed FROM interactions
    UNION ALL SELECT item_id, interaction, true FROM topic_interactions)
GROUP BY item_id"""

WATCH_COOCCURRENCE = f"""WITH {SNAPSHOTS_CTE},
watches AS (SELECT * FROM new_events WHERE event_type = 'watch')
SELECT * FROM ({cooccurrence_sql("watches")})"""

USER_ACTIVITY = f"""SELECT user_id, count(*) AS event_count,
    count(DISTINCT item_id) AS distinct_items, {activity_segment_sql("count(*)")} AS subpopulation,
    max({to_utc_sql("ts")}) AS last_ts, last(item_id ORDER BY ts, item_id) AS last_item
FROM interactions GROUP BY user_id"""

HOURLY_KPIS = f"""WITH {DATED_RESPONSES_CTE}
SELECT hour_start, model, {RESPONSE_RATE_AGGREGATES} FROM dated GROUP BY ALL"""

DAILY_ITEM_DRIFT = """WITH baseline AS (
    SELECT item_id, count(*) / sum(count(*)) OVER () AS share
    FROM interactions WHERE event_type = 'watch' GROUP BY item_id
        ORDER BY share DESC, item_id LIMIT 20),
days AS (SELECT snapshot_date, count(*) AS watches FROM watch_snapshots GROUP BY ALL),
signed_shares AS (
    SELECT snapshot_date, watches, item_id, count(*) / watches AS share
    FROM watch_snapshots JOIN days USING (snapshot_date) GROUP BY snapshot_date, watches, item_id
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY count(*) DESC, item_id) <= 20
    UNION ALL SELECT snapshot_date, watches, item_id, -share FROM days CROSS JOIN baseline)
SELECT snapshot_date, watches, sum(gap) / 2 AS statistic,
    round(sum(gap) / 2, 12) > 0.2 drift_detected
FROM (SELECT snapshot_date, watches, item_id, abs(sum(share)) AS gap FROM signed_shares
    GROUP BY ALL)
GROUP BY ALL"""

REQUEST_OUTCOMES = """SELECT asked.request_id, asked.user_id, count(reply.ts) AS responses,
    count(reply.ts) > 0 AS answered, min(reply.ts - asked.ts) AS wait_seconds
FROM (SELECT DISTINCT * FROM reco_requests) asked LEFT JOIN reco_responses reply
    ON reply.request_id = asked.request_id AND reply.ts - asked.ts BETWEEN 0 AND 20
GROUP BY ALL"""
