"""Shared DuckDB SQL fragments for the expected results of the named queries.

The reference SQL is used for testing, so it favors readability over performance.
"""

ARM_EXPR = "CASE WHEN contains('02468ace', md5(user_id)[32]) THEN 'control' ELSE 'treatment' END"


def to_utc_sql(timestamp_expr: str) -> str:
    """Return SQL converting a TIMESTAMPTZ to a naive UTC timestamp in any session time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def event_time(expr: str) -> str:
    """Return SQL parsing epoch seconds or ISO 8601 text to a UTC timestamp, or NULL if invalid."""
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d{{1,10}}')
            THEN make_timestamp(try_cast({expr} AS BIGINT) * 1000000)
        WHEN NOT regexp_full_match({expr}, '{iso_pattern}') THEN NULL
        WHEN regexp_matches({expr}, '[+-]\d\d:\d\d$')
            THEN {to_utc_sql(f"try_cast({expr} AS TIMESTAMPTZ)")}
        ELSE try_cast(rtrim({expr}, 'Z') AS TIMESTAMP) END"""


def json_object_sql(expr: str) -> str:
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


def number(field: str) -> str:
    """Return SQL casting a number or numeric string field of ``body`` to DOUBLE, else NULL."""
    field_expr = f"(body ->> '{field}')"
    is_decimal = rf"regexp_full_match({field_expr}, '-?\d+(\.\d+)?([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_decimal} THEN try_cast({field_expr} AS DOUBLE) END"


def activity_segment_sql(count_expr: str) -> str:
    return f"CASE WHEN {count_expr} > 3 THEN 'hot' WHEN {count_expr} > 1 THEN 'warm' ELSE 'cold' END"


MESSAGES_CTE = f"""messages AS MATERIALIZED (
    SELECT *, {json_object_sql("try(decode(payload))")} AS body FROM topic_messages)"""

TOPIC_EVENTS_CTE = f"""{MESSAGES_CTE},
decoded AS (
    SELECT topic, partition_id, msg_offset, {to_utc_sql("arrived_at")} AS arrived_at, body,
        topic[5:] AS event_type, body ->> 'user_id' AS user_id, body ->> 'item_id' AS item_id,
        CASE WHEN topic = 'vod.rate' THEN {number("rating")} END AS rating,
        body ->> 'timestamp' AS ts
    FROM messages WHERE topic IN ('vod.watch', 'vod.rate')),
checked AS (
    SELECT *, {event_time("ts")} AS event_time,
        user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
        AND (event_type = 'watch' OR coalesce(rating BETWEEN 0 AND 5, false)) AS valid
    FROM decoded),
topic_interactions AS (
    SELECT event_type, partition_id, msg_offset, user_id, item_id, event_time AS ts,
        coalesce(rating, 1) AS interaction
    FROM checked WHERE valid AND event_time IS NOT NULL)"""


def _integer_field_sql(field: str) -> str:
    value_expr = number(field)
    return f"CASE WHEN {value_expr} % 1 = 0 THEN try_cast({value_expr} AS BIGINT) END AS {field}"


TOPIC_RESPONSES_CTE = f"""{MESSAGES_CTE},
topic_responses AS (
    SELECT partition_id, msg_offset, body ->> 'request_id' AS request_id,
        {number("timestamp")} AS ts, body ->> 'user_id' AS user_id, body ->> 'model' AS model,
        {_integer_field_sql("num_results")},
        CASE WHEN json_type(body, '$.personalized') = 'BOOLEAN'
            THEN (body ->> 'personalized') = 'true' END AS personalized,
        {_integer_field_sql("latency_ms")}, {_integer_field_sql("status_code")}, body ->> 'error' AS error_text
    FROM messages WHERE topic = 'vod.reco_responses' AND body IS NOT NULL)"""

REPLIES_CTE = f"""replies AS MATERIALIZED (
    SELECT *, {json_object_sql("reply_body")} AS body,
        [json_extract_string(entry, 'item_id')
            FOR entry IN json_extract(body, '$.recommendations[*]')] AS items
    FROM api_replies)"""

SNAPSHOTS_CTE = f"""snapshots AS (
    SELECT 'watch' AS event_type, snapshot_date, user_id, item_id, NULL::DOUBLE AS rating, ts
    FROM watch_snapshots
    UNION ALL SELECT 'rate', snapshot_date, user_id, item_id, rating, ts FROM rate_snapshots),
new_events AS (
    SELECT user_id, item_id, event_time AS ts,
        CASE WHEN event_type = 'watch' THEN 1 WHEN rating < 0 THEN 0 ELSE rating END AS interaction,
        event_type
    FROM (SELECT *, {event_time("ts")} AS event_time FROM snapshots)
        WHERE event_time IS NOT NULL)"""

ACCEPTED_REQUESTS_CTE = """accepted AS (
    SELECT DISTINCT request_id, ts, user_id, coalesce(k, 10) AS k FROM reco_requests
    WHERE user_id IS NOT NULL AND coalesce(k, 10) BETWEEN 1 AND 100)"""


def cooccurrence_sql(events_table: str) -> str:
    """Return a query for the co-occurrence similarity of item pairs in ``events_table``."""
    return f"""WITH n AS (SELECT user_id, item_id, count(*) AS n FROM {events_table} GROUP BY ALL)
    SELECT a.item_id, b.item_id AS other_item_id, sum(a.n * b.n)::DOUBLE AS similarity
    FROM n a JOIN n b ON a.user_id = b.user_id AND a.item_id != b.item_id GROUP BY ALL"""


def ranked_lists_ctes(train_table: str, history_table: str, users_table: str) -> str:
    """Return CTEs that rank each user's unseen items with the popularity and item-item models.

    In ``lists``, cold-start users get popularity scores for both values of ``model``.
    """
    return f"""popularity AS (
    SELECT item_id, sum(coalesce(interaction, 0)) AS score FROM {train_table} GROUP BY ALL),
similarities AS ({cooccurrence_sql(train_table)}),
seen AS (SELECT user_id, item_id, count(*) AS n FROM {history_table} GROUP BY ALL),
affinity AS (
    SELECT user_id, other_item_id AS item_id, sum(n * similarity) AS affinity
    FROM seen JOIN similarities USING (item_id) GROUP BY ALL),
unseen AS (
    SELECT *, user_id IN (SELECT user_id FROM seen) AS known
    FROM (SELECT DISTINCT user_id FROM {users_table} WHERE user_id IS NOT NULL) CROSS JOIN popularity
    ANTI JOIN seen USING (user_id, item_id)),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY model, user_id ORDER BY score DESC, item_id)::INT rank
    FROM (
        SELECT 'popularity' AS model, user_id, known, item_id, score FROM unseen
        UNION ALL
        SELECT 'item_item', user_id, known, item_id, if(known, coalesce(affinity, 0), score)
        FROM unseen LEFT JOIN affinity USING (user_id, item_id)))"""


VALID_RESPONSE_PREDICATE = """request_id IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL
    AND model IS NOT NULL AND personalized IS NOT NULL AND status_code IS NOT NULL
    AND num_results >= 0 AND latency_ms >= 0"""

DATED_RESPONSES_CTE = f"""dated AS (
    SELECT *, make_timestamp(floor(ts)::BIGINT // 3600 * 3600000000) AS hour_start
    FROM reco_responses WHERE {VALID_RESPONSE_PREDICATE} AND ts BETWEEN 0 AND 9e9)"""

RESPONSE_RATE_AGGREGATES = """count(*) AS responses,
    avg((status_code = 200 AND num_results >= 1 AND latency_ms <= 2000)::INT) AS proxy_success_rate,
    avg((status_code = 200 AND num_results >= 1)::INT) AS healthy_response_rate,
    avg(personalized::INT) AS personalized_rate,
    avg((status_code >= 400)::INT) AS error_rate"""

CALLS_CTE = f"""calls AS (
    SELECT *, {ARM_EXPR} AS ab_bucket, {to_utc_sql("logged_at")}::DATE AS log_date,
        coalesce(NOT failed AND num_results > 0, false) AS hit
    FROM service_log)"""
