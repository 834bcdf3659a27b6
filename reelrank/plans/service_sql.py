"""DuckDB reference SQL for the expected results of the service queries."""

from reelrank.plans.shared_sql import (
    ACCEPTED_REQUESTS_CTE,
    ARM_EXPR,
    CALLS_CTE,
    DATED_RESPONSES_CTE,
    RESPONSE_RATE_AGGREGATES,
    TOPIC_RESPONSES_CTE,
    VALID_RESPONSE_PREDICATE,
    to_utc_sql,
)

_P95 = "quantile_cont(latency_ms, 0.95) AS latency_ms_p95"

RESPONSE_FAILURES = """SELECT * FROM (
    SELECT column_name, 'not_null' AS check_name, failures FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (error_text))) FROM reco_responses)
        ON COLUMNS(*) INTO NAME column_name VALUE failures)
    UNION ALL SELECT 'num_results', 'not_negative', count(*) FROM reco_responses
        WHERE num_results < 0
    UNION ALL SELECT 'latency_ms', 'not_negative', count(*) FROM reco_responses
        WHERE latency_ms < 0)
WHERE failures > 0"""


def _overall_kpis_sql(responses_table: str, raw_source: str) -> str:
    return f"""SELECT make_timestamp(round(earliest * 1e6)::BIGINT) AS window_start,
    make_timestamp(round(latest * 1e6)::BIGINT) AS window_end, responses,
    (SELECT count(*) FROM {raw_source}) - responses AS rejected,
    coalesce(proxy_success_rate, 0) AS proxy_success_rate,
    coalesce(healthy_response_rate, 0) AS healthy_response_rate,
    coalesce(personalized_rate, 0) AS personalized_rate,
    coalesce(latency_ms_p95, 0) AS latency_ms_p95, coalesce(error_rate, 0) AS error_rate
FROM (
    SELECT min(ts) FILTER (ts BETWEEN 0 AND 9e9) AS earliest,
        max(ts) FILTER (ts BETWEEN 0 AND 9e9) AS latest, {RESPONSE_RATE_AGGREGATES}, {_P95}
    FROM {responses_table} WHERE {VALID_RESPONSE_PREDICATE})"""


TOPIC_KPIS = f"""WITH {TOPIC_RESPONSES_CTE}
{_overall_kpis_sql("topic_responses", "topic_messages WHERE topic = 'vod.reco_responses'")}"""

STORED_KPIS = _overall_kpis_sql("reco_responses", "reco_responses")

KPIS_BY_MODEL = f"""SELECT model, responses, proxy_success_rate, personalized_rate
FROM (SELECT model, {RESPONSE_RATE_AGGREGATES} FROM reco_responses WHERE {VALID_RESPONSE_PREDICATE} GROUP BY model)"""

TRAILING_DAY_KPIS = f"""WITH {DATED_RESPONSES_CTE}
SELECT hour_start + to_hours(ahead) AS window_end, {RESPONSE_RATE_AGGREGATES}, {_P95}
FROM dated CROSS JOIN range(1, 25) hours(ahead) GROUP BY ALL"""

KPIS_BY_VERSION = f"""WITH {DATED_RESPONSES_CTE}
SELECT version_id, {RESPONSE_RATE_AGGREGATES}, {_P95} FROM (
    SELECT *, coalesce((
        SELECT version_id FROM model_registry WHERE epoch_us(trained_at) / 1e6 <= ts
        ORDER BY trained_at DESC, version_id DESC LIMIT 1), 'none') AS version_id
    FROM dated)
GROUP BY version_id"""

CALL_COUNTERS = f"""WITH {CALLS_CTE}
SELECT 'recommend_requests_total' AS counter_name, model_version, ab_bucket, count(*) AS calls
FROM calls WHERE NOT failed GROUP BY ALL
UNION ALL SELECT 'recommend_errors_total', model_version, 'all', count(*)
FROM calls WHERE failed GROUP BY ALL"""

CUMULATIVE_LATENCY = """SELECT model_version, upper_bound,
    count(*) FILTER (latency_s <= upper_bound::DOUBLE) AS calls,
    count(*) AS total_calls, sum(latency_s) AS total_seconds
FROM service_log CROSS JOIN
    unnest(['0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1.0', '2.5', '5.0', '+Inf'])
    bounds(upper_bound)
WHERE NOT failed AND latency_s IS NOT NULL GROUP BY ALL"""

MODEL_COSTS = """WITH speeds AS (
    SELECT model_version AS model, 1000 * quantile_cont(latency_s, 0.5) AS latency_ms_p50,
        1000 * quantile_cont(latency_s, 0.95) AS latency_ms_p95,
        if(sum(latency_s) > 0, count(*) / sum(latency_s), 0) AS throughput_rps
    FROM service_log WHERE NOT failed AND latency_s IS NOT NULL GROUP BY ALL)
SELECT model,
    coalesce((SELECT try((file_text ->> 'train_seconds')::DOUBLE) FROM model_files
        WHERE file_path = model || '/metadata.json'), 0) AS train_seconds,
    coalesce((SELECT round_even(sum(size_bytes) / 1048576, 4) FROM model_files
        WHERE starts_with(file_path, model || '/')), 0) AS model_size_mb,
    * EXCLUDE (model)
FROM speeds"""

REQUESTS_WITH_PROVENANCE = f"""WITH {ACCEPTED_REQUESTS_CTE}
SELECT request_id, user_id, {ARM_EXPR} AS ab_bucket,
    if(ab_bucket = 'control', 'item_item', 'als') AS model_version,
    'v1.0' AS data_snapshot_id, 'unknown' AS git_sha, 'unknown' AS image_digest
FROM accepted"""

TRACED_BUILDS = f"""WITH builds AS (
    SELECT coalesce(data_snapshot_id, 'unknown') AS data_snapshot_id,
        coalesce(git_sha, 'unknown') AS git_sha, coalesce(image_digest, 'unknown') AS image_digest,
        count(*) AS calls, count(*) FILTER (failed) AS failed_calls,
            count(DISTINCT user_id) AS users,
        min({to_utc_sql("logged_at")}) AS first_seen, max({to_utc_sql("logged_at")}) AS last_seen
    FROM service_log GROUP BY 1, 2, 3)
SELECT *, coalesce((
    SELECT list(version_id ORDER BY version_id) FROM model_registry
    WHERE starts_with(model_registry.git_sha, builds.git_sha)
        AND builds.git_sha NOT IN ('', 'unknown')
), []) AS versions FROM builds"""
