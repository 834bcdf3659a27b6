"""Reference DuckDB SQL for the experiment queries."""

from reelrank.plans.shared_sql import (
    ACCEPTED_REQUESTS_CTE,
    ARM_EXPR,
    CALLS_CTE,
    activity_segment_sql,
)

USER_ARMS = f"""SELECT user_id, {ARM_EXPR} AS ab_bucket FROM (
    SELECT user_id FROM interactions
    UNION SELECT user_id FROM watch_snapshots UNION SELECT user_id FROM rate_snapshots)"""


def _active_model_sql(as_of_predicate: str) -> str:
    return f"""coalesce((
        SELECT requested_model FROM model_switches
        WHERE requested_model IN ('popularity', 'item_item', 'als') AND {as_of_predicate}
        ORDER BY switched_at DESC, switch_id DESC LIMIT 1), 'als') AS active_model"""


_ASSIGNED_MODEL = """CASE WHEN ab_bucket = 'treatment' THEN 'als'
    WHEN active_model = 'als' THEN 'item_item' ELSE active_model END"""

ROUTED_REQUESTS = f"""WITH {ACCEPTED_REQUESTS_CTE}
SELECT *, {_ASSIGNED_MODEL} AS model_version FROM (
    SELECT request_id, user_id, {ARM_EXPR} AS ab_bucket,
        {_active_model_sql("epoch_us(switched_at) / 1e6 <= ts")}
    FROM accepted)"""

ROUTING_MISMATCHES = f"""WITH {CALLS_CTE}
SELECT log_date, {_ASSIGNED_MODEL} AS expected_model, model_version, count(*) AS calls,
    count(DISTINCT user_id) AS users, {_ASSIGNED_MODEL} != model_version AS mismatch
FROM (SELECT *, {_active_model_sql("switched_at <= logged_at")} FROM calls) GROUP BY ALL"""

ARM_HIT_RATES = f"""WITH {CALLS_CTE}
SELECT ab_bucket, count(hit) AS requests, count(*) FILTER (hit) AS hits,
    coalesce(avg(hit::INT), 0) AS hit_rate
FROM (VALUES ('control'), ('treatment')) arms(ab_bucket) LEFT JOIN calls USING (ab_bucket)
GROUP BY ab_bucket"""

_ARM_TOTALS = """count(*) FILTER (ab_bucket = 'control') AS control_requests,
    count(*) FILTER (ab_bucket = 'control' AND hit) AS control_hits,
    count(*) FILTER (ab_bucket = 'treatment') AS treatment_requests,
    count(*) FILTER (ab_bucket = 'treatment' AND hit) AS treatment_hits"""

_Z_TEST_CTE = """tested AS (
    SELECT *, control_hits / greatest(control_requests, 1) AS control_hit_rate,
        treatment_hits / greatest(treatment_requests, 1) AS treatment_hit_rate,
        (control_hits + treatment_hits) / (control_requests + treatment_requests) AS pooled,
        treatment_hit_rate - control_hit_rate AS delta,
        CASE WHEN control_requests > 0 AND treatment_requests > 0 AND pooled NOT IN (0, 1) THEN
            delta / sqrt(pooled * (1 - pooled) * (1 / control_requests + 1 / treatment_requests))
        END AS z_score
    FROM totals)"""

_SELECT_WITHOUT_RATES = (
    "SELECT * EXCLUDE (control_hit_rate, treatment_hit_rate, pooled) FROM tested"
)

# Two-sided p-value: integrates the normal density from 0 to the z-score using the midpoint rule.
_P_VALUE = """abs(1 - abs(z_score) * sqrt(2 / pi()) * list_avg(
    list_transform(range(200000),
        lambda step: exp(-pow(z_score * (step + 0.5) / 200000, 2) / 2))))"""

TWO_PROPORTION_TEST = f"""WITH {CALLS_CTE}, totals AS (SELECT {_ARM_TOTALS} FROM calls), {_Z_TEST_CTE}
SELECT control_requests, control_hits, round_even(control_hit_rate, 4) AS control_hit_rate,
    treatment_requests, treatment_hits, round_even(treatment_hit_rate, 4) AS treatment_hit_rate,
    round_even(delta, 4) AS delta, round_even(z_score, 4) AS z_score, round_even(p, 4) AS p_value,
    if(p < 0.05 AND delta > 0, 'treatment_better', 'no_significant_difference') AS decision
FROM (SELECT *, {_P_VALUE} AS p FROM tested)"""

TESTS_BY_SEGMENT = f"""WITH {CALLS_CTE},
totals AS (
    SELECT {activity_segment_sql("events")} AS subpopulation, {_ARM_TOTALS}
    FROM calls LEFT JOIN (SELECT user_id, count(*) AS events FROM interactions GROUP BY ALL)
        USING (user_id)
    GROUP BY ALL),
{_Z_TEST_CTE} {_SELECT_WITHOUT_RATES}"""

CUMULATIVE_TESTS = f"""WITH {CALLS_CTE},
totals AS (
    SELECT days.log_date, {_ARM_TOTALS}
    FROM (SELECT DISTINCT log_date FROM calls) days JOIN calls ON calls.log_date <= days.log_date
    GROUP BY ALL),
{_Z_TEST_CTE} {_SELECT_WITHOUT_RATES}"""

DAILY_SAMPLE_RATIO = f"""WITH {CALLS_CTE},
days AS (
    SELECT log_date, count(DISTINCT user_id) FILTER (ab_bucket = 'control') AS control_users,
        count(DISTINCT user_id) FILTER (ab_bucket = 'treatment') AS treatment_users,
        (treatment_users - control_users) / sqrt(treatment_users + control_users) AS z_score
    FROM calls GROUP BY log_date)
SELECT *, p_value < 0.001 AS mismatch FROM (SELECT *, {_P_VALUE} AS p_value FROM days)"""
