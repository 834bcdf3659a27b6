"""Reference DuckDB SQL for the drift queries."""

from reelrank.plans.shared_sql import SNAPSHOTS_CTE, to_utc_sql

NUMBERED_HALVES = f"""WITH numbered AS (
    SELECT row_number() OVER (ORDER BY ts, user_id, item_id, event_type, interaction NULLS FIRST)
        AS row_position, * REPLACE ({to_utc_sql("ts")} AS ts), count(*) OVER () AS n
    FROM interactions)
SELECT 'baseline' AS period, * EXCLUDE (n) FROM numbered WHERE row_position <= greatest(n // 2, 1)
UNION ALL SELECT 'current', * EXCLUDE (n) FROM numbered WHERE row_position > n // 2"""

_HALVES_CTE = f"periods AS (SELECT 0 AS comparison, * FROM ({NUMBERED_HALVES}))"

# Requires a ``periods`` CTE that labels each event with a ``comparison`` key and a ``period``.
_DRIFT_CHECK_CTES = """observations AS (
    SELECT comparison, period, 'item_distribution_tvd' AS check_name, item_id AS label FROM periods
    UNION ALL SELECT comparison, period, 'user_activity_tvd', count(*)::VARCHAR
    FROM periods GROUP BY comparison, period, user_id),
kept AS (
    SELECT *, n / sum(n) OVER one_period AS share
    FROM (SELECT *, count(*) AS n FROM observations GROUP BY ALL)
    WINDOW one_period AS (PARTITION BY comparison, period, check_name)
    QUALIFY row_number() OVER (one_period ORDER BY n DESC, label) <= 20),
shares AS (
    SELECT comparison, check_name, label,
        sum(if(period = 'baseline', share, 0)) AS baseline_share,
        sum(if(period = 'current', share, 0)) AS current_share,
        abs(sum(if(period = 'current', share, -share))) / 2 AS contribution
    FROM kept GROUP BY ALL),
sizes AS (
    SELECT comparison, period, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
    FROM periods GROUP BY ALL),
changes AS (
    SELECT comparison, abs(b.users - a.users) / a.users users,
        abs(b.items - a.items) / a.items items
    FROM sizes a JOIN sizes b USING (comparison) WHERE a.period = 'baseline'
        AND b.period = 'current'),
checks AS (
    SELECT *, 0.2::DOUBLE AS threshold, round(statistic, 12) > 0.2 AS drift_detected
    FROM (
        SELECT comparison, check_name, sum(contribution) AS statistic
        FROM shares SEMI JOIN changes USING (comparison) GROUP BY ALL
        UNION ALL SELECT comparison, 'unique_users_delta_pct', users FROM changes
        UNION ALL SELECT comparison, 'unique_items_delta_pct', items FROM changes))"""

DRIFT_BETWEEN_HALVES = (
    f"WITH {_HALVES_CTE}, {_DRIFT_CHECK_CTES} SELECT * EXCLUDE (comparison) FROM checks"
)

ITEM_SHARE_CHANGES = f"""WITH {_HALVES_CTE}, {_DRIFT_CHECK_CTES}
SELECT label AS item_id, baseline_share, current_share, contribution
FROM shares WHERE check_name = 'item_distribution_tvd'"""

ACTIVITY_SHARE_CHANGES = f"""WITH {_HALVES_CTE}, {_DRIFT_CHECK_CTES}
SELECT try_cast(label AS BIGINT) AS events_per_user, baseline_share, current_share, contribution
FROM shares WHERE check_name = 'user_activity_tvd'"""

DRIFT_OF_NEW_EVENTS = f"""WITH {SNAPSHOTS_CTE},
periods AS (
    SELECT 0 AS comparison, 'current' AS period, user_id, item_id FROM new_events
    UNION ALL SELECT 0, 'baseline', user_id, item_id FROM interactions
    QUALIFY row_number() OVER (ORDER BY ts DESC, user_id DESC, item_id DESC)
        <= (SELECT count(*) FROM new_events)),
{_DRIFT_CHECK_CTES} SELECT * EXCLUDE (comparison) FROM checks"""

DRIFT_BETWEEN_WEEKS = f"""WITH weekly AS (
    SELECT *, date_trunc('week', {to_utc_sql("ts")})::DATE AS week FROM interactions),
periods AS (
    SELECT week AS comparison, 'current' AS period, user_id, item_id FROM weekly
    UNION ALL SELECT week + 7, 'baseline', user_id, item_id FROM weekly),
{_DRIFT_CHECK_CTES} SELECT * RENAME (comparison AS week_start) FROM checks"""

TOP_ITEM_SHARES = """SELECT row_number() OVER (ORDER BY count(*) DESC, item_id)::INT AS rank,
    item_id, count(*) AS events, count(*) / sum(count(*)) OVER () AS share
FROM interactions GROUP BY item_id QUALIFY rank <= 20"""
