"""Jobs over devices: app sessions and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import sessions
from martflow.operators.logs import typed_actions, typed_launches
from martflow.plans.logs import DAU_SQL, LINES_SQL, first_launches
from martflow.sources.tables import read_log_lines


def app_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each device's sessions, from one launch to the next, with what was done in each."""
    lines = read_log_lines(spark, base)
    return sessions.app_sessions(typed_launches(lines), typed_actions(lines))


def device_retention(spark: SparkSession, base: str) -> DataFrame:
    """For the devices first seen on each day, how many came back on every later day."""
    return sessions.retention(first_launches(spark, base))


# --- the same results in plain SQL (DuckDB) ---------------------------------

APP_SESSIONS_SQL = "WITH " + LINES_SQL + """,
used AS (
  SELECT json_extract_string(obj, '$.mid') AS mid, json_extract_string(obj, '$.uid') AS uid, ts, is_launch,
         CASE WHEN NOT is_launch THEN json_extract_string(obj, '$.eventId') END AS event_id
  FROM checked WHERE has_mid),
opened AS (
  SELECT *, max(CASE WHEN is_launch THEN ts END) OVER (PARTITION BY mid ORDER BY ts) AS opened FROM used)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, opened IS NOT NULL AS launched,
       count(*) FILTER (WHERE NOT is_launch) AS actions, count(*) FILTER (WHERE event_id = 'clickItem') AS clicks,
       count(*) FILTER (WHERE event_id = 'addCart') AS carts, count(*) FILTER (WHERE event_id = 'coupon') AS coupons,
       count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS accounts
FROM opened GROUP BY mid, opened
"""

DEVICE_RETENTION_SQL = DAU_SQL + """,
days AS (SELECT mid, logDate::DATE AS day, min(logDate::DATE) OVER (PARTITION BY mid) AS first FROM dau),
grid AS (
  SELECT first, devices, unnest(range(date_diff('day', first, (SELECT max(day) FROM days)) + 1))::INT AS day_number
  FROM (SELECT first, count(DISTINCT mid) AS devices FROM days GROUP BY first))
SELECT strftime(g.first, '%Y-%m-%d') AS first_date, day_number, devices, count(d.mid) AS active, count(d.mid) / devices AS retention
FROM grid g LEFT JOIN days d ON d.first = g.first AND d.day = g.first + day_number
GROUP BY g.first, day_number, devices
"""
