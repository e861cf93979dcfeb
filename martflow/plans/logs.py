"""Jobs over collected app log lines: typed logs, quarantine, routing, device activity.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
input tables, and returns a lazy DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over the raw tables (DuckDB dialect); tests compare
the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.clock import zoned_date, zoned_hour
from martflow.operators.activity import dau_table, first_launch_per_day, first_seen
from martflow.operators.activity import device_day_activity as device_day_counts
from martflow.operators.logs import (actions_of, launches_of, line_rejects, misrouted_lines, routed_lines,
                                     typed_actions, typed_launches)
from martflow.sources.tables import read_log_lines

# The shop's own time zone, for reports by local day.
SHOP_TIME_ZONE = "Asia/Shanghai"

# Binary logarithm of a distinct-count sketch's registers: a standard error of
# 0.8%.  Small counts are exact, and estimates are promised within 5%.
SKETCH_SIZE = 14


def typed_startup_logs(spark: SparkSession, base: str) -> DataFrame:
    """Every launch line as a typed startup record with stamped ts, day and hour."""
    return typed_launches(read_log_lines(spark, base))


def typed_event_logs(spark: SparkSession, base: str) -> DataFrame:
    """Every action line as a typed event record with stamped ts, day and hour."""
    return typed_actions(read_log_lines(spark, base))


def log_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are not JSON objects or name no device, with the reason."""
    return line_rejects(read_log_lines(spark, base))


def misrouted_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Action logs that the substring routing rule sends to the launch topic."""
    return misrouted_lines(read_log_lines(spark, base))


def collect_and_route_logs(spark: SparkSession, base: str) -> DataFrame:
    """Stamped, routed JSON-object lines (the batch form of the collector)."""
    return routed_lines(read_log_lines(spark, base))


def first_launches(spark: SparkSession, base: str) -> DataFrame:
    """First launch per device and UTC day, keeping line_id for tie-breaks."""
    return first_launch_per_day(launches_of(read_log_lines(spark, base)))


def daily_active_device_table(spark: SparkSession, base: str) -> DataFrame:
    """Each device's first launch of each UTC day."""
    return dau_table(first_launches(spark, base))


def dau_day_repair(spark: SparkSession, base: str, day: str = "2025-06-15") -> DataFrame:
    """The rows of one day of the daily-active-device table, rebuilt from the log lines.

    The day filter sits on the receive time, so the scan reads only lines
    received that day (``received_at`` is compared as a UTC range).
    """
    lines = read_log_lines(spark, base)
    start = F.timestamp_seconds(F.unix_date(F.to_date(F.lit(day))).cast("bigint") * F.lit(86400))
    day_lines = lines.where((F.col("received_at") >= start)
                            & (F.col("received_at") < start + F.expr("INTERVAL 1 DAY")))
    return dau_table(first_launch_per_day(launches_of(day_lines))).where(F.col("logDate") == F.lit(day))


def dau_by_local_day(spark: SparkSession, base: str, tz: str = SHOP_TIME_ZONE) -> DataFrame:
    """Active devices by the local day and hour (zone ``tz``) of their first launch of that local day.

    The same first-launch rule as the daily-active-device table, with days
    and hours taken in the shop's zone, so a local evening is not split
    across two UTC days.
    """
    launches = launches_of(read_log_lines(spark, base))
    local = launches.withColumn("logDate", zoned_date("ts", tz)).withColumn("logHour", zoned_hour("ts", tz))
    return first_launch_per_day(local).groupBy("logDate", "logHour").agg(F.count("*").alias("dau"))


def device_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """Per device, the UTC day and time of its first launch ever."""
    return first_seen(first_launches(spark, base))


def device_day_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per device and day: launches, actions, coupons, clicks, accounts, first/last ts."""
    lines = read_log_lines(spark, base)
    return device_day_counts(typed_launches(lines), typed_actions(lines))


def approx_dau_by_day(spark: SparkSession, base: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct launching devices per day (HyperLogLog sketch per day).

    A sketch ignores repeats, so copies of a line need not be removed first;
    that saves a shuffle of every typed launch.
    """
    launches = launches_of(read_log_lines(spark, base))
    return (launches.groupBy("logDate")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("mid", size)).cast("double").alias("devices_estimate")))


def approx_active_accounts_by_hour(spark: SparkSession, base: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct accounts per day and hour over launches and actions.

    Copies of a line are not removed first: the sketch ignores repeats.
    """
    lines = read_log_lines(spark, base)
    both = (launches_of(lines).select("logDate", "logHour", "uid")
            .unionByName(actions_of(lines).select("logDate", "logHour", "uid")))
    return (both.where(F.col("uid").isNotNull() & (F.col("uid") != F.lit("")))
            .groupBy("logDate", "logHour")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("uid", size)).cast("double").alias("accounts_estimate")))


# --- the same results in plain SQL (DuckDB) ---------------------------------

# Distinct log lines, each with its stamped ts and a parse verdict.
LINES_SQL = """
lines AS (SELECT DISTINCT * FROM log_lines),
parsed AS (
  SELECT line_id, host, received_at, body, epoch_us(received_at) // 1000 AS ts,
         coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_object
  FROM lines),
described AS (
  SELECT *, CASE WHEN is_object THEN body END AS obj,
         strftime(epoch_ms(ts), '%Y-%m-%d') AS logDate, strftime(epoch_ms(ts), '%H') AS logHour,
         contains(body, 'startup') AS is_launch
  FROM parsed),
checked AS (
  SELECT *, coalesce(json_type(obj, '$.mid') = 'VARCHAR' AND json_extract_string(obj, '$.mid') <> '', false) AS has_mid
  FROM described)
"""


def _members(names):
    return ", ".join(f"json_extract_string(obj, '$.{n}') AS \"{n}\"" for n in names)


TYPED_STARTUP_LOGS_SQL = ("WITH " + LINES_SQL + """
SELECT line_id, """ + _members(("mid", "uid", "appId", "area", "os", "channel", "logType", "version")) + """,
       ts, logDate, logHour
FROM checked WHERE is_launch AND has_mid
""")

TYPED_EVENT_LOGS_SQL = ("WITH " + LINES_SQL + """
SELECT line_id, """ + _members(("mid", "uid", "appId", "area", "os", "logType", "eventId", "pageId",
                                "nextPageId", "itemId")) + """,
       ts, logDate, logHour
FROM checked WHERE NOT is_launch AND has_mid
""")

LOG_LINE_REJECTS_SQL = ("WITH " + LINES_SQL + """
SELECT line_id, host, received_at, CASE WHEN NOT is_object THEN 'bad_json' ELSE 'no_mid' END AS reason, body
FROM checked WHERE NOT has_mid
""")

MISROUTED_LOG_LINES_SQL = ("WITH " + LINES_SQL + """
SELECT line_id, received_at, json_extract_string(obj, '$.logType') AS "logType",
       json_extract_string(obj, '$.mid') AS mid
FROM checked
WHERE is_launch AND is_object AND coalesce(json_extract_string(obj, '$.logType') <> 'startup', true)
""")

# First launch per device and day: smallest ts, then smallest line_id.
DAU_SQL = ("WITH " + LINES_SQL + """,
launches AS (
  SELECT line_id, """ + _members(("mid", "uid", "appId", "area", "os", "channel", "logType", "version")) + """,
         ts, logDate, logHour
  FROM checked WHERE is_launch AND has_mid),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY logDate, mid ORDER BY ts, line_id) AS rn FROM launches),
dau AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
""")

DAILY_ACTIVE_DEVICE_TABLE_SQL = DAU_SQL + """
SELECT mid, uid, "appId", area, os, channel, "logType", version, ts, logDate, logHour FROM dau
"""

DAU_DAY_REPAIR_SQL = DAU_SQL + """
SELECT mid, uid, "appId", area, os, channel, "logType", version, ts, logDate, logHour FROM dau
WHERE logDate = '2025-06-15'
"""

DEVICE_FIRST_SEEN_SQL = DAU_SQL + """,
firsts AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, line_id) AS rn FROM dau)
SELECT mid, ts AS first_ts, strftime(epoch_ms(ts), '%Y-%m-%d') AS first_date, uid AS first_uid
FROM firsts WHERE rn = 1
"""

DEVICE_DAY_ACTIVITY_SQL = ("WITH " + LINES_SQL + """,
typed AS (
  SELECT logDate, json_extract_string(obj, '$.mid') AS mid, json_extract_string(obj, '$.uid') AS uid, ts,
         is_launch, CASE WHEN NOT is_launch THEN json_extract_string(obj, '$.eventId') END AS event_id
  FROM checked WHERE has_mid)
SELECT logDate AS "logDate", mid,
       count(*) FILTER (WHERE is_launch) AS launches,
       count(*) FILTER (WHERE NOT is_launch) AS actions,
       count(*) FILTER (WHERE event_id = 'coupon') AS coupons,
       count(*) FILTER (WHERE event_id = 'clickItem') AS clicks,
       count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS accounts,
       count(DISTINCT CASE WHEN uid <> '' AND event_id = 'coupon' THEN uid END) AS coupon_accounts,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM typed GROUP BY logDate, mid
""")

# Device-days per day and hour of first launch (what the live hourly view converges to).
LIVE_HOURLY_DAU_SQL = DAU_SQL + """
SELECT logDate, logHour, count(*) AS dau FROM dau GROUP BY logDate, logHour
"""

# Devices by local day and hour in the shop's zone, which keeps UTC+8 all year.
DAU_BY_LOCAL_DAY_SQL = ("WITH " + LINES_SQL + """,
launches AS (
  SELECT line_id, json_extract_string(obj, '$.mid') AS mid, ts,
         strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS local_date,
         strftime(epoch_ms(ts + 28800000), '%H') AS local_hour
  FROM checked WHERE is_launch AND has_mid),
firsts AS (
  SELECT * FROM launches QUALIFY row_number() OVER (PARTITION BY local_date, mid ORDER BY ts, line_id) = 1)
SELECT local_date AS "logDate", local_hour AS "logHour", count(*) AS dau FROM firsts GROUP BY 1, 2
""")
