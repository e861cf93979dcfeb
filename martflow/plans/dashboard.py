"""The dashboard's read queries: headline totals, hourly comparisons, series maps, day figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.activity import first_launch_per_day, first_seen
from martflow.operators.changes import masked_orders
from martflow.operators.logs import launches_of, typed_launches
from martflow.operators.reports import (day_range, hour_grid, hour_map, hourly_today_vs_yesterday,
                                        labelled_totals, running_total_by_hour, with_previous_day)
from martflow.plans.logs import DAU_SQL
from martflow.plans.orders import IMAGES_SQL
from martflow.plans.sales import DEFAULT_AS_OF, PAIRS_SQL, sale_detail_table
from martflow.session import materialize
from martflow.sources.tables import read_change_entries, read_log_lines

MONEY_TOTAL = "decimal(38,2)"


def _device_days(spark: SparkSession, base: str) -> DataFrame:
    return first_launch_per_day(launches_of(read_log_lines(spark, base)))


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return masked_orders(read_change_entries(spark, base))


def realtime_totals(spark: SparkSession, base: str) -> DataFrame:
    """For every day of the device table: active devices, new devices and order amount as text rows."""
    device_days = materialize(_device_days(spark, base))
    days = day_range(device_days, "logDate")
    dau = device_days.groupBy(F.col("logDate").alias("dt")).agg(F.count("*").alias("dau"))
    new = (first_seen(device_days).groupBy(F.col("first_date").alias("dt"))
           .agg(F.count("*").alias("new_mid")))
    amount = (_orders(spark, base).groupBy(F.col("create_date").alias("dt"))
              .agg(F.sum("total_amount").alias("order_amount")))
    per_day = (days.join(dau, "dt", "left").join(new, "dt", "left").join(amount, "dt", "left")
               .select("dt", F.coalesce("dau", F.lit(0)).alias("dau"),
                       F.coalesce("new_mid", F.lit(0)).alias("new_mid"),
                       F.coalesce(F.col("order_amount"), F.lit(0)).cast(MONEY_TOTAL).alias("order_amount")))
    return labelled_totals(per_day)


def hourly_dau_today_vs_yesterday(spark: SparkSession, base: str) -> DataFrame:
    """Devices first active in each hour of each day, against the same hour the day before."""
    hourly = (_device_days(spark, base)
              .groupBy(F.col("logDate").alias("dt"), F.col("logHour").alias("hour"))
              .agg(F.count("*").alias("value")))
    return hourly_today_vs_yesterday(materialize(hourly), "bigint")


def hourly_order_amount_today_vs_yesterday(spark: SparkSession, base: str) -> DataFrame:
    """Order amount of each hour of each day, against the same hour the day before."""
    hourly = (_orders(spark, base)
              .groupBy(F.col("create_date").alias("dt"), F.col("create_hour").alias("hour"))
              .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("value")))
    return hourly_today_vs_yesterday(materialize(hourly), "double")


def hourly_series_maps(spark: SparkSession, base: str) -> DataFrame:
    """Per day, the sparse hour -> value maps of newly active devices and of order amount."""
    dau = (_device_days(spark, base)
           .groupBy(F.col("logDate").alias("dt"), F.col("logHour").alias("hour"))
           .agg(F.count("*").alias("value")))
    amount = (_orders(spark, base)
              .groupBy(F.col("create_date").alias("dt"), F.col("create_hour").alias("hour"))
              .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("value")))
    return hour_map(dau, "dau").unionByName(hour_map(amount, "order_amount"))


def daily_dashboard_metrics(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per day: launches, active and new devices, orders, order amount and sale lines."""
    launches = materialize(typed_launches(read_log_lines(spark, base)))
    days = day_range(launches, "logDate")
    per_day = (launches.groupBy(F.col("logDate").alias("dt"))
               .agg(F.count("*").alias("launches"), F.count_distinct("mid").alias("dau")))
    firsts = launches.groupBy("mid").agg(F.min("logDate").alias("dt"))
    new = firsts.groupBy("dt").agg(F.count("*").alias("new_devices"))
    orders = (_orders(spark, base).groupBy(F.col("create_date").alias("dt"))
              .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("order_amount")))
    sales = (sale_detail_table(spark, base, as_of).groupBy("dt").agg(F.count("*").alias("sale_lines")))
    joined = (days.join(per_day, "dt", "left").join(new, "dt", "left")
              .join(orders, "dt", "left").join(sales, "dt", "left"))
    return joined.select(
        "dt",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("launches", "dau", "new_devices", "orders")],
        F.coalesce(F.col("order_amount"), F.lit(0)).cast("double").alias("order_amount"),
        F.coalesce("sale_lines", F.lit(0)).cast("bigint").alias("sale_lines"))


def launch_activity_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per day and hour: launches, cumulative active devices, active accounts, change against the day before."""
    every_copy = materialize(launches_of(read_log_lines(spark, base)))
    launches = every_copy.distinct()
    account = F.when(F.col("uid") != F.lit(""), F.col("uid"))
    hourly = materialize(launches.groupBy(F.col("logDate").alias("dt"), F.col("logHour").alias("hour"))
                         .agg(F.count("*").alias("launches"), F.count_distinct(account).alias("active_accounts")))
    new_by_hour = (first_launch_per_day(every_copy)
                   .groupBy(F.col("logDate").alias("dt"), F.col("logHour").alias("hour"))
                   .agg(F.count("*").alias("new_devices")))
    grid = hour_grid(day_range(hourly, "dt"))
    counts = (with_previous_day(grid, hourly, ["hour"], ["launches", "active_accounts"])
              .join(new_by_hour, ["dt", "hour"], "left")
              .withColumn("new_devices", F.coalesce("new_devices", F.lit(0))))
    cumulative = running_total_by_hour(counts, "new_devices", "cumulative_dau")
    change = F.when(F.col("launches_prev") != 0,
                    (F.col("launches") - F.col("launches_prev")) / F.col("launches_prev"))
    return cumulative.select(
        "dt", "hour", F.col("launches").cast("bigint").alias("launches"),
        F.col("cumulative_dau").cast("bigint").alias("cumulative_dau"),
        F.col("active_accounts").cast("bigint").alias("active_accounts"),
        F.col("launches_prev").cast("bigint").alias("launches_prev"),
        change.cast("double").alias("launch_change"))


# --- the same results in plain SQL (DuckDB) ---------------------------------

_HOURS_SQL = "(SELECT lpad(h::VARCHAR, 2, '0') AS hour FROM range(24) t(h))"


def _days_sql(table: str, col: str) -> str:
    return (f"(SELECT strftime(d, '%Y-%m-%d') AS dt FROM (SELECT unnest(generate_series("
            f"min({col})::DATE, max({col})::DATE, INTERVAL 1 DAY)) AS d FROM {table}))")


REALTIME_TOTALS_SQL = DAU_SQL + "," + IMAGES_SQL + """,
firsts AS (SELECT mid, min(logDate) AS first_date FROM dau GROUP BY mid),
per_day AS (
  SELECT d.dt,
         (SELECT count(*) FROM dau WHERE logDate = d.dt) AS dau,
         (SELECT count(*) FROM firsts WHERE first_date = d.dt) AS new_mid,
         (SELECT coalesce(sum(total_amount), 0) FROM orders WHERE create_date = d.dt)::DECIMAL(38,2) AS amount
  FROM """ + _days_sql("dau", "logDate") + """ d)
SELECT dt, 'dau' AS id, '新增日活' AS name, dau::VARCHAR AS value FROM per_day
UNION ALL SELECT dt, 'new_mid', '新增设备', new_mid::VARCHAR FROM per_day
UNION ALL SELECT dt, 'order_amount', '新增交易额', amount::VARCHAR FROM per_day
"""

HOURLY_DAU_TODAY_VS_YESTERDAY_SQL = DAU_SQL + """,
hourly AS (SELECT logDate AS dt, logHour AS hour, count(*) AS n FROM dau GROUP BY ALL),
grid AS (SELECT d.dt, h.hour FROM """ + _days_sql("dau", "logDate") + " d CROSS JOIN " + _HOURS_SQL + """ h)
SELECT g.dt, g.hour, coalesce(t.n, 0) AS today, coalesce(y.n, 0) AS yesterday
FROM grid g LEFT JOIN hourly t ON t.dt = g.dt AND t.hour = g.hour
LEFT JOIN hourly y ON y.dt = strftime(g.dt::DATE - INTERVAL 1 DAY, '%Y-%m-%d') AND y.hour = g.hour
"""

HOURLY_ORDER_AMOUNT_TODAY_VS_YESTERDAY_SQL = "WITH " + IMAGES_SQL + """,
hourly AS (SELECT create_date AS dt, create_hour AS hour, coalesce(sum(total_amount), 0) AS v FROM orders GROUP BY ALL),
grid AS (SELECT d.dt, h.hour FROM """ + _days_sql("orders", "create_date") + " d CROSS JOIN " + _HOURS_SQL + """ h)
SELECT g.dt, g.hour, coalesce(t.v, 0)::DOUBLE AS today, coalesce(y.v, 0)::DOUBLE AS yesterday
FROM grid g LEFT JOIN hourly t ON t.dt = g.dt AND t.hour = g.hour
LEFT JOIN hourly y ON y.dt = strftime(g.dt::DATE - INTERVAL 1 DAY, '%Y-%m-%d') AND y.hour = g.hour
"""

HOURLY_SERIES_MAPS_SQL = DAU_SQL + "," + IMAGES_SQL + """,
d AS (SELECT logDate AS dt, logHour AS hour, count(*)::DOUBLE AS v FROM dau GROUP BY ALL),
a AS (SELECT create_date AS dt, create_hour AS hour, coalesce(sum(total_amount), 0)::DOUBLE AS v FROM orders GROUP BY ALL)
SELECT dt, 'dau' AS metric, map_from_entries(list({'k': hour, 'v': v} ORDER BY hour)) AS series FROM d GROUP BY dt
UNION ALL
SELECT dt, 'order_amount', map_from_entries(list({'k': hour, 'v': v} ORDER BY hour)) FROM a GROUP BY dt
"""

DAILY_DASHBOARD_METRICS_SQL = DAU_SQL + "," + PAIRS_SQL + """,
firsts AS (SELECT mid, min(logDate) AS first_date FROM dau GROUP BY mid)
SELECT d.dt,
       (SELECT count(*) FROM launches WHERE logDate = d.dt) AS launches,
       (SELECT count(*) FROM dau WHERE logDate = d.dt) AS dau,
       (SELECT count(*) FROM firsts WHERE first_date = d.dt) AS new_devices,
       (SELECT count(*) FROM orders WHERE create_date = d.dt) AS orders,
       (SELECT coalesce(sum(total_amount), 0) FROM orders WHERE create_date = d.dt)::DOUBLE AS order_amount,
       (SELECT count(*) FROM sales WHERE dt = d.dt) AS sale_lines
FROM """ + _days_sql("launches", "logDate") + """ d
"""

LAUNCH_ACTIVITY_BY_HOUR_SQL = DAU_SQL + """,
hourly AS (
  SELECT logDate AS dt, logHour AS hour, count(*) AS n,
         count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS accounts
  FROM launches GROUP BY ALL),
firsts AS (SELECT logDate AS dt, logHour AS hour, count(*) AS n FROM dau GROUP BY ALL),
grid AS (SELECT d.dt, h.hour FROM """ + _days_sql("launches", "logDate") + " d CROSS JOIN " + _HOURS_SQL + """ h)
SELECT g.dt, g.hour, coalesce(t.n, 0) AS launches,
       (SELECT count(*) FROM dau WHERE logDate = g.dt AND logHour <= g.hour) AS cumulative_dau,
       coalesce(t.accounts, 0) AS active_accounts, coalesce(y.n, 0) AS launches_prev,
       CASE WHEN coalesce(y.n, 0) <> 0 THEN (coalesce(t.n, 0) - y.n) / y.n END::DOUBLE AS launch_change
FROM grid g LEFT JOIN hourly t ON t.dt = g.dt AND t.hour = g.hour
LEFT JOIN hourly y ON y.dt = strftime(g.dt::DATE - INTERVAL 1 DAY, '%Y-%m-%d') AND y.hour = g.hour
"""
