"""Cross-query invariants on the medium tables, and the accuracy of the estimated counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martflow.plans import dashboard, logs


@pytest.fixture(scope="module")
def totals(spark, medium_dir):
    rows = dashboard.realtime_totals(spark, medium_dir).collect()
    return {(r.dt, r.id): r.value for r in rows}


def test_hourly_devices_add_up_to_the_day(spark, medium_dir, totals):
    hourly = (dashboard.hourly_dau_today_vs_yesterday(spark, medium_dir)
              .groupBy("dt").agg(F.sum("today").alias("s"), F.count("*").alias("hours")).collect())
    assert hourly
    for r in hourly:
        assert r.hours == 24
        assert int(totals[(r.dt, "dau")]) == r.s


def test_hourly_amounts_add_up_to_the_day(spark, medium_dir, totals):
    hourly = (dashboard.hourly_order_amount_today_vs_yesterday(spark, medium_dir)
              .groupBy("dt").agg(F.sum("today").alias("s")).collect())
    for r in hourly:
        assert float(totals[(r.dt, "order_amount")]) == pytest.approx(r.s, abs=0.01)


def test_yesterday_column_is_the_previous_day(spark, medium_dir):
    rows = dashboard.hourly_dau_today_vs_yesterday(spark, medium_dir).collect()
    today = {(r.dt, r.hour): r.today for r in rows}
    for r in rows:
        before = (dt.date.fromisoformat(r.dt) - dt.timedelta(days=1)).isoformat()
        assert r.yesterday == today.get((before, r.hour), 0)


def test_estimated_devices_within_five_percent(spark, medium_dir):
    exact = {r.logDate: r.n for r in logs.daily_active_device_table(spark, medium_dir)
             .groupBy("logDate").agg(F.count("*").alias("n")).collect()}
    estimated = {r.logDate: r.devices_estimate for r in logs.approx_dau_by_day(spark, medium_dir).collect()}
    assert estimated.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(estimated[day] - n) <= 0.05 * n


def test_estimated_accounts_within_five_percent(spark, medium_dir):
    typed = logs.typed_startup_logs(spark, medium_dir).select("logDate", "logHour", "uid").unionByName(
        logs.typed_event_logs(spark, medium_dir).select("logDate", "logHour", "uid"))
    exact = {(r.logDate, r.logHour): r.n for r in typed.where("uid <> ''")
             .groupBy("logDate", "logHour").agg(F.count_distinct("uid").alias("n")).collect()}
    estimated = {(r.logDate, r.logHour): r.accounts_estimate
                 for r in logs.approx_active_accounts_by_hour(spark, medium_dir).collect()}
    assert estimated.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(estimated[key] - n) <= 0.05 * n
