"""Single-day dashboard reads over small stored tables built in the test."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from martflow.plans.reads import (dau_by_hour, dau_total, new_devices, order_amount_total,
                                  search_sales, today_vs_yesterday, totals_for_day)

DAU = "mid string, uid string, logDate string, logHour string"
ORDERS = "id string, total_amount decimal(18,2), create_date string, create_hour string"
SALES = "doc_id string, dt string, sku_name string, user_gender string, user_age int"


@pytest.fixture()
def tables(spark):
    dau = spark.createDataFrame([("m1", "u1", "2020-08-18", "10"), ("m1", "u1", "2020-08-19", "09"),
                                 ("m2", "u2", "2020-08-19", "23"), ("m3", "u3", "2020-08-19", "09")], DAU)
    orders = spark.createDataFrame([("1", decimal.Decimal("484.00"), "2020-08-19", "10"),
                                    ("2", None, "2020-08-19", "10"),
                                    ("3", decimal.Decimal("1.50"), "2020-08-18", "10")], ORDERS)
    return dau, orders


def test_totals_for_a_day(tables):
    dau, orders = tables
    got = {r.id: (r.name, r.value) for r in totals_for_day(dau, orders, "2020-08-19").collect()}
    assert got == {"dau": ("新增日活", "3"), "new_mid": ("新增设备", "2"), "order_amount": ("新增交易额", "484.00")}
    assert new_devices(dau, "2020-08-18").first().new_mid == 1
    assert order_amount_total(orders, "2020-07-01").first().order_amount == 0


def test_hourly_series_and_comparison(tables):
    dau, orders = tables
    assert {r.hour: r.value for r in dau_by_hour(dau, "2020-08-19").collect()} == {"09": 2, "23": 1}
    rows = today_vs_yesterday("order_amount", dau, orders, "2020-08-19").collect()
    assert len(rows) == 24
    ten = [r for r in rows if r.hour == "10"][0]
    assert (ten.today, ten.yesterday) == (484.0, 1.5)
    empty = today_vs_yesterday("dau", dau, orders, "2021-01-01").collect()
    assert len(empty) == 24 and all(r.today == 0 and r.yesterday == 0 for r in empty)
    with pytest.raises(ValueError):
        today_vs_yesterday("visits", dau, orders, "2020-08-19")


def test_one_search_returns_its_page_rows(spark):
    sales = spark.createDataFrame([(f"d{i}", "2020-08-19", "red widget", "F", 20 + i) for i in range(7)], SALES)
    first = search_sales(sales, "2020-08-19", "Red", 2, 5).first()
    assert first.total == 7 and len(first.detail_ids) == 2
    assert [d.doc_id for d in first.detail] == first.detail_ids
    none = search_sales(sales, "2020-08-19", "", 1, 5).first()
    assert none.total == 0 and none.detail == []


def test_reads_default_to_today_in_utc(spark):
    today = dt.datetime.now(dt.timezone.utc).date().isoformat()
    dau = spark.createDataFrame([("m1", "u1", today, "08"), ("m2", "u2", "2000-01-01", "08")], DAU)
    assert dau_total(dau).first().dau == 1
    assert [r.hour for r in dau_by_hour(dau).collect()] == ["08"]
