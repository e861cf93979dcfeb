"""The change log replayed on made-up entries: late, repeated and deleted rows, renamed ids, and odd images."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martflow.operators.changes import change_messages, typed_lines
from martflow.operators.published import published_lines, published_order_rejects, published_orders
from martflow.operators.purchases import nameless, typed_payments
from martflow.operators.replicas import changes_without_id, current_rows, profile_versions, row_versions
from martflow.sources.streams import CHANGE_ENTRY_SCHEMA

START = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def entry(i, kind, before=None, after=None, table="user_info", arrived=None):
    """One change entry of one row; images are lists of pairs or dicts."""
    def image(x):
        return None if x is None else [{"name": n, "value": v} for n, v in (x.items() if isinstance(x, dict) else x)]

    at = START + dt.timedelta(minutes=i)
    return (i, "log.1", i, "shop", table, "ROWDATA", kind, at, START + dt.timedelta(minutes=arrived if arrived is not None else i),
            [{"before": image(before), "after": image(after)}])


@pytest.fixture(scope="module")
def changes(spark):
    u = lambda i, level: {"id": i, "user_level": level, "gender": "F"}
    rows = [entry(1, "INSERT", None, u("1", "1"), arrived=90), entry(2, "UPDATE", u("1", "1"), u("1", "2")),
            entry(3, "UPDATE", u("2", "4"), u("2", "5")), entry(4, "DELETE", u("2", "5"), None), entry(5, "INSERT", None, {"user_level": "1"}),
            entry(6, "INSERT", None, u("3", "1")), entry(7, "UPDATE", u("3", "1"), u("4", "1")), entry(8, "DELETE", u("9", "1"), None),
            entry(9, "INSERT", None, [("id", "0"), ("id", "5"), ("gender", None)]), entry(3, "UPDATE", u("2", "4"), u("2", "5"))]
    return spark.createDataFrame(rows[::-1], CHANGE_ENTRY_SCHEMA)


def test_last_change_by_commit_order_decides(changes):
    found = {r.id: (r.image, r.entry_id) for r in current_rows(row_versions(changes)).collect()}
    assert found == {"1": ({"id": "1", "user_level": "2", "gender": "F"}, 2), "4": ({"id": "4", "user_level": "1", "gender": "F"}, 7),
                     "5": ({"id": "5", "gender": None}, 9)}
    assert [r.entry_id for r in changes_without_id(changes).collect()] == [5]


def test_profile_versions_follow_each_other(changes):
    at = lambda i: START + dt.timedelta(minutes=i) if i else None
    rows = profile_versions(changes).orderBy("user_id", "version").select(
        "user_id", "version", "user_level", F.unix_seconds("valid_from"), F.unix_seconds("valid_to")).collect()
    expected = [("1", 1, "1", 1, 2), ("1", 2, "2", 2, None), ("2", 1, "4", None, 3), ("2", 2, "5", 3, 4), ("3", 1, "1", 6, None),
                ("4", 1, "1", None, 7), ("4", 2, "1", 7, None), ("5", 1, None, 9, None), ("9", 1, "1", None, 8)]
    assert [tuple(r) for r in rows] == [(u, v, level, *(at(x) and int(at(x).timestamp()) for x in (a, b))) for u, v, level, a, b in expected]


def test_messages_are_read_back_whole(spark):
    order = {"id": "7", "create_time": "2025-06-01 10:00:00", "total_amount": "12.50\n", "consignee": "张三"}
    line = [("id", "1"), ("order_id", "7"), ("order_id", "8"), ("sku_id", "3"), ("order_price", "1.10"), ("sku_num", "2")]
    changes = spark.createDataFrame([
        entry(1, "INSERT", None, order, "order_info"), entry(2, "INSERT", None, order | {"id": ""}, "order_info"),
        entry(3, "INSERT", None, order | {"create_time": "2025/06/01"}, "order_info"), entry(4, "INSERT", None, line, "order_detail"),
        entry(5, "INSERT", None, {"id": None, "order_id": "7", "total_amount": "3"}, "payment_info")], CHANGE_ENTRY_SCHEMA)
    messages = change_messages(changes)
    accepted = published_orders(messages).collect()
    assert [(r.id, r.total_amount, r.consignee, r.create_hour) for r in accepted] == [("7", None, "张**", "10")]
    assert {(r.entry_id, r.reason) for r in published_order_rejects(messages).collect()} == {(2, "no_id"), (3, "bad_create_time")}
    read = published_lines(messages)
    assert read.collect() == typed_lines(changes).select(read.columns).collect() and read.first().order_id == "8"
    assert nameless(typed_payments(changes)).count() == 1
