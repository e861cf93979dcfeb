"""Change entries to orders and sale rows on hand-made entries: filters, masks, the arrival join."""

from __future__ import annotations

import datetime as dt
import decimal

from martflow.operators.changes import (change_messages, masked_orders,
                                        order_status_amounts)
from martflow.sources.streams import CHANGE_ENTRY_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2020, 8, 19, 10, 0, tzinfo=UTC)


def image(**values):
    return [{"name": k, "value": v} for k, v in values.items()]


def order(oid, user="1", amount="484.00", created="2020-08-19 10:00:00", name="张三丰", tel="18612341111"):
    return image(id=oid, consignee=name, consignee_tel=tel, total_amount=amount, order_status="1001",
                 user_id=user, create_time=created, province_id="1")


def line(lid, oid, price="10.50", qty="2"):
    return image(id=lid, order_id=oid, sku_id="5", sku_name="小米Play 手机", order_price=price, sku_num=qty)


def entry(entry_id, table, after_images, seconds=0, event="INSERT", entry_type="ROWDATA", database="shop"):
    rows = [{"before": None, "after": a} for a in after_images] if after_images is not None else None
    arrived = T0 + dt.timedelta(seconds=seconds)
    return (entry_id, "bin.000001", entry_id, database, table, entry_type, event, arrived, arrived, rows)


def changes_df(spark, entries):
    return spark.createDataFrame(entries, CHANGE_ENTRY_SCHEMA)


def test_only_shop_inserts_reach_the_order_table(spark):
    entries = [entry(1, "order_info", [order("1")]),
               entry(2, "order_info", [order("2")], event="UPDATE"),
               entry(3, "order_info", [order("3")], event="DELETE"),
               entry(4, "", None, event=None, entry_type="TRANSACTIONEND", database=""),
               entry(5, "order_info", []),
               entry(6, "payment_info", [order("6")]),
               entry(7, "order_info", [order("7")], database="ops_meta"),
               entry(8, "order_info", [order("8"), order("9"), order("10")])]
    ids = sorted(r.id for r in masked_orders(changes_df(spark, entries)).collect())
    assert ids == ["1", "10", "8", "9"]
    messages = change_messages(changes_df(spark, entries)).collect()
    assert sorted(r.entry_id for r in messages) == [1, 8, 8, 8]


def test_order_table_masks_and_types(spark):
    entries = [entry(1, "order_info", [order("1")]),
               entry(2, "order_info", [order("2", amount="1,234.00", name="", tel="186-1234-1111")]),
               entry(3, "order_info", [order("3", created="2020-08-19")])]
    rows = {r.id: r for r in masked_orders(changes_df(spark, entries)).collect()}
    assert set(rows) == {"1", "2"}
    assert (rows["1"].consignee, rows["1"].consignee_tel, rows["1"].total_amount) == (
        "张**", "186****1111", decimal.Decimal("484.00"))
    assert (rows["1"].create_date, rows["1"].create_hour) == ("2020-08-19", "10")
    assert (rows["2"].consignee, rows["2"].consignee_tel, rows["2"].total_amount) == ("**", "186-1234-1111", None)


def test_amounts_follow_the_latest_status(spark):
    paid = image(id="1", order_status="1003")
    entries = [entry(1, "order_info", [order("1")], 0),
               entry(2, "order_info", [paid], 60, event="UPDATE"),
               entry(2, "order_info", [paid], 60, event="UPDATE"),
               entry(3, "order_info", [order("2", amount="10.00")], 0)]
    got = {(r.dt, r.order_status): (r.orders, r.order_amount)
           for r in order_status_amounts(changes_df(spark, entries)).collect()}
    assert got == {("2020-08-19", "1003"): (1, 484.0), ("2020-08-19", "1001"): (1, 10.0)}
