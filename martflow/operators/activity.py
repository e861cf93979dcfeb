"""Device activity: first launch per device and day, first launch ever, usage per device-day.

All of these are keyed aggregations whose aggregate functions combine map-side
(``min_by``, counts, min/max), so a device that produces a large share of all
launches still sends one partial row per key from each input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.clock import utc_date
from martflow.operators.logs import LAUNCH_FIELDS

DAU_COLUMNS = (*LAUNCH_FIELDS, "ts", "logDate", "logHour")


def first_launch_per_day(launches: DataFrame) -> DataFrame:
    """One row per (logDate, mid): the launch with the smallest ts, ties by smallest line_id.

    Repeated copies of a line cannot change the winner, so the input needs no
    de-duplication.  The result keeps ``line_id`` for later tie-breaking.
    """
    payload = [c for c in ("line_id", *LAUNCH_FIELDS, "ts", "logHour") if c != "mid"]
    best = F.min_by(F.struct(*payload), F.struct("ts", "line_id"))
    return (launches.groupBy("logDate", "mid").agg(best.alias("first"))
            .select("logDate", "mid", "first.*"))


def dau_table(first_per_day: DataFrame) -> DataFrame:
    """The daily-active-device table columns, in table order."""
    return first_per_day.select(*DAU_COLUMNS)


def first_seen(first_per_day: DataFrame, keep=()) -> DataFrame:
    """Per device, its first launch ever: first_ts, first_date and the account of that launch.

    The earliest launch of all time is the earliest of the daily first
    launches, so this aggregates the (much smaller) device-day table.  Further columns
    of that launch are named in ``keep``.
    """
    best = F.min_by(F.struct("ts", "uid", *keep), F.struct("ts", "line_id"))
    return (first_per_day.groupBy("mid").agg(best.alias("first"))
            .select("mid", F.col("first.ts").alias("first_ts"),
                    utc_date(F.col("first.ts")).alias("first_date"),
                    F.col("first.uid").alias("first_uid"), *[F.col(f"first.{c}") for c in keep]))


def _account(uid) -> F.Column:
    """An account id for distinct counts: exact text, null and empty excluded."""
    return F.when(uid != F.lit(""), uid)


def device_day_activity(launches: DataFrame, actions: DataFrame) -> DataFrame:
    """Per (logDate, mid): launches, actions, coupons, clicks, accounts, coupon accounts, first/last ts.

    Distinct account counts are exact ``count(distinct)``; Spark plans them as
    a shuffle on (key, account) instead of a per-device set in memory.
    """
    both = (launches.select("logDate", "mid", "uid", "ts", F.lit(True).alias("is_launch"),
                            F.lit(None).cast("string").alias("eventId"))
            .unionByName(actions.select("logDate", "mid", "uid", "ts", F.lit(False).alias("is_launch"),
                                        "eventId")))
    is_coupon = (F.col("eventId") == F.lit("coupon")) & ~F.col("is_launch")
    is_click = (F.col("eventId") == F.lit("clickItem")) & ~F.col("is_launch")
    return both.groupBy("logDate", "mid").agg(
        F.count_if(F.col("is_launch")).alias("launches"),
        F.count_if(~F.col("is_launch")).alias("actions"),
        F.count_if(is_coupon).alias("coupons"),
        F.count_if(is_click).alias("clicks"),
        F.count_distinct(_account(F.col("uid"))).alias("accounts"),
        F.count_distinct(F.when(is_coupon, _account(F.col("uid")))).alias("coupon_accounts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
