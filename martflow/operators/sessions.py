"""What devices do over time: app sessions, and how many return on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.clock import minute_of
from martflow.session import materialize


def app_sessions(launches: DataFrame, actions: DataFrame) -> DataFrame:
    """Cut each device's log at its launches: one row per device and session.

    A session starts at a distinct launch time and holds the device's actions until
    before its next launch; actions before the first launch form one without launch.

    The last launch is carried forward in two steps, so that no device is gathered in
    one task, however much it sends: within each minute of a device, and from minute to
    minute over one row for each.
    """
    lines = materialize(
        launches.select("mid", "ts", "uid", F.lit(True).alias("launch"), F.lit(None).cast("string").alias("eventId"))
        .unionByName(actions.select("mid", "ts", "uid", F.lit(False).alias("launch"), "eventId"))
        .withColumn("minute", minute_of("ts")))
    launched_at = F.when(F.col("launch"), F.col("ts"))
    so_far = Window.partitionBy("mid", "minute").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("mid").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (lines.groupBy("mid", "minute").agg(F.max(launched_at).alias("last"))
               .select("mid", "minute", F.max("last").over(before).alias("earlier")))
    opened = (lines.withColumn("own", F.max(launched_at).over(so_far)).join(minutes, ["mid", "minute"])
              .withColumn("opened", F.coalesce("own", "earlier")))

    def done(kind: str):
        return F.count_if(F.col("eventId") == kind)

    return opened.groupBy("mid", "opened").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count_if(~F.col("launch")).alias("actions"),
        done("clickItem").alias("clicks"), done("addCart").alias("carts"), done("coupon").alias("coupons"),
        F.count_distinct(F.when(F.col("uid") != "", F.col("uid"))).alias("accounts"),
    ).select("mid", "start_ts", "end_ts", F.col("opened").isNotNull().alias("launched"), "actions", "clicks", "carts",
             "coupons", "accounts")


def retention(device_days: DataFrame) -> DataFrame:
    """Of the devices first seen on each day, how many were active on each later day, up to the last day of all.

    ``device_days`` has one row per ``mid`` and ``logDate``.  A device's days fit in an
    array, as they only grow with the calendar.
    """
    day = F.to_date("logDate")
    days = device_days.groupBy("mid").agg(F.min(day).alias("first"), F.collect_set(day).alias("days"))
    active = (days.select("first", F.explode("days").alias("day"))
              .groupBy("first", F.date_diff("day", "first").alias("day_number")).agg(F.count("*").alias("active")))
    active = materialize(active)
    last = active.agg(F.max(F.date_add("first", F.col("day_number")))).scalar()
    grid = (active.where("day_number = 0").select("first", F.col("active").alias("devices"), last.alias("last"))
            .select("first", "devices", F.explode(F.sequence(F.lit(0), F.date_diff("last", "first"))).alias("day_number")))
    came = F.coalesce("active", F.lit(0))
    return grid.join(active, ["first", "day_number"], "left").select(
        F.col("first").cast("string").alias("first_date"), "day_number", "devices", came.alias("active"),
        (came / F.col("devices")).alias("retention"))
