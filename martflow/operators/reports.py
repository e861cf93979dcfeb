"""Dashboard shapes: day ranges, 24-hour grids, day-over-day pairs, totals and hour maps.

Every input here is already aggregated to at most one row per day and hour,
so these steps work on a few thousand rows whatever the size of the raw
data; the grids are generated from the day range, not by joining every day
with every hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.clock import next_day

HOURS = tuple(f"{h:02d}" for h in range(24))

# Labels of the dashboard's three headline totals: active devices, new devices, order amount.
TOTAL_LABELS = (("dau", "新增日活"), ("new_mid", "新增设备"), ("order_amount", "新增交易额"))


def day_range(df: DataFrame, day_col: str) -> DataFrame:
    """Every ``yyyy-MM-dd`` day from the smallest to the largest value of ``day_col`` (column ``dt``)."""
    bounds = df.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi"))
    days = F.sequence(F.to_date("lo"), F.to_date("hi"), F.expr("INTERVAL 1 DAY"))
    return bounds.select(F.explode(days).alias("day")).select(F.col("day").cast("string").alias("dt"))


def hour_grid(days: DataFrame) -> DataFrame:
    """24 rows per day, hours ``00`` to ``23``."""
    return days.select("dt", F.explode(F.array(*[F.lit(h) for h in HOURS])).alias("hour"))


def with_previous_day(grid: DataFrame, values: DataFrame, keys, value_cols, zero=0) -> DataFrame:
    """Left-join ``values`` (dt, keys..., value_cols...) onto ``grid`` for the same day and for
    the day before, filling gaps with ``zero``.  Previous-day columns get a ``_prev`` suffix."""
    keys = list(keys)
    today = values.select("dt", *keys, *value_cols)
    before = values.select(next_day("dt").alias("dt"), *keys,
                           *[F.col(c).alias(f"{c}_prev") for c in value_cols])
    joined = grid.join(today, ["dt", *keys], "left").join(before, ["dt", *keys], "left")
    filled = {c: F.coalesce(F.col(c), F.lit(zero)) for c in value_cols}
    filled.update({f"{c}_prev": F.coalesce(F.col(f"{c}_prev"), F.lit(zero)) for c in value_cols})
    return joined.withColumns(filled)


def hourly_today_vs_yesterday(hourly: DataFrame, value_type: str) -> DataFrame:
    """(dt, hour, today, yesterday) over the full day range of ``hourly`` (dt, hour, value)."""
    grid = hour_grid(day_range(hourly, "dt"))
    paired = with_previous_day(grid, hourly, ["hour"], ["value"])
    return paired.select("dt", "hour", F.col("value").cast(value_type).alias("today"),
                         F.col("value_prev").cast(value_type).alias("yesterday"))


def labelled_totals(per_day: DataFrame) -> DataFrame:
    """Three text rows per day from columns dau, new_mid and order_amount (decimal)."""
    rows = [F.struct(F.lit(key).alias("id"), F.lit(name).alias("name"),
                     F.col(key).cast("string").alias("value"))
            for key, name in TOTAL_LABELS]
    return per_day.select("dt", F.inline(F.array(*rows)))


def hour_map(hourly: DataFrame, metric: str) -> DataFrame:
    """(dt, metric, series): the sparse hourly series of each day as an hour -> value map."""
    entries = F.array_sort(F.collect_list(F.struct("hour", F.col("value").cast("double"))))
    return (hourly.groupBy("dt").agg(F.map_from_entries(entries).alias("series"))
            .select("dt", F.lit(metric).alias("metric"), "series"))


def running_total_by_hour(values: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Running sum over the hours of each day (``values`` holds one row per dt and hour)."""
    upto = Window.partitionBy("dt").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return values.withColumn(out_col, F.sum(value_col).over(upto))
