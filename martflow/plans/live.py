"""Live views kept by the streaming pipelines, and the table-maintenance jobs.

``live_hourly_dau`` and ``live_hourly_order_amount`` run their pipeline over
all input present (one ``availableNow`` run from a fresh checkpoint in the
shared work folder) and return the view the pipeline keeps; a deployment runs
the same pipelines continuously with ``once=False`` and reads the same
tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.clock import epoch_millis, utc_date
from martflow.operators.activity import DAU_COLUMNS, first_launch_per_day
from martflow.operators.logs import launches_of, line_rejects
from martflow.session import track_scratch, work_dir
from martflow.sinks.tables import path_exists
from martflow.sources.streams import stream_change_entries, stream_log_lines
from martflow.sources.tables import CHANGE_ENTRIES, LOG_LINES, read_log_lines, table_path
from martflow.streaming.pipelines import run_dau, run_orders

HOURLY_DAU_SCHEMA = "logHour string, dau bigint, logDate string"
HOURLY_ORDERS_SCHEMA = "create_hour string, orders bigint, order_amount double, create_date string"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared work folder for one pipeline run."""
    return track_scratch(f"{work_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}")


def live_hourly_dau(spark: SparkSession, base: str) -> DataFrame:
    """Hourly counts of newly active devices, as the streaming DAU pipeline keeps them."""
    root = fresh_folder(spark, "live-hourly-dau")
    query = run_dau(stream_log_lines(spark, table_path(base, LOG_LINES)), f"{root}/dau", f"{root}/rejects",
                    f"{root}/checkpoint", hourly=f"{root}/hourly", once=True)
    query.awaitTermination()
    if not path_exists(spark, f"{root}/hourly"):
        return spark.createDataFrame([], "logDate string, logHour string, dau bigint")
    return spark.read.schema(HOURLY_DAU_SCHEMA).parquet(f"{root}/hourly").select("logDate", "logHour", "dau")


def live_hourly_order_amount(spark: SparkSession, base: str) -> DataFrame:
    """Hourly order counts and amounts, as the streaming order pipeline keeps them."""
    root = fresh_folder(spark, "live-hourly-orders")
    query = run_orders(stream_change_entries(spark, table_path(base, CHANGE_ENTRIES)), f"{root}/orders",
                       f"{root}/rejects", f"{root}/checkpoint", hourly=f"{root}/hourly", once=True)
    query.awaitTermination()
    if not path_exists(spark, f"{root}/hourly"):
        return spark.createDataFrame([], "create_date string, create_hour string, orders bigint, order_amount double")
    return (spark.read.schema(HOURLY_ORDERS_SCHEMA).parquet(f"{root}/hourly")
            .select("create_date", "create_hour", "orders", "order_amount"))


def repair_dau_day(spark: SparkSession, base: str, table: str, day: str) -> DataFrame:
    """Rebuild day ``day`` of the daily-active-device table at ``table`` from the log lines.

    Only that day's partition is replaced; the other days are untouched.  A day
    without launches becomes empty.  Returns the rows written.
    """
    lines = read_log_lines(spark, base)
    start = F.timestamp_seconds(F.unix_date(F.to_date(F.lit(day))).cast("bigint") * F.lit(86400))
    day_lines = lines.where((F.col("received_at") >= start)
                            & (F.col("received_at") < start + F.expr("INTERVAL 1 DAY")))
    rows = (first_launch_per_day(launches_of(day_lines)).where(F.col("logDate") == F.lit(day))
            .select(*DAU_COLUMNS, "line_id"))
    rows.drop("logDate").write.mode("overwrite").parquet(f"{table.rstrip('/')}/logDate={day}")
    return rows.select(*DAU_COLUMNS)


def write_line_rejects(spark: SparkSession, base: str, path: str) -> None:
    """Write the log-line quarantine partitioned by the UTC day of ``received_at``."""
    rejects = line_rejects(read_log_lines(spark, base))
    dated = rejects.withColumn("dt", utc_date(epoch_millis("received_at")))
    dated.write.mode("overwrite").partitionBy("dt").parquet(path)
