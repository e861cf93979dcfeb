"""Continuous pipelines: collector, change router, daily active devices, orders, alerts, sales.

Each ``run_*`` function starts one Structured Streaming query and returns it.
All of them

* keep their progress in ``checkpoint`` and resume from it after a stop;
* write through idempotent sinks (keyed upserts or per-batch folders that a
  replay overwrites), so a replayed micro-batch neither loses nor repeats rows;
* run every 3 seconds by default, or once over all input present
  (``once=True``, the ``availableNow`` trigger) for backfills and tests.

Batch jobs and streams share the operators in ``martflow.operators``; only
the de-duplication across batches and the sinks differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.functions.clock import MS_PER_MINUTE, utc_date
from martflow.operators.activity import DAU_COLUMNS, first_launch_per_day, first_seen
from martflow.operators.alerts import CLICK, COUPON, MIN_ACCOUNTS, WINDOW_MS, action_panes, coupon_alerts
from martflow.operators.changes import (ORDER_COLUMNS, accepted_orders, change_messages, line_images,
                                        mask_orders, order_images)
from martflow.operators.logs import actions_of, classify_lines, is_launch_text, launches_of, stamp_and_route
from martflow.operators.replicas import changes_without_id, current_rows, row_versions
from martflow.operators.sales import JOIN_TOLERANCE_SECONDS, SALE_COLUMNS, add_buyers, pair_orders_and_lines, sale_rows
from martflow.sinks.tables import (append_version, compact, publish_partitions, read_current, read_hours, store_hours,
                                   swap_partitions, upsert, write_batch)

DEFAULT_TRIGGER = "3 seconds"
DAU_KEYS = ("logDate", "mid")
DAU_ORDER = ("ts", "line_id")
ORDER_VERSION = ("_arrived_at", "_entry_id", "_row_index")
SALE_VERSION = ("_version",)


def start(stream: DataFrame, checkpoint: str, on_batch, once: bool = False,
          trigger: str = DEFAULT_TRIGGER, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=trigger)
    return writer.start()


def _unseen(batch: DataFrame, key: str, time_col: str, seen: str, batch_id: int) -> DataFrame:
    """The rows of ``batch`` whose ``key`` no earlier batch had, however late they come.

    Copies are whole-row copies and share their time, so only the keys stored in
    ``seen`` for the batch's own hours are listed and read, however many batches came
    before.  The batch's own keys are stored there too.  Rows without a time are always new.
    """
    timed = batch.dropDuplicates([key]).withColumn("hour", F.floor(F.unix_seconds(time_col) / 3600))
    keys = timed.where("hour is not null").select(key, "hour").persist()
    store_hours(keys, seen, batch_id)
    hours = {r[0] for r in keys.select("hour").distinct().collect()}
    earlier = read_hours(batch.sparkSession, seen, keys.schema, hours).where(F.col("batch") < batch_id).select(key)
    keys.unpersist()
    return timed.drop("hour").join(earlier, key, "left_anti")


# --- collector ---------------------------------------------------------------

def run_collector(lines: DataFrame, out: str, checkpoint: str, once: bool = False,
                  trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Stamp, archive and route collected log lines.

    Writes, per micro-batch: ``out/archive`` (restamped JSON text partitioned
    by dt), ``out/topics`` (line_id, ts, value partitioned by topic) and
    ``out/rejects`` (line_id and body of lines that are not JSON objects).
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        routed = stamp_and_route(_unseen(batch, "line_id", "received_at", f"{checkpoint}/seen", batch_id)).persist()
        good = routed.where(F.col("is_object"))
        write_batch(good.select("value", "dt"), f"{out}/archive", batch_id, "dt", fmt="text")
        write_batch(good.select("line_id", "ts", "value", "topic"), f"{out}/topics", batch_id, "topic")
        write_batch(routed.where(~F.col("is_object")).select("line_id", "body"), f"{out}/rejects", batch_id)
        routed.unpersist()

    return start(lines, checkpoint, on_batch, once, trigger)


def run_change_router(changes: DataFrame, out: str, checkpoint: str, once: bool = False,
                      trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Publish one flat JSON message per inserted order / order-line row to ``out/topic=<name>``."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = _unseen(batch, "entry_id", "arrived_at", f"{checkpoint}/seen", batch_id)
        write_batch(change_messages(fresh), out, batch_id, "topic")

    return start(changes, checkpoint, on_batch, once, trigger)


# --- daily active devices ----------------------------------------------------

def dau_columns(table: DataFrame) -> DataFrame:
    """The published columns of the daily-active-device table."""
    return table.select(*DAU_COLUMNS)


def refresh_hourly_dau(spark, table: str, schema, hourly: str, days) -> None:
    """Recount the device-days of ``days`` by hour of first launch and replace those days."""
    touched = spark.read.schema(schema).parquet(table).where(F.col("logDate").isin(days))
    counts = touched.groupBy("logDate", "logHour").agg(F.count("*").alias("dau"))
    publish_partitions(counts.select("logHour", "dau", "logDate"), hourly, "logDate")


def run_dau(lines: DataFrame, table: str, rejects: str, checkpoint: str, hourly: str | None = None,
            once: bool = False, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep the daily-active-device table (partitioned by logDate) up to date.

    Each batch's first launch per device-day is merged into the table keeping
    the earliest launch (ts, then line_id), so a late line that is earlier
    than the stored one moves the device to its own hour, and replays change
    nothing.  With ``hourly`` it also refreshes the per-hour counts of the
    days the batch touched.  Launch lines that are not JSON or lack a device
    go to ``rejects``.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        firsts = first_launch_per_day(launches_of(batch))
        upsert(firsts, table, DAU_KEYS, DAU_ORDER, "logDate", batch_id, latest=False)
        bad = (classify_lines(batch.where(is_launch_text("body")), keep=("line_id", "host", "received_at"))
               .where(F.col("reason").isNotNull())
               .select("line_id", "host", "received_at", "reason", "body",
                       utc_date("ts").alias("dt")))
        write_batch(bad, rejects, batch_id, "dt")
        if hourly:
            days = [r[0] for r in firsts.select("logDate").distinct().collect()]
            if days:
                refresh_hourly_dau(spark, table, firsts.schema, hourly, days)
        batch.unpersist()

    return start(lines, checkpoint, on_batch, once, trigger)


def first_launch_stream(lines: DataFrame, lateness: str = "25 hours") -> DataFrame:
    """Each device's first launch of each UTC day, as a stream that only appends.

    De-duplication is keyed on the device and the day *window*, so the state
    store drops a device-day once the watermark (latest launch time minus
    ``lateness``) passes the end of its day; state stays bounded by about
    one day of devices.  The first launch processed wins, which is the
    earliest one when launches arrive in time order; a launch later than the
    watermark is dropped, and a batch rebuild of its day repairs it.
    """
    launches = launches_of(lines).withColumn("_event_time", F.timestamp_millis("ts"))
    return (launches.withWatermark("_event_time", lateness)
            .withColumn("_day", F.window("_event_time", "1 day"))
            .dropDuplicates(["mid", "_day"])
            .drop("_event_time", "_day"))


def run_dau_appending(lines: DataFrame, table: str, checkpoint: str, lateness: str = "25 hours",
                      once: bool = False, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep the daily-active-device table by appending new device-days only.

    Unlike :func:`run_dau`, no partition is rewritten: each micro-batch writes
    its new device-days under its own batch folder (a replay overwrites the
    same folder), so the cost of a batch grows with the batch, not with the
    day.  Readers take ``table/batch=*`` as one table partitioned by logDate.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*DAU_COLUMNS, "line_id"), table, batch_id, "logDate")

    return start(first_launch_stream(lines, lateness), checkpoint, on_batch, once, trigger)


# --- orders --------------------------------------------------------------------

def order_columns(table: DataFrame) -> DataFrame:
    """The published columns of the order table."""
    return table.select(*ORDER_COLUMNS, "create_date", "create_hour")


def refresh_hourly_orders(spark, table: str, schema, hourly: str, days) -> None:
    """Recount the orders of ``days`` by creation hour and replace those days."""
    touched = spark.read.schema(schema).parquet(table).where(F.col("create_date").isin(days))
    counts = (touched.groupBy("create_date", "create_hour")
              .agg(F.count("*").alias("orders"),
                   F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("order_amount")))
    publish_partitions(counts.select("create_hour", "orders", "order_amount", "create_date"), hourly,
                       "create_date")


def run_orders(changes: DataFrame, table: str, rejects: str, checkpoint: str, hourly: str | None = None,
               once: bool = False, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep the masked order table (partitioned by create_date) up to date, keyed by order id.

    The latest image of an order wins (arrival, then entry, then row), so
    re-delivered entries and replays change nothing.  With ``hourly`` it also
    refreshes the hourly order counts and amounts of the touched days.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        images = order_images(batch).persist()
        accepted = images.where(F.col("reason").isNull())
        versioned = accepted.select("*", F.col("arrived_at").alias("_arrived_at"),
                                    F.col("entry_id").alias("_entry_id"), F.col("row_index").alias("_row_index"))
        masked = mask_orders(versioned, extra=ORDER_VERSION)
        upsert(masked, table, ["id"], ORDER_VERSION, "create_date", batch_id, latest=True, moving=True)
        write_batch(images.where(F.col("reason").isNotNull())
                    .select("entry_id", "row_index", "id", "create_time", "reason"), rejects, batch_id)
        if hourly:
            days = [r[0] for r in accepted.select(F.substring("create_time", 1, 10)).distinct().collect()]
            if days:
                refresh_hourly_orders(spark, table, masked.schema, hourly, days)
        images.unpersist()

    return start(changes, checkpoint, on_batch, once, trigger)


def run_orders_appending(changes: DataFrame, table: str, rejects: str, checkpoint: str, compact_every: int = 100,
                         once: bool = False, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep the masked order table by appending each batch's images as a version.

    Unlike :func:`run_orders`, a batch rewrites no day partition: it writes its
    accepted, masked images under its own version folder (a replay overwrites
    the same folder), and every ``compact_every`` batches the versions are
    folded into the base table.  Readers use
    ``martflow.sinks.tables.read_latest`` keyed on ``id`` with the version
    columns, which gives the same rows as the merged table.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        images = order_images(batch).persist()
        versioned = (images.where(F.col("reason").isNull())
                     .select("*", F.col("arrived_at").alias("_arrived_at"),
                             F.col("entry_id").alias("_entry_id"), F.col("row_index").alias("_row_index")))
        masked = mask_orders(versioned, extra=ORDER_VERSION)
        append_version(masked, table, batch_id, "create_date")
        write_batch(images.where(F.col("reason").isNotNull())
                    .select("entry_id", "row_index", "id", "create_time", "reason"), rejects, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact(spark, table, masked.schema, ["id"], ORDER_VERSION, "create_date", batch_id)
        images.unpersist()

    return start(changes, checkpoint, on_batch, once, trigger)


# --- keyed tables in buckets -----------------------------------------------------

def _bucket(*keys: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def run_replicas(changes: DataFrame, table: str, rejects: str, checkpoint: str, buckets: int = 1024,
                 once: bool = False, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep the current rows of all captured shop tables, in partitions by a hash of table and id.

    A batch reads and rewrites the partitions of its own rows alone.  Deletions stay as
    marks, so an older entry that comes late never brings a row back.  Changes that name
    no row go to ``rejects``.  Read the table with :func:`read_replicas`.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        versions = row_versions(batch).withColumn("bucket", _bucket("table_name", "id", buckets=buckets))
        upsert(versions, table, ["table_name", "id"], ("entry_id", "row_index"), "bucket", batch_id)
        write_batch(changes_without_id(batch), rejects, batch_id)

    return start(changes, checkpoint, on_batch, once, trigger)


def read_replicas(table: DataFrame) -> DataFrame:
    """The rows that exist, from the table that :func:`run_replicas` keeps."""
    return current_rows(table)


def run_first_seen(lines: DataFrame, table: str, checkpoint: str, buckets: int = 1024,
                   once: bool = False, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep every device's first launch ever, in partitions by a hash of the device.

    A batch reads and rewrites the partitions of its own devices alone, and a late
    earlier launch replaces a later one.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = first_seen(first_launch_per_day(launches_of(batch)), keep=("line_id",))
        upsert(firsts.withColumn("bucket", _bucket("mid", buckets=buckets)), table, ["mid"], ("first_ts", "line_id"), "bucket",
               batch_id, latest=False)

    return start(lines, checkpoint, on_batch, once, trigger)


# --- coupon alerts -------------------------------------------------------------

def run_alerts(lines: DataFrame, table: str, checkpoint: str, once: bool = False,
               trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep the coupon-abuse alerts in ``table`` (partitioned by UTC day) equal to the batch job's.

    Actions are stored beside the checkpoint by hour.  Each batch judges anew the
    device-minutes that its actions can change, from the actions stored for the hours
    around them, and replaces their alerts.  So no window waits for later lines, late
    lines count by their own time, and a late click takes an alert back.
    """
    stored_at, reach = f"{checkpoint}/actions", WINDOW_MS // MS_PER_MINUTE

    def minute(ts) -> Column:
        return F.floor(ts / MS_PER_MINUTE).cast("bigint")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        actions = actions_of(batch).withColumn("hour", F.floor(F.col("ts") / (60 * MS_PER_MINUTE))).persist()
        store_hours(actions, stored_at, batch_id)
        # An action lies in windows that end up to one window later.
        touched = actions.select("mid", F.explode(F.sequence(minute(F.col("ts")), minute(F.col("ts") + (WINDOW_MS - 1))))
                                 .alias("minute")).distinct().persist()
        needed = touched.select("mid", F.explode(F.sequence(F.col("minute") - reach, "minute")).alias("minute")).distinct()
        hours = {r[0] for r in needed.select(F.floor(F.col("minute") / 60)).distinct().collect()}
        alert_days = [r[0] for r in touched.select(utc_date(F.col("minute") * MS_PER_MINUTE)).distinct().collect()]
        around = (read_hours(spark, stored_at, actions.schema, hours).where(F.col("batch") <= batch_id)
                  .drop("batch", "hour").distinct()
                  .withColumn("minute", minute(F.col("ts"))).join(needed, ["mid", "minute"], "left_semi"))
        judged = coupon_alerts(action_panes(around)).withColumn("dt", utc_date("ts"))
        current = read_current(spark, table, judged.schema).where(F.col("dt").isin(alert_days))

        def of_touched(alerts: DataFrame, how: str) -> DataFrame:
            return (alerts.withColumn("minute", minute(F.col("ts"))).join(touched, ["mid", "minute"], how)
                    .select(judged.columns))

        swap_partitions(of_touched(current, "left_anti").unionByName(of_touched(judged, "left_semi")), table, "dt",
                        alert_days, batch_id)
        touched.unpersist()
        actions.unpersist()

    return start(lines, checkpoint, on_batch, once, trigger)


def preview_verdicts(lines: DataFrame, checkpoint: str, rows: int = 1000, lateness: str = "10 minutes",
                     trigger: str = "6 seconds") -> StreamingQuery:
    """Print up to ``rows`` window verdicts of each slide for the operator (console sink)."""
    actions = (actions_of(lines).withColumn("event_time", F.timestamp_millis("ts"))
               .withWatermark("event_time", lateness))
    is_coupon = F.col("eventId") == F.lit(COUPON)
    verdicts = (actions.groupBy(F.window("event_time", "5 minutes", "6 seconds"), "mid")
                .agg(F.size(F.collect_set(F.when(is_coupon & (F.col("uid") != ""), F.col("uid")))).alias("accounts"),
                     F.coalesce(F.bool_or(F.col("eventId") == F.lit(CLICK)), F.lit(False)).alias("clicked"))
                .withColumn("flagged", (F.col("accounts") >= MIN_ACCOUNTS) & ~F.col("clicked")))
    return (verdicts.writeStream.format("console").option("numRows", rows).option("truncate", "false")
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(processingTime=trigger).start())


# --- sales ---------------------------------------------------------------------

def run_sales(changes: DataFrame, users_reader, table: str, checkpoint: str, as_of: str,
              compact_every: int = 100, once: bool = False, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append joined, buyer-enriched sale rows as versions of ``table`` and compact them periodically.

    Orders and lines are stored beside the checkpoint by their hour of arrival.  Each
    batch joins its own with those stored for the hours around, so a pair is found
    whichever side is processed first, however late.  A sale row carries the arrival of
    its order and line as its version, so an older image never replaces a newer one.

    ``users_reader()`` returns the user snapshot; it is called for every batch so that
    new users are seen.  Readers use ``martflow.sinks.tables.read_latest`` (latest row per doc_id).
    """
    def hour(seconds: int = 0) -> Column:
        return F.floor((F.unix_seconds("arrived_at") + seconds) / 3600)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark, sides = batch.sparkSession, []
        for name, images in (("orders", accepted_orders(batch)), ("lines", line_images(batch))):
            images = images.withColumn("hour", hour()).persist()
            store_hours(images, f"{checkpoint}/{name}", batch_id)
            sides.append(images)
        around = F.explode(F.sequence(hour(-JOIN_TOLERANCE_SECONDS), hour(JOIN_TOLERANCE_SECONDS)))
        hours = {r[0] for images in sides for r in images.select(around).distinct().collect()}
        orders, lines = (read_hours(spark, f"{checkpoint}/{name}", images.schema, hours).where(F.col("batch") <= batch_id)
                         for name, images in zip(("orders", "lines"), sides))
        pairs = (pair_orders_and_lines(orders.where(F.col("batch") == batch_id), lines)
                 .unionByName(pair_orders_and_lines(orders.where(F.col("batch") < batch_id), lines.where(F.col("batch") == batch_id))))
        sales = add_buyers(sale_rows(pairs, versioned=True), users_reader(), as_of, extra=SALE_VERSION)
        append_version(sales, table, batch_id, "dt")
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact(spark, table, sales.schema, ["doc_id"], SALE_VERSION, "dt", batch_id)
        for images in sides:
            images.unpersist()

    return start(changes, checkpoint, on_batch, once, trigger)


def sale_columns(table: DataFrame) -> DataFrame:
    return table.select(*SALE_COLUMNS)
