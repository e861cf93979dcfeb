"""Streaming pipelines equal their batch jobs, survive a restart, and keyed sinks absorb replays.

Input files are slices of the small tables written into a folder one after
another, so the file source sees them as successive micro-batches.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from oracle import spark_rows
from pyspark.sql import functions as F

from martflow.operators.activity import dau_table, first_launch_per_day
from martflow.operators.changes import masked_orders
from martflow.operators.logs import launches_of, routed_lines
from martflow.plans.logs import device_first_seen
from martflow.plans.orders import change_rows_to_topics
from martflow.plans.replicas import shop_table_replicas
from martflow.sinks.tables import append_version, compact, compacted_through, read_latest, upsert
from martflow.sources.streams import stream_change_entries, stream_log_lines
from martflow.sources.tables import read_archive
from martflow.streaming.pipelines import (ORDER_VERSION, _unseen, dau_columns, order_columns, read_replicas,
                                          run_change_router, run_collector, run_dau, run_dau_appending,
                                          run_first_seen, run_orders, run_orders_appending, run_replicas)


def write_slices(source: str, folder: str, order_by: str, parts: int, first: int = 0, last: int | None = None):
    """Write slices ``first..last-1`` of ``source`` (sorted by ``order_by``) as separate files."""
    table = pq.read_table(source).sort_by(order_by)
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for k in range(first, parts if last is None else last):
        pq.write_table(table.slice(k * step, step), os.path.join(folder, f"part-{k:03d}.parquet"))


def test_dau_stream_equals_batch_and_survives_restart(spark, small_dir, tmp_path):
    source = os.path.join(small_dir, "log_lines.parquet")
    inbox, out = str(tmp_path / "in"), tmp_path / "out"
    write_slices(source, inbox, "line_id", 4, last=2)
    table, checkpoint = str(out / "dau"), str(out / "checkpoint")

    def run():
        run_dau(stream_log_lines(spark, inbox, max_files_per_trigger=1), table, str(out / "rejects"),
                checkpoint, hourly=str(out / "hourly"), once=True).awaitTermination()

    run()
    write_slices(source, inbox, "line_id", 4, first=2)
    run()
    run()
    streamed = dau_columns(spark.read.parquet(table))
    batch = dau_table(first_launch_per_day(launches_of(spark.read.parquet(source))))
    assert spark_rows(streamed.select(*batch.columns)) == spark_rows(batch)
    hourly = spark.read.parquet(str(out / "hourly")).select("logDate", "logHour", "dau")
    expected = batch.groupBy("logDate", "logHour").agg(F.count("*").alias("dau"))
    assert spark_rows(hourly) == spark_rows(expected)


def test_order_stream_equals_batch(spark, small_dir, tmp_path):
    source = os.path.join(small_dir, "change_entries.parquet")
    inbox = str(tmp_path / "in")
    write_slices(source, inbox, "arrived_at", 3)
    table = str(tmp_path / "orders")
    run_orders(stream_change_entries(spark, inbox, max_files_per_trigger=1), table, str(tmp_path / "rejects"),
               str(tmp_path / "checkpoint"), hourly=str(tmp_path / "hourly"), once=True).awaitTermination()
    streamed = order_columns(spark.read.parquet(table))
    batch = masked_orders(spark.read.parquet(source))
    assert spark_rows(streamed.select(*batch.columns)) == spark_rows(batch)


def test_router_keeps_entries_however_late(spark, small_dir, tmp_path):
    inbox, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_slices(os.path.join(small_dir, "change_entries.parquet"), inbox, [("arrived_at", "descending")], 3)
    run_change_router(stream_change_entries(spark, inbox, max_files_per_trigger=1), out, str(tmp_path / "checkpoint"),
                      once=True).awaitTermination()
    batch = change_rows_to_topics(spark, small_dir)
    assert spark_rows(spark.read.parquet(out).select(*batch.columns)) == spark_rows(batch)


def test_a_batch_reads_only_the_keys_of_its_own_hours(spark, tmp_path):
    seen, start = str(tmp_path / "seen"), dt.datetime(2020, 8, 19, 10, 0, tzinfo=UTC)

    def batch(*rows):
        return spark.createDataFrame([(i, start + dt.timedelta(hours=h) if h is not None else None) for i, h in rows],
                                     "line_id long, received_at timestamp")

    for n in range(3):
        fresh = _unseen(batch((n, n), (n, n), (9, 0)), "line_id", "received_at", seen, n)
        assert sorted(r.line_id for r in fresh.collect()) == ([0, 9] if n == 0 else [n])
    # A damaged file in another hour shows that the folder is not read.
    for folder in glob.glob(f"{seen}/hour=*/batch=1"):
        with open(os.path.join(folder, "part-damaged.parquet"), "w") as file:
            file.write("made up for the test")
    fresh = _unseen(batch((2, 2), (3, 2), (4, None)), "line_id", "received_at", seen, 3)
    assert sorted(r.line_id for r in fresh.collect()) == [3, 4]


def test_appending_order_stream_equals_batch(spark, small_dir, tmp_path):
    source = os.path.join(small_dir, "change_entries.parquet")
    inbox = str(tmp_path / "in")
    write_slices(source, inbox, "arrived_at", 5)
    table = str(tmp_path / "orders")
    run_orders_appending(stream_change_entries(spark, inbox, max_files_per_trigger=1), table,
                         str(tmp_path / "rejects"), str(tmp_path / "checkpoint"), compact_every=2,
                         once=True).awaitTermination()
    schema = (spark.read.option("basePath", f"{table}/_versions").parquet(f"{table}/_versions")
              .drop("batch").schema)
    streamed = order_columns(read_latest(spark, table, schema, ["id"], ORDER_VERSION))
    batch = masked_orders(spark.read.parquet(source))
    assert spark_rows(streamed.select(*batch.columns)) == spark_rows(batch)


UTC = dt.timezone.utc


def _event_line(i, when, mid, uid, event):
    body = json.dumps({"logType": "event", "mid": mid, "uid": uid, "eventId": event, "itemId": i,
                       "os": "ios", "appId": "shop", "area": "beijing", "pageId": 1, "nextPageId": 2})
    return (i, "lc-01", when, body)


def test_upsert_moves_a_key_to_its_new_day(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "k string, v int, dt string"
    upsert(spark.createDataFrame([("a", 1, "d1"), ("b", 1, "d2")], schema), path, ["k"], ["v"], "dt", 0, moving=True)
    upsert(spark.createDataFrame([("a", 2, "d2")], schema), path, ["k"], ["v"], "dt", 1, moving=True)
    assert spark_rows(spark.read.schema(schema).parquet(path)) == spark_rows(
        spark.createDataFrame([("a", 2, "d2"), ("b", 1, "d2")], schema))


def test_upsert_replay_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.createDataFrame([("a", 1, "d1"), ("b", 5, "d1"), ("c", 2, "d2")], "k string, v int, dt string")
    upsert(first, path, ["k"], ["v"], "dt", batch_id=0)
    second = spark.createDataFrame([("a", 3, "d1"), ("b", 4, "d1")], "k string, v int, dt string")
    upsert(second, path, ["k"], ["v"], "dt", batch_id=1)
    after_one = spark_rows(spark.read.parquet(path))
    upsert(second, path, ["k"], ["v"], "dt", batch_id=1)
    assert spark_rows(spark.read.parquet(path)) == after_one
    assert sorted(after_one) == sorted([("a", 3, "d1"), ("b", 5, "d1"), ("c", 2, "d2")])


def test_appending_dau_stream_counts_each_device_day_once(spark, small_dir, tmp_path):
    source = os.path.join(small_dir, "log_lines.parquet")
    inbox = str(tmp_path / "in")
    write_slices(source, inbox, "received_at", 4)
    table = str(tmp_path / "dau")
    run_dau_appending(stream_log_lines(spark, inbox, max_files_per_trigger=1), table, str(tmp_path / "checkpoint"),
                      lateness="40 hours", once=True).awaitTermination()
    streamed = spark.read.option("basePath", table).parquet(f"{table}/batch=*")
    batch = dau_table(first_launch_per_day(launches_of(spark.read.parquet(source))))
    assert streamed.count() == streamed.select("logDate", "mid").distinct().count()
    per_day = streamed.groupBy("logDate").count()
    assert spark_rows(per_day) == spark_rows(batch.groupBy("logDate").count())


def test_compaction_marker_hides_folded_versions(spark, tmp_path):
    path = str(tmp_path / "versioned")
    schema = "k string, v int, dt string"
    append_version(spark.createDataFrame([("a", 1, "d1"), ("b", 1, "d1")], schema), path, 0, "dt")
    append_version(spark.createDataFrame([("a", 2, "d1")], schema), path, 1, "dt")
    compact(spark, path, spark.createDataFrame([], schema).schema, ["k"], ["v"], "dt", 1)
    assert compacted_through(spark, path) == 1
    # A folded version rewritten later (for example by a stale writer) is no longer read.
    append_version(spark.createDataFrame([("a", 9, "d1")], schema), path, 0, "dt")
    append_version(spark.createDataFrame([("c", 3, "d2")], schema), path, 2, "dt")
    got = read_latest(spark, path, spark.createDataFrame([], schema).schema, ["k"], ["v"])
    assert sorted(tuple(r) for r in got.collect()) == [("a", 2, "d1"), ("b", 1, "d1"), ("c", 3, "d2")]


def test_archive_replays_into_the_same_daily_active_devices(spark, small_dir, tmp_path):
    source = os.path.join(small_dir, "log_lines.parquet")
    inbox = str(tmp_path / "in")
    write_slices(source, inbox, "line_id", 2)
    out = str(tmp_path / "collected")
    run_collector(stream_log_lines(spark, inbox), out, str(tmp_path / "checkpoint"), once=True).awaitTermination()
    replayed = spark.read.text(f"{out}/archive/batch=*").count()
    lines = spark.read.parquet(source)
    assert replayed == routed_lines(lines).count()
    archive = read_archive(spark, f"{out}/archive/batch=0")
    from_archive = dau_table(first_launch_per_day(launches_of(archive))).drop("line_id")
    from_lines = dau_table(first_launch_per_day(launches_of(lines))).drop("line_id")
    assert spark_rows(from_archive) == spark_rows(from_lines)
    day = from_lines.agg(F.min("logDate")).first()[0]
    one_day = dau_table(first_launch_per_day(launches_of(read_archive(spark, f"{out}/archive/batch=0", day))))
    assert spark_rows(one_day) == spark_rows(from_lines.where(F.col("logDate") == day))


def test_replicas_and_first_launches_equal_their_batch_jobs(spark, small_dir, tmp_path):
    for name, order in (("change_entries", "binlog_pos"), ("log_lines", "line_id")):
        write_slices(os.path.join(small_dir, f"{name}.parquet"), str(tmp_path / name), order, 3)
    rows, devices = str(tmp_path / "rows"), str(tmp_path / "devices")
    run_replicas(stream_change_entries(spark, str(tmp_path / "change_entries"), max_files_per_trigger=1), rows,
                 str(tmp_path / "rejects"), str(tmp_path / "c1"), buckets=4, once=True).awaitTermination()
    run_first_seen(stream_log_lines(spark, str(tmp_path / "log_lines"), max_files_per_trigger=1), devices,
                   str(tmp_path / "c2"), buckets=4, once=True).awaitTermination()
    batch = shop_table_replicas(spark, small_dir)
    assert spark_rows(read_replicas(spark.read.parquet(rows)).select(*batch.columns)) == spark_rows(batch)
    batch = device_first_seen(spark, small_dir)
    assert spark_rows(spark.read.parquet(devices).select(*batch.columns)) == spark_rows(batch)
