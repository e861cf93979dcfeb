"""Table maintenance: repairing one day, and the quarantine's partitions."""

from __future__ import annotations

import datetime as dt
import os

from martflow.plans.live import repair_dau_day, write_line_rejects


def _lines(spark, folder, rows):
    rows = [(i, "h", dt.datetime.fromisoformat(at + "+00:00"), body) for i, (at, body) in enumerate(rows)]
    spark.createDataFrame(rows, "line_id long, host string, received_at timestamp, body string").write.mode(
        "overwrite").parquet(f"{folder}/log_lines.parquet")


def test_repaired_day_without_launches_becomes_empty(spark, tmp_path):
    # Made-up launches of one device on two days.
    body = '{"logType":"startup","mid":"m1","uid":"u"}'
    table = str(tmp_path / "dau")
    _lines(spark, tmp_path, [("2025-06-01T10:00:00", body), ("2025-06-02T10:00:00", body)])
    for day in ("2025-06-01", "2025-06-02"):
        repair_dau_day(spark, str(tmp_path), table, day)
    assert spark.read.parquet(table).count() == 2
    _lines(spark, tmp_path, [("2025-06-02T10:00:00", body)])
    repair_dau_day(spark, str(tmp_path), table, "2025-06-01")
    assert [str(r.logDate) for r in spark.read.parquet(table).collect()] == ["2025-06-02"]


def test_rejects_are_partitioned_by_utc_day(spark, tmp_path):
    _lines(spark, tmp_path, [("2025-06-10T20:00:00", "junk")])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        write_line_rejects(spark, str(tmp_path), str(tmp_path / "rejects"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert "dt=2025-06-10" in os.listdir(tmp_path / "rejects")
