"""Physical plans: no Python evaluation, filters and column pruning reach the scans."""

from __future__ import annotations

import os

import pytest

from martflow.plans import logs, orders
from martflow.session import materialize, release_materialized, work_dir
from martflow.sources.tables import read_log_lines, spread_small_input

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonMapInArrow", "FlatMapCoGroupsInPandas")


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_day_repair_pushes_the_time_filter_into_the_scan(spark, small_dir, capsys):
    text = plan_text(logs.dau_day_repair(spark, small_dir), capsys)
    scan = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert scan and all("received_at" in line for line in scan)


def test_launch_parsing_reads_only_needed_columns(spark, small_dir, capsys):
    text = plan_text(logs.typed_startup_logs(spark, small_dir), capsys)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("host" not in line for line in schemas)


def test_order_jobs_never_read_the_log_lines(spark, small_dir, capsys):
    text = plan_text(orders.masked_order_table(spark, small_dir), capsys)
    assert "log_lines" not in text and "PushedFilters" in text


def test_single_split_input_is_spread_and_large_input_is_not(spark, small_dir, capsys):
    lines = read_log_lines(spark, small_dir)
    assert lines.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert "hashpartitioning(line_id" in plan_text(lines, capsys)
    many = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert spread_small_input(many, "id") is many


def test_release_removes_only_written_intermediates(spark, tmp_path):
    kept = tmp_path / "kept"
    spark.range(3).write.parquet(str(kept))
    table = materialize(spark.range(5))
    assert table.count() == 5
    folder = os.path.join(work_dir(spark).replace("file:", ""), "tables")
    assert os.listdir(folder)
    assert release_materialized(spark) >= 1
    assert os.listdir(folder) == [] and kept.exists()
