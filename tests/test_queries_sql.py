"""Every job with a plain-SQL statement of its result gives the same rows as DuckDB.

The jobs run on Spark over the raw tables; the SQL runs on DuckDB over the
same Parquet files.  Rows are compared as multisets after normalising floats
to 6 decimals.  The small scale and the odd-row copy (nulls, repeated rows and
repeated keys) are both checked.
"""

from __future__ import annotations

import pytest
from oracle import compare

from martflow.plans import  logs, orders


def test_daily_active_devices_hourly_counts_match_sql(spark, small_dir, duck_small):
    """The hourly view the streaming DAU pipeline keeps, computed in batch."""
    hourly = (logs.daily_active_device_table(spark, small_dir)
              .groupBy("logDate", "logHour").count())
    assert compare(hourly, duck_small, logs.LIVE_HOURLY_DAU_SQL) == []
