"""Time columns: epoch milliseconds, UTC day and hour text, day arithmetic.

Days and hours are computed from epoch milliseconds with integer arithmetic,
so they are UTC whatever the session time zone is, and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts) -> Column:
    """A timestamp as whole milliseconds since the epoch (sub-millisecond digits dropped)."""
    return F.unix_millis(_col(ts))


def utc_date(ms) -> Column:
    """Epoch milliseconds to the UTC day as ``yyyy-MM-dd``."""
    day = F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day).cast("string")


def utc_hour(ms) -> Column:
    """Epoch milliseconds to the zero-padded UTC hour ``HH``."""
    hour = F.floor(F.pmod(_col(ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def local_wall_clock(ms, tz: str) -> Column:
    """Epoch milliseconds as the wall-clock time of zone ``tz`` (a timestamp without zone).

    Built from integer arithmetic and ``convert_timezone`` on zone-less
    timestamps, so the result does not depend on the session time zone.
    """
    c = _col(ms)
    day = F.date_from_unix_date(F.floor(c / F.lit(MS_PER_DAY)).cast("int"))
    in_day = F.pmod(c, F.lit(MS_PER_DAY))
    utc = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                               F.floor(in_day / F.lit(MS_PER_HOUR)).cast("int"),
                               F.floor(F.pmod(in_day, F.lit(MS_PER_HOUR)) / F.lit(MS_PER_MINUTE)).cast("int"),
                               (F.pmod(in_day, F.lit(MS_PER_MINUTE)) / F.lit(1000)).cast("decimal(16,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def zoned_date(ms, tz: str) -> Column:
    """Epoch milliseconds to the day in zone ``tz`` (for reports in the shop's local time)."""
    if tz == "UTC":
        return utc_date(ms)
    return F.date_format(local_wall_clock(ms, tz), "yyyy-MM-dd")


def zoned_hour(ms, tz: str) -> Column:
    """Epoch milliseconds to the zero-padded hour ``HH`` in zone ``tz``."""
    if tz == "UTC":
        return utc_hour(ms)
    return F.date_format(local_wall_clock(ms, tz), "HH")


def previous_day(day) -> Column:
    """``yyyy-MM-dd`` text of the day before."""
    return F.date_sub(F.to_date(_col(day)), 1).cast("string")


def next_day(day) -> Column:
    return F.date_add(F.to_date(_col(day)), 1).cast("string")


def minute_of(ms) -> Column:
    """Whole minutes since the epoch."""
    return F.floor(_col(ms) / F.lit(MS_PER_MINUTE)).cast("bigint")
