"""Column expressions on hand-made values: time slicing, masks, money, dates, ages and tokens."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from martflow.functions.clock import previous_day, utc_date, utc_hour, zoned_date, zoned_hour
from martflow.functions.masking import mask_name, mask_phone
from martflow.functions.records import member_is_text, member_text, parse_object, restamp
from martflow.functions.values import age_years, is_valid_datetime, to_amount, valid_date


def _one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def _apply(spark, values, ddl, expr):
    df = _one_column(spark, values, ddl).withColumn("_pos", F.monotonically_increasing_id())
    return [r[0] for r in df.orderBy("_pos").select(expr(F.col("x"))).collect()]


def test_utc_day_and_hour(spark):
    # 2020-08-18 16:00 UTC is midnight of the 19th in UTC+8; 23:59:59.999 stays in its day.
    values = [1597766400000, 1597881599999, 1597881600000, -1]
    assert _apply(spark, values, "bigint", utc_date) == ["2020-08-18", "2020-08-19", "2020-08-20", "1969-12-31"]
    assert _apply(spark, values, "bigint", utc_hour) == ["16", "23", "00", "23"]


def test_zoned_day_and_hour(spark):
    # Midnight of the 19th in UTC+8; 07:00 UTC on 2024-03-10 is the first hour of New York summer time.
    values = [1597766400000, 1710054000000, 0]
    for session_zone in ("UTC", "America/Los_Angeles", "Asia/Shanghai"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        try:
            assert _apply(spark, values, "bigint", lambda c: zoned_date(c, "Asia/Shanghai")) == [
                "2020-08-19", "2024-03-10", "1970-01-01"]
            assert _apply(spark, values, "bigint", lambda c: zoned_hour(c, "Asia/Shanghai")) == ["00", "15", "08"]
            assert _apply(spark, values, "bigint", lambda c: zoned_hour(c, "America/New_York")) == ["12", "03", "19"]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_previous_day_crosses_month_and_leap_day(spark):
    assert _apply(spark, ["2024-03-01", "2025-06-01"], "string", previous_day) == ["2024-02-29", "2025-05-31"]


def test_mask_name(spark):
    values = ["张三丰", "", None, "Alice", " Bob", "😀x"]
    assert _apply(spark, values, "string", mask_name) == ["张**", "**", None, "A**", " **", "😀**"]


def test_mask_phone(spark):
    values = ["18612341111", "8618612341111", "1861234111", "186-1234-1111", "+8613912345678",
              "1861234111118612341111", None, ""]
    assert _apply(spark, values, "string", mask_phone) == [
        "186****1111", "861****341111", "1861234111", "186-1234-1111", "+861****345678",
        "186****1111186****1111", None, ""]


def test_to_amount(spark):
    values = ["484.00", "12", "", None, "1,234.50", "abc", " 7.5 ", "1e3", "NaN"]
    got = _apply(spark, values, "string", to_amount)
    assert got == [decimal.Decimal("484.00"), decimal.Decimal("12.00"), None, None, None, None, None, None, None]


def test_valid_dates_and_datetimes(spark):
    assert _apply(spark, ["2000-08-24", "0000-00-00", "2000/8/24", "2023-02-29", None], "string", valid_date) == [
        dt.date(2000, 8, 24), None, None, None, None]
    times = ["2025-06-01 10:00:00", "2025-06-01", "2025/06/01 10:00:00", "", None, "2025-13-01 10:00:00"]
    assert _apply(spark, times, "string", is_valid_datetime) == [True, False, False, False, False, False]


def test_age_in_whole_365_day_periods(spark):
    births = ["2000-08-24", "2000-08-25", "1990-08-27", "1990-08-28", "0000-00-00", "1990/8/1", None]
    assert _apply(spark, births, "string", lambda c: age_years(c, "2020-08-19")) == [
        20, 19, 30, 29, None, None, None]


def test_only_whole_objects_are_parsed(spark):
    # Deliberately damaged log bodies, made up for the test.
    good = ['{"mid":"m1"}', ' {"a":[1,2]} ', "{}", '{"mid":"a","mid":"b"}', '{"a":{"b":1,"b":2}}', '{"a":1.5e3}\n']
    bad = ['{"mid":"m1"} trailing', '{"mid":"m4"}{"a":1}', '{"a":1},{"b":2}', '{"mid":"m"}] junk', '{"a":1},{"end of text":"1"}] x',
           "[1]", "7", "null", "", None, "{'mid':'m'}", '{"a":NaN}', '{"a":007}', '{"a":01.5}', '{"a":1.}', '{"a":1.5', '{"a":1.5 2}']
    parsed = _apply(spark, good + bad, "string", lambda c: parse_object(c, ["mid"], ["mid"]).isNotNull())
    assert parsed == [True] * len(good) + [False] * len(bad)
    stamped = _apply(spark, good + bad, "string", lambda c: restamp(c, F.lit(5)))
    assert [s is not None for s in stamped] == parsed
    assert [json.loads(s) for s in stamped[:len(good)]] == [{**json.loads(b), "ts": 5} for b in good]


def test_members_keep_the_text_of_numbers(spark):
    values = ["1.10", "1.0", "1e3", "-0", "-2.50E+07", "12345678901234567890123", "26", '"1.10"', '"a:1.0,\\"2.0\\""', "true", "null",
              '{"n":1.0,"s":"2.0"}']
    bodies = [f'{{"s":"x 3.0, 4", "mid": {v} ,"z":[0.10]}}' for v in values]
    expected = ["1.10", "1.0", "1e3", "-0", "-2.50E+07", "12345678901234567890123", "26", "1.10", 'a:1.0,"2.0"', "true", None,
                '{"n":1.0,"s":"2.0"}']
    assert _apply(spark, bodies, "string", lambda c: member_text(parse_object(c, ["mid"]), "mid")) == expected
    assert _apply(spark, bodies, "string", lambda c: member_text(parse_object(c, [], ["mid"]), "mid")) == expected
    assert _apply(spark, bodies, "string", lambda c: member_is_text(parse_object(c, [], ["mid"]), "mid")) == [
        v.startswith('"') for v in values]
    assert _apply(spark, bodies[:1], "string", lambda c: member_text(parse_object(c, ["s"]), "s")) == ["x 3.0, 4"]


def test_restamping_parses_a_body_once_for_all_its_members(spark):
    assert str(restamp(F.col("body"), F.col("ts"))).count("from_json") == 2  # the members, and the check of bodies that yield none
