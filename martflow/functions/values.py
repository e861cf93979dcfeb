"""Typed readings of captured text values: money, whole numbers, dates and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
PLAIN_DECIMAL = r"^-?[0-9]+([.][0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_amount(text) -> Column:
    """Money text to ``decimal(18,2)``; null, empty and unparseable text (a thousands comma, an exponent, blanks) give null."""
    return F.when(_col(text).rlike(PLAIN_DECIMAL), _col(text).try_cast(MONEY))


def to_double(text) -> Column:
    """Plain decimal text as a double; anything else, ``NaN`` included, gives null."""
    return F.when(_col(text).rlike(PLAIN_DECIMAL), _col(text).try_cast("double"))


def whole_number(text) -> Column:
    """Text read as a whole number (bigint); anything else gives null."""
    return _col(text).try_cast("bigint")


def zero_if_null(x) -> Column:
    return F.coalesce(_col(x), F.lit(0))


def valid_date(text) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else null."""
    c = _col(text)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def is_valid_datetime(text) -> Column:
    """True for a real date-time written exactly ``yyyy-MM-dd HH:mm:ss``; false otherwise, null included."""
    c = _col(text)
    ok = c.rlike(DATETIME_TEXT) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.coalesce(ok, F.lit(False))


def age_years(birthday, as_of) -> Column:
    """Whole 365-day periods from ``birthday`` to ``as_of`` (not calendar age).

    ``birthday`` must be a valid ``yyyy-MM-dd`` date, else the age is null.
    It can be negative when the birthday lies after ``as_of``.
    """
    as_of_col = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    days = F.datediff(as_of_col, valid_date(birthday))
    return F.floor(days / F.lit(365)).cast("int")
