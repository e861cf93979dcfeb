"""Masks for buyer names and phone numbers on the order table.

Only name and phone are masked; the delivery address is stored as captured,
so the order table is not anonymised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eleven ASCII digits: keep digits 1-3 and 8-11, hide digits 4-7.  Matches are
# taken left to right without overlap, anywhere in the text.
PHONE_PATTERN = r"([0-9]{3})[0-9]{4}([0-9]{4})"
PHONE_REPLACEMENT = "$1****$2"


def mask_name(name) -> Column:
    """First character (code point) followed by ``**``; empty gives ``**``; null stays null."""
    c = F.col(name) if isinstance(name, str) else name
    return F.concat(F.substring(c, 1, 1), F.lit("**"))


def mask_phone(phone) -> Column:
    """Hide digits 4-7 of every run of 11 digits; other text is kept."""
    c = F.col(phone) if isinstance(phone, str) else phone
    return F.regexp_replace(c, PHONE_PATTERN, PHONE_REPLACEMENT)
