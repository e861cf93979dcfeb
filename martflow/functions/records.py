"""JSON record helpers: strict parsing of single objects, members as text, restamping, serialising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Closes the list in which a text is read; the text cannot foresee its own hash, so it cannot forge the end.
END = "end of text"
# Stands before the digits of a number that is carried as a string, to keep it as it is written.
NUMBER_MARK = "\0"
# The text before a number, whole strings included, then the number.
NUMBER = (r"\G((?:\"(?:[^\"\\]|\\.)*+\"|[^\"0-9-])*+)"
          r"(-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\r\n]*+[,}\]])")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _held(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _only_item(body: Column, text: Column, kind: str, end) -> Column:
    """``text`` as one ``kind``; null unless it holds exactly one value, which is an object.

    The parser stops after the first value, so the text is read as the first of two items of a list.
    """
    seal = F.xxhash64(body).cast("string")
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":"'), seal, F.lit('"}]')), f"array<{kind}>", STRICT)
    return _held(items, lambda i: F.when((F.size(i) == 2) & (end(F.get(i, F.lit(1))) == seal), F.get(i, F.lit(0))))


def parse_object(body, texts=(), typed=()) -> Column:
    """Members of a JSON object: ``texts`` as strings and ``typed`` as variants; null if ``body`` is anything but one object.

    Of a repeated member, the last one counts.  Read the members with
    :func:`member_text` and :func:`member_is_text`.
    """
    c = _col(body)
    marked = F.when(c.rlike("[0-9][.eE]|-0"), F.regexp_replace(c, NUMBER, r'$1"\\u0000$2"')).otherwise(c)
    fields = [*(f"`{t}` variant" for t in typed), *(f"`{t}` string" for t in texts if t not in typed), f"`{END}` string"]
    return _only_item(c, marked, f"struct<{', '.join(fields)}>", lambda item: item[END])


def member_text(parsed, name: str) -> Column:
    """Member ``name`` as text: strings as given, numbers as they are written,
    objects as JSON; missing or JSON null give null."""
    text = _col(parsed)[name].cast("string")
    plain = F.regexp_replace(F.regexp_replace(text, r'"\\u0000([^"]*)"', "$1"), f"^{NUMBER_MARK}", "")
    return F.when(text.contains(NUMBER_MARK) | text.contains("\\u0000"), plain).otherwise(text)


def member_is_text(parsed, name: str) -> Column:
    """True when the typed member ``name`` is a JSON string (not a number, null or object)."""
    v = _col(parsed)[name]
    text = (F.schema_of_variant(v) == F.lit("STRING")) & ~v.cast("string").startswith(NUMBER_MARK)
    return F.coalesce(text, F.lit(False))


def restamp(body, ts) -> Column:
    """The object with member ``ts`` set to ``ts`` (replacing any client value), every
    other member kept with its JSON type, as JSON text; null if ``body`` is not one object.

    Of a repeated member, the last one is kept.  Where an object inside the body
    repeats a member, the body stays as it is and ``ts`` is added at its end.
    """
    c, stamp = _col(body), _col(ts)
    members = F.map_entries(_only_item(c, c, "map<string,variant>",
                                       lambda item: F.try_element_at(item, F.lit(END)).cast("string")))

    def stamped(members: Column) -> Column:
        names = F.transform(members, lambda m: m["key"])
        last = F.when(F.size(F.array_distinct(names)) == F.size(names), members).otherwise(
            F.filter(members, lambda m, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), m["key"])))
        others = F.filter(last, lambda m: m["key"] != "ts")
        return F.map_from_entries(F.concat(others, F.array(F.struct(F.lit("ts").alias("key"), stamp.cast("variant").alias("value")))))

    added = F.concat(F.regexp_replace(c, r"\}\s*\z", ""), F.lit(',"ts":'), stamp.cast("string"), F.lit("}"))
    return F.coalesce(F.to_json(_held(members, stamped)), F.when(parse_object(c).isNotNull(), added))


def as_json(*cols) -> Column:
    """Serialise columns as one JSON object."""
    return F.to_json(F.struct(*cols))
