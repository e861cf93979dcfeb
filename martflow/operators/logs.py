"""App log lines: stamp, classify, parse into launch and action records.

A collected line is ``line_id, host, received_at, body``.  The collector's
receive time is the log's event time (``ts``, epoch ms); any ``ts`` the client
put in the body is ignored.  Routing is by substring: a body that mentions
``startup`` anywhere goes to the launch topic, everything else to the action
topic.  A body that is not a JSON object, or whose ``mid`` is not a non-empty
string, is unusable and goes to quarantine.

Whole-row repeats share a ``line_id`` and count once; a line re-sent under a
new ``line_id`` is a separate line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.clock import epoch_millis, utc_date, utc_hour
from martflow.functions.records import member_is_text, member_text, parse_object, restamp

LAUNCH_FIELDS = ("mid", "uid", "appId", "area", "os", "channel", "logType", "version")
EVENT_FIELDS = ("mid", "uid", "appId", "area", "os", "logType", "eventId", "pageId", "nextPageId", "itemId")

LAUNCH_TOPIC = "startup"
EVENT_TOPIC = "event"
BAD_JSON = "bad_json"
NO_MID = "no_mid"
# How the text of a JSON value that is not a string can begin.
NOT_PLAIN_TEXT = r"^(?:[-0-9{\[\x00]|true|false)"


def is_launch_text(body="body"):
    """The collector's routing rule: the raw text mentions ``startup`` (case-sensitive)."""
    c = F.col(body) if isinstance(body, str) else body
    return c.contains(LAUNCH_TOPIC)


def classify_lines(lines: DataFrame, fields=(), keep=("line_id", "received_at"),
                   with_value: bool = False) -> DataFrame:
    """Parse every body once and describe it.

    Output: the ``keep`` columns, ``ts``, ``is_object``, ``has_mid`` (a non-empty
    text ``mid``), ``reason`` (``bad_json``/``no_mid``/null) and the members in
    ``fields`` as text.  With ``with_value`` it adds ``value``, the body
    restamped with ``ts``.

    The parsed members are produced by a generator over a one-element array:
    a filter on them then stays above the parse instead of being pushed below
    it, which would parse every body a second time.
    """
    parsed = lines.select(*keep, "body", parse_object("body", dict.fromkeys([*fields, "mid"])).alias("_v"),
                          epoch_millis("received_at").alias("ts"))
    # Only a text that reads like a number, a list, an object or a truth value needs a look at its JSON type.
    mid_is_text = ~F.col("_v.mid").rlike(NOT_PLAIN_TEXT) | member_is_text(parse_object("body", typed=["mid"]), "mid")
    info = [
        F.col("_v").isNotNull().alias("is_object"),
        ((F.col("_v.mid") != F.lit("")) & mid_is_text).alias("has_mid"),
        *[member_text("_v", f).alias(f) for f in fields],
    ]
    if with_value:
        info.append(restamp("body", "ts").alias("value"))
    cols = [c for c in dict.fromkeys([*keep, "body", "ts"])]
    described = parsed.select(*cols, F.inline(F.array(F.struct(*info))))
    has_mid = F.col("is_object") & F.coalesce(F.col("has_mid"), F.lit(False))
    reason = F.when(~F.col("is_object"), F.lit(BAD_JSON)).when(~has_mid, F.lit(NO_MID))
    return described.withColumn("has_mid", has_mid).withColumn("reason", reason)


def _typed(lines: DataFrame, fields, launches: bool) -> DataFrame:
    rule = is_launch_text("body")
    chosen = lines.where(rule if launches else ~rule)
    described = classify_lines(chosen, fields=fields)
    return (described.where(F.col("has_mid"))
            .select("line_id", *fields, "ts",
                    utc_date("ts").alias("logDate"), utc_hour("ts").alias("logHour")))


def launches_of(lines: DataFrame) -> DataFrame:
    """Launch records, one per collected row (repeats of a line_id not yet removed)."""
    return _typed(lines, LAUNCH_FIELDS, launches=True)


def actions_of(lines: DataFrame, fields=EVENT_FIELDS) -> DataFrame:
    """Action records with the members in ``fields``, one per collected row (repeats of a line_id not yet removed)."""
    return _typed(lines, fields, launches=False)


def typed_launches(lines: DataFrame) -> DataFrame:
    """One typed launch per distinct line_id.

    Copies of a line_id are whole-row copies, so removing duplicate typed rows
    is removing duplicate line_ids; it is a hash aggregate with map-side
    combining on the narrow typed rows rather than on raw bodies.
    """
    return launches_of(lines).distinct()


def typed_actions(lines: DataFrame) -> DataFrame:
    """One typed action per distinct line_id."""
    return actions_of(lines).distinct()


def line_rejects(lines: DataFrame) -> DataFrame:
    """Lines no job can use, with the reason; one row per line_id."""
    described = classify_lines(lines, keep=("line_id", "host", "received_at"))
    return (described.where(F.col("reason").isNotNull())
            .select("line_id", "host", "received_at", "reason", "body")
            .distinct())


def misrouted_lines(lines: DataFrame) -> DataFrame:
    """JSON objects routed to the launch topic whose ``logType`` is not ``startup``."""
    chosen = lines.where(is_launch_text("body"))
    described = classify_lines(chosen, fields=("logType", "mid"))
    wrong_type = F.coalesce(F.col("logType") != F.lit(LAUNCH_TOPIC), F.lit(True))
    return (described.where(F.col("is_object") & wrong_type)
            .select("line_id", "received_at", "logType", "mid")
            .distinct())


def stamp_and_route(lines: DataFrame) -> DataFrame:
    """Stamp every JSON-object line with its receive time and pick its topic.

    Output: line_id, topic, dt, ts, value (the restamped body), plus
    ``is_object`` and ``body`` so callers can quarantine the rest.
    """
    described = classify_lines(lines, with_value=True)
    topic = F.when(is_launch_text("body"), F.lit(LAUNCH_TOPIC)).otherwise(F.lit(EVENT_TOPIC))
    return described.select("line_id", topic.alias("topic"), utc_date("ts").alias("dt"), "ts",
                            "value", "is_object", "body")


def routed_lines(lines: DataFrame) -> DataFrame:
    """Stamped and routed JSON-object lines, one per line_id."""
    return (stamp_and_route(lines).where(F.col("is_object"))
            .select("line_id", "topic", "dt", "ts", "value")
            .distinct())
