"""Log lines on hand-made rows: quarantine, restamping, routing, first launch per device-day."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from martflow.operators.activity import first_launch_per_day, first_seen
from martflow.operators.logs import actions_of, launches_of, line_rejects, routed_lines, typed_actions, typed_launches
from martflow.plans.logs import collect_and_route_logs
from martflow.sources.streams import LOG_LINE_SCHEMA
from martflow.sources.tables import read_log_lines

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def lines_df(spark, rows):
    """rows: (line_id, received_at text, body) -> a log_lines DataFrame."""
    return spark.createDataFrame([(i, "lc-01", at(t), b) for i, t, b in rows], LOG_LINE_SCHEMA)


def launch(mid, uid="u1", **extra):
    return json.dumps({"logType": "startup", "mid": mid, "uid": uid, "os": "ios", "appId": "shop",
                       "area": "beijing", "channel": "store", "version": "1.2.0", **extra})


def action(mid, uid="u1", event="coupon", item=7, **extra):
    return json.dumps({"logType": "event", "mid": mid, "uid": uid, "os": "ios", "appId": "shop",
                       "area": "beijing", "eventId": event, "pageId": 3, "nextPageId": 4,
                       "itemId": item, **extra})


def test_rejects_name_their_reason(spark):
    # Made-up bodies: truncated JSON, a JSON array, no device, a numeric device, an empty device.
    rows = [(1, "2020-08-19 09:00:00", '{"logType": "startup", "mid": "m1"'),
            (2, "2020-08-19 09:00:00", '["startup"]'),
            (3, "2020-08-19 09:00:00", json.dumps({"logType": "startup", "uid": "u1"})),
            (4, "2020-08-19 09:00:00", json.dumps({"logType": "event", "mid": 5})),
            (5, "2020-08-19 09:00:00", json.dumps({"logType": "event", "mid": ""})),
            (6, "2020-08-19 09:00:00", launch("m1")),
            (6, "2020-08-19 09:00:00", launch("m1"))]
    got = {(r.line_id, r.reason) for r in line_rejects(lines_df(spark, rows)).collect()}
    assert got == {(1, "bad_json"), (2, "bad_json"), (3, "no_mid"), (4, "no_mid"), (5, "no_mid")}


def test_restamp_replaces_client_time_and_keeps_unknown_fields(spark):
    body = launch("m1", ts=123, ext={"note": "x" * 50, "n": [1, 2]})
    rows = [(1, "2020-08-19 09:00:00", body), (1, "2020-08-19 09:00:00", body)]
    out = routed_lines(lines_df(spark, rows)).collect()
    assert len(out) == 1
    value = json.loads(out[0].value)
    assert value["ts"] == 1597827600000
    assert value["ext"] == {"note": "x" * 50, "n": [1, 2]}
    assert out[0].topic == "startup" and out[0].dt == "2020-08-19"


def test_substring_routing_sends_startup_mentions_to_launch_topic(spark):
    rows = [(1, "2020-08-19 09:00:00", action("m1", area="startup_park")),
            (2, "2020-08-19 09:00:00", action("m2"))]
    topics = {r.line_id: r.topic for r in routed_lines(lines_df(spark, rows)).collect()}
    assert topics == {1: "startup", 2: "event"}
    assert [r.line_id for r in typed_actions(lines_df(spark, rows)).collect()] == [2]


def test_numbers_become_text_in_typed_actions(spark):
    rows = [(1, "2020-08-19 09:00:00", action("m1", item=26)),
            (2, "2020-08-19 09:00:00", action("m1", item=None))]
    got = {r.line_id: (r.itemId, r.pageId) for r in typed_actions(lines_df(spark, rows)).collect()}
    assert got == {1: ("26", "3"), 2: (None, "3")}


def test_first_launch_per_device_day(spark):
    rows = [(1, "2020-08-19 09:00:00", launch("m1", "u1")),
            (2, "2020-08-19 14:00:00", launch("m1", "u2")),
            (3, "2020-08-19 23:59:59.999", launch("m2", "u1")),
            (4, "2020-08-20 00:00:00", launch("m2", "u1")),
            (5, "2020-08-19 09:00:00", launch("m1", "u9"))]
    firsts = first_launch_per_day(launches_of(lines_df(spark, rows)))
    got = {(r.logDate, r.mid): (r.uid, r.logHour, r.line_id) for r in firsts.collect()}
    # m1 has two launches at 09:00:00; the smaller line_id wins the tie.
    assert got == {("2020-08-19", "m1"): ("u1", "09", 1),
                   ("2020-08-19", "m2"): ("u1", "23", 3),
                   ("2020-08-20", "m2"): ("u1", "00", 4)}
    hours = {r.logHour: r["count"] for r in firsts.where(F.col("logDate") == "2020-08-19")
             .groupBy("logHour").count().collect()}
    assert hours == {"09": 1, "23": 1}
    seen = {r.mid: r.first_date for r in first_seen(firsts).collect()}
    assert seen == {"m1": "2020-08-19", "m2": "2020-08-19"}


def test_repeated_lines_count_once_but_resent_lines_count_again(spark):
    body = launch("m1")
    rows = [(1, "2020-08-19 09:00:00", body), (1, "2020-08-19 09:00:00", body),
            (2, "2020-08-19 09:00:00", body)]
    assert typed_launches(lines_df(spark, rows)).count() == 2


def test_routed_lines_round_trip_on_the_small_tables(spark, small_dir):
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    originals = {r.line_id: (r.body, r.received_at) for r in read_log_lines(spark, small_dir).collect()}
    routed = collect_and_route_logs(spark, small_dir).collect()
    assert len(routed) == len({r.line_id for r in routed})
    for r in routed:
        body, received = originals[r.line_id]
        expected = json.loads(body)
        moment = received if received.tzinfo else received.replace(tzinfo=UTC)
        expected["ts"] = (moment - epoch) // dt.timedelta(milliseconds=1)
        assert json.loads(r.value) == expected
        assert r.topic == ("startup" if "startup" in body else "event")
    kept = {r.line_id for r in routed}
    for line_id, (body, _) in originals.items():
        if line_id not in kept:
            try:
                parsed = json.loads(body)
            except ValueError:
                continue
            assert not isinstance(parsed, dict)


def test_only_a_text_names_a_device_and_only_wanted_members_are_read(spark):
    texts, others = ["m1", "5", "-1", "true", "falsely", "[1]", '{"a":1}'], [5, -1.5, True, False, [1], {"a": 1}, None, ""]
    rows = [(i, "2020-08-19 09:00:00", action(mid)) for i, mid in enumerate(texts + others)]
    got = actions_of(lines_df(spark, rows), ("mid", "itemId"))
    assert got.columns == ["line_id", "mid", "itemId", "ts", "logDate", "logHour"]
    assert {r.line_id: r.mid for r in got.collect()} == dict(enumerate(texts))
