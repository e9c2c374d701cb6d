"""Jobs that start from alerts and verdicts, against plain loops over the events."""

import datetime as dt
import json
import random
import re

import pytest

from bruteforce import decode_event
from eventrules.functions.timeline import up_to_now, with_next_time
from eventrules.operators.events import ingest_events
from eventrules.plans import correlation, incidents, normalized
from helpers import topic

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2025, 3, 1)


def string(event, name):
    return event.get(name) if isinstance(event.get(name), str) and event[name] else None


def account(event):
    named = next(filter(None, (string(event, n) for n in ("User", "user", "TargetUserName"))), "")
    return named.rsplit("\\", 1)[-1] or None


def test_known_up_to_now(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aab"), rng.randrange(90) * 300_000_000, rng.choice([None, 1, 2, 5])) for _ in range(400)]
    table = spark.createDataFrame(rows, "k string, at long, v long")
    so_far = lambda k, at: [v for key, t, v in rows if key == k and t <= at and v is not None]
    for total, merge in ((True, sum), (False, lambda v: max(v, default=None))):
        got = up_to_now(table, ["k"], "v", total).collect()
        assert len(got) == len(rows) and all(r.known == merge(so_far(r.k, r.at)) for r in got)
    got = {(r.k, r.at): r.next for r in with_next_time(table, ["k"]).collect()}
    assert got == {(k, at): min((t for key, t, _ in rows if key == k and t > at), default=None) for k, at, _ in rows}


def test_times_of_all_shapes(spark):
    stamps = {
        "2025-03-01T01:02:03": "2025-03-01 01:02:03", "2025-03-01T01:02:03.5Z": "2025-03-01 01:02:03.5",
        "2025/03/01 01:02:03": "2025-03-01 01:02:03", 1740790923: "2025-03-01 01:02:03", -1: "1969-12-31 23:59:59",
        "9999-12-31T23:59:59.999999Z": "9999-12-31 23:59:59.999999", 253402300799: "9999-12-31 23:59:59",
        "2025-02-30T01:02:03": None, "0000-01-01T00:00:00": None, "2025-03-01 01:02:03": None, "2025-03-01T01:02:03\n": None,
        "2025-03-01T01:02:03+01:00": None, "2025-03-01T24:00:00": None, 253402300800: None, 10**30: None, 1.5: None, "1740790923": None, "": None,
    }
    events = [{"n": str(i), "timestamp": s} for i, s in enumerate(stamps)] + [{"n": "absent"}, {"n": "null", "timestamp": None}]
    got = {r.record_id: r for r in normalized.normalize(ingest_events(topic(spark, events))).collect()}
    for i, want in enumerate([*stamps.values(), None, None]):
        own = want and dt.datetime.fromisoformat(want)
        assert (got[i + 1].event_ts, got[i + 1].guessed) == (own or T0 + dt.timedelta(seconds=i), not own), events[i]


def test_correlations_at_the_edges_of_the_window(spark):
    at = lambda s, us=0: T0 + dt.timedelta(seconds=s, microseconds=us)
    made_up = [("F", 1, at(0), "h", "u1"), ("F", 2, at(0), "h", "u2"), ("F", 3, at(86_400), "h", "u1"), ("F", 4, at(86_400, 1), "h", "u1"),
               ("R", 5, at(0), "h", "u1"), ("R", 6, at(0, 1), "h", "u1"), ("R", 7, at(172_800, 1), "h", "u1"), ("R", 8, at(172_800, 2), "h", "u1")]
    table = spark.createDataFrame([(t, i, ts, {"host": h, "user": u}) for t, i, ts, h, u in made_up],
                                  "title string, record_id long, kafka_ts timestamp_ntz, fields map<string,string>")
    rules = (correlation.Correlation("many", "F", "host", 3), correlation.Correlation("users", "F", "host", 2, value_field="user"),
             correlation.Correlation("after", "R", "host", 1, counted="F", earlier=True))
    got = {(r.correlation, r.record_id) for r in correlation.correlate(table, rules).collect()}
    assert got == {("many", 3), ("users", 1), ("users", 2), ("users", 3), ("after", 6), ("after", 7)}


def test_network_alerts_and_logons_come_from_one_pass(spark, tmp_path):
    at, none = lambda s: T0 + dt.timedelta(seconds=s), (None,) * 3
    logon = lambda user, **more: json.dumps({"EventID": 4624, "src_ip": "10.0.0.1", "TargetUserName": user, **more})
    # Made up for the test: copies, a record number that comes with two addresses, empty and missing addresses.
    values = [
        (1, 0, logon("a")), (1, 0, logon("a")), (2, 5, logon("b", WorkstationName="w")), (2, 5, logon("c", src_ip="10.0.0.2")), (3, 9, logon("late")),
        (4, 4, '{"src_ip": "10.0.0.1"}'), (5, 5, '{"src_ip": "10.0.0.1"}'), (5, 5, '{"src_ip": "10.0.0.1"}'), (6, 6, '{"src_ip": "10.0.0.2"}'),
        (7, 7, '{"src_ip": "10.0.0.3"}'), (8, 8, '{"src_ip": ""}'), (9, 8, '{"src_ip": 5}'), (10, 8, None), (11, 8, '{"src_ip": "10.0.0.1", "quiet": 1}'),
        (12, 8, '{"EventID": null, "src_ip": "10.0.0.1"}'), (None, 8, '{"src_ip": "10.0.0.1"}'),
    ]
    schema = topic(spark, []).schema
    rows = [(i, "events", 0, n, at(s), None, v) for n, (i, s, v) in enumerate(values)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/event_messages.parquet")
    rules = [{"title": t, "detection": {"condition": "not selection", "selection": {"quiet": "1"}}} for t in ("one", "two")]
    topic(spark, rules).write.parquet(f"{tmp_path}/rule_messages.parquet")
    assert sorted(tuple(r) for r in correlation.attribute_network_alerts(spark, str(tmp_path)).collect()) == [
        (4, at(4), "10.0.0.1", "a", None, at(0)), (5, at(5), "10.0.0.1", "b", "w", at(5)), (6, at(6), "10.0.0.2", "c", None, at(5)),
        (7, at(7), "10.0.0.3", *none)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan is final before it runs
    try:
        plan = correlation.attribute_network_alerts(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("ArrowEvalPython") == plan.count("parseJson") == plan.count("value:string") == 1


def strings(value):
    inner = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return [value] if isinstance(value, str) else [s for v in inner for s in strings(v)]


def addresses(event):
    runs = {r for s in strings(event) for r in re.findall("[0-9.]+", s)}
    parts = {r: r.split(".") for r in runs}
    whole = {r: [int(x) for x in p] for r, p in parts.items() if len(p) == 4 and all(x and str(int(x)) == x and int(x) < 256 for x in p)}
    return {r for r, (a, b, *_) in whole.items() if a != 10 and (a, b) != (192, 168) and not (a == 172 and 16 <= b < 32)}


def test_addresses_in_odd_places(spark):
    event = {"8.8.8.8": 1, "a": ["x", ":9.9.9.9", {"b": "\u00018.8.4.4\\n1.1.1.1\"2.2.2.2\" 1.2.3.4.5 1.2.3.04 172.15.0.1 172.16.0.1 3.3.3.3."}], "c:": "é4.4.4.4", "n": 5.5}
    found = {r.address for r in incidents.sweep(ingest_events(topic(spark, [event])), spark.range(1, 2).toDF("record_id")).collect()}
    assert found == addresses(event) == {"9.9.9.9", "8.8.4.4", "1.1.1.1", "2.2.2.2", "172.15.0.1", "4.4.4.4"}
