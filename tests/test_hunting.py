"""Hunting reports on made-up events with long values."""

import datetime as dt
import json

from eventrules.plans import hunting
from eventrules.sources.landed import EVENT_MESSAGES, RULE_MESSAGES, read_event_messages, read_rule_messages


def land(spark, data_dir, base, events):
    """A folder with ``events`` of one host, shaped like the landed tables, and no rules."""
    source = str(data_dir / "sf0.001")
    schema = read_event_messages(spark, source).schema
    sample = read_event_messages(spark, source).first().asDict()
    own = {"record_id": None, "kafka_offset": None, "value": None, "msg_key": "host"}
    rows = [
        tuple((sample | own | {"record_id": i, "kafka_offset": i, "value": json.dumps(e)})[c] for c in schema.names)
        for i, e in enumerate(events)
    ]
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/{EVENT_MESSAGES}.parquet")
    read_rule_messages(spark, source).limit(0).write.parquet(f"{base}/{RULE_MESSAGES}.parquet")


def test_long_values_count(spark, data_dir, tmp_path):
    usual, odd = "run " + "a" * 300, "run " + "b" * 300
    land(spark, data_dir, tmp_path, [{"cmd": usual}] * 20 + [{"cmd": odd}] * 3)
    decided = [(i, i, dt.datetime(2025, 3, 2), "malicious" if i > 19 else "benign") for i in range(15, 23)]  # made up
    spark.createDataFrame(decided, "verdict_id long, record_id long, decided_ts timestamp_ntz, verdict string").write.parquet(
        f"{tmp_path}/analyst_verdicts.parquet")
    scores = {r.record_id: r for r in hunting.alert_anomaly_score(spark, str(tmp_path)).collect()}
    assert len(scores) == 23 and scores[22].rarest_field is not None and scores[0].rarest_field == "cmd"
    found = {(r.field, r.text): (r.n_flagged, r.n_other) for r in hunting.rule_suggestion(spark, str(tmp_path)).collect()}
    assert found[("cmd", odd)] == (3, 0)


def test_scores_count_events_that_were_decoded_before(spark, data_dir, tmp_path):
    land(spark, data_dir, tmp_path, [{"cmd": "usual"}] * 3 + [{"cmd": "odd"}])
    scores = hunting.alert_anomaly_score(spark, str(tmp_path))
    assert "parseJson" not in scores._jdf.queryExecution().optimizedPlan().toString()
    assert {r.record_id: round(r.score, 6) for r in scores.collect()} == {0: 0.287682, 1: 0.287682, 2: 0.287682, 3: 1.386294}
