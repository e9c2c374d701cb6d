"""The live job from topic to topic, and strict runs that publish all or nothing."""

import json

import pytest
from helpers import rule, topic
from eventrules.plans import jobs


def land(spark, base, rules, events):
    topic(spark, rules, "detection_rules").write.mode("append").parquet(f"{base}/rule_messages.parquet")
    topic(spark, events).write.mode("append").parquet(f"{base}/event_messages.parquet")


RULES = [rule("A", {"condition": "selection", "selection": {"a": "x"}})]


def test_strict_report_counts_offsets_once(spark, data_dir):
    base = str(data_dir / "odd")
    messages = [(r.topic, r.kafka_partition, r.kafka_offset, r.record_id, r.error) for t in (
        jobs.events(spark, base), jobs.rules(spark, base)) for r in t.collect()]
    want = set()
    for place in {m[:2] for m in messages if m[4]}:
        own = [m for m in messages if m[:2] == place]
        first = min(m[2:] for m in own if m[4])
        want.add((*place, *first, len({m[2] for m in own if m[2] < first[0]})))
    assert want and {tuple(r) for r in jobs.detect_fail_fast_job(spark, base).collect()} == want
