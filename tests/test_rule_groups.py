"""The rule index and detection by rule groups give the records of testing every rule on every event."""

import json
from collections import Counter

import pytest
from bruteforce import decode_event, decode_rule, fires
from helpers import rule, topic
from pyspark.sql import functions as F

from eventrules.operators import detect as D
from eventrules.operators.events import ingest_events
from eventrules.operators.predicates import STANDARD, rule_set
from eventrules.operators.rules import ingest_rules
from eventrules.plans import jobs

TABLE_SETS = ["sf0.001", "odd"]


def _bag(df):
    return Counter(tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in r.asDict().items())
                   for r in df.collect())


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request, spark, data_dir):
    base = str(data_dir / request.param)
    return jobs.events(spark, base), jobs.rules(spark, base)


def test_groups_equal_one_set(tables):
    ev, rt = tables
    one, many = rule_set(rt), rule_set(rt, 64)
    assert len(one) == 1 and len(many) > 1
    keep = [*jobs.KEYS, "kafka_ts"]
    assert _bag(D.detect(ev, many, keep, as_of="kafka_ts")) == _bag(D.detect(ev, one, keep, as_of="kafka_ts"))
    for job in (D.detect, D.match_pairs, D.evaluate_rules, D.match_chained):
        assert _bag(job(ev, many)) == _bag(job(ev, one)), job


def test_index_leaves_out_only_rules_that_do_not_fire(spark):
    """Made-up rules of every form, each on every event, against plain loops."""
    clauses = [
        {"a": "1"}, {"a": ["1", 2, "x"]}, {"a": []}, {"a": 1}, {"b|contains": "xyz"}, {"b|cidr": ["1/8"]}, {}, "text",
        {"a": "1", "b": "y"}, {"matched_rules": ""}, {"matched_rules": "", "a": "1"}, {"a": ["1"], "b|contains": "x"}, {"c": "null"},
    ]
    rules = [{"title": f"{c} {i}", "detection": {"condition": c, "selection": s}}
             for c in ("selection", "not selection") for i, s in enumerate(clauses)]
    rules += [{"title": f"{c} {i} {j}", "detection": {"condition": c, "selection_a": s, "selection_b": t}}
              for c in ("all of selection_*", "1 of selection_*") for i, s in enumerate(clauses) for j, t in enumerate(clauses)]
    rules += [{"title": c, "detection": {"condition": c}} for c in ("selection", "not selection", "all of selection_*", "1 of selection_*")]
    events = [{}, {"a": "1"}, {"a": 2, "b": "y"}, {"a": "1", "b": "x", "c": None}, {"b": "1.2.3.4"}, {"matched_rules": []},
              {"a": "x", "matched_rules": ["old"]}, {"b": {"n": 1}}, {"A": "1"}]
    got = D.match_pairs(ingest_events(topic(spark, events)), rule_set(ingest_rules(topic(spark, rules))), ["record_id"])
    decoded = [decode_rule(json.dumps(r)) for r in rules]
    want = {(e + 1, r + 1) for e, event in enumerate(events) for r, (_, cond, sels, _, _) in enumerate(decoded)
            if fires(cond, sels, decode_event(json.dumps(event))[0])}
    assert Counter((r["record_id"], r["rule_seq"]) for r in got.collect()) == Counter(want)


def test_standard_semantics_use_the_same_index(spark):
    rules = [{"title": "c", "detection": {"condition": "selection", "selection": {"a|contains": ["bc", "q"]}}},
             {"title": "r", "detection": {"condition": "1 of selection_*", "selection_x": {"a|cidr": ["10.0.0.0/8"]}}}]
    events = ingest_events(topic(spark, [{"a": "abcd"}, {"a": "10.9.9.9"}, {"b": "bc"}]))
    got = D.match_pairs(events, rule_set(ingest_rules(topic(spark, rules))), ["record_id"], STANDARD)
    assert {(r["record_id"], r["title"]) for r in got.collect()} == {(1, "c"), (2, "r")}


def test_an_event_meets_only_rules_that_share_its_texts(spark):
    """Most of 3000 made-up rules ask for other hosts, so an event is tested on few of them."""
    rules = [{"title": f"r{i}", "detection": {"condition": "selection", "selection": {"kind": "login", "host": f"host-{i:05}"}}}
             for i in range(3000)]
    (group,) = rule_set(ingest_rules(topic(spark, rules)))
    events = ingest_events(topic(spark, [{"kind": "login", "host": f"host-{i:05}"} for i in range(0, 3000, 50)]))
    met = group.with_possible(events).select(F.size("_possible").alias("n")).agg(F.min("n"), F.avg("n")).first()
    assert met[0] >= 1 and met[1] < 5


def test_detect_rule_groups_job_equals_history(spark, data_dir):
    base = str(data_dir / "odd")
    assert _bag(jobs.detect_rule_groups_job(spark, base)) == _bag(jobs.detect_history_job(spark, base))


def test_verdicts_take_only_the_numbers_of_rules(spark):
    # Made up for the test: a message that comes twice, one that isn't JSON, one without a value, and a rule sent twice.
    events = ingest_events(topic(spark, ['{"a": "x"}', '{"a": "x"}', '{"a"', None, "{}"]))
    x = rule("x", {"condition": "selection", "selection": {"a": "x"}})
    sent = [x, x, rule("refused", {"condition": "some"}), rule("not x", {"condition": "not selection", "selection": {"a": "x"}})]
    verdicts = D.evaluate_rules(events, rule_set(ingest_rules(topic(spark, sent))), ["record_id"])
    fires = {1: (True, True, False), 2: (True, True, False), 5: (False, False, True)}
    want = [(i, seq, held) for i, each in fires.items() for seq, held in zip((1, 2, 4), each)]
    assert sorted(tuple(r) for r in verdicts.collect()) == want
    assert D.evaluate_rules(events, rule_set(ingest_rules(topic(spark, [])))).count() == 0
    assert "collect_list" not in verdicts._jdf.queryExecution().optimizedPlan().toString()
