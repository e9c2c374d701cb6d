"""Rules judged on batches of events."""

import pyarrow as pa
from helpers import rule, topic

from eventrules.operators import detect as D
from eventrules.operators import fired
from eventrules.operators.events import ingest_events
from eventrules.operators.predicates import rule_set
from eventrules.operators.rules import ingest_rules


def rules(spark):
    return ingest_rules(topic(spark, [
        rule("host", {"condition": "selection", "selection": {"host": "a"}}),
        rule("range", {"condition": "selection", "selection": {"ip|cidr": ["10.0.0.0/8", "10."]}}),
        rule("others", {"condition": "not selection", "selection": {"host": ["a", "b"]}}),
        rule("seen", {"condition": "selection", "selection": {"matched_rules": ""}}),
    ]))


def events(spark):
    return ingest_events(topic(spark, ['{"host": "a"}', '{"host": "b", "ip": "10.0.0.0"}', '{"ip": "9"}', "[1]", '{"host": "b"}']))


def test_rules_are_judged_on_batches(spark):
    hits = D.with_hits(events(spark), rule_set(rules(spark)), refused=True)
    assert "ArrowEvalPython" in hits._jdf.queryExecution().executedPlan().toString()
    want = {1: ["host", "seen"], 2: ["range", "seen"], 3: ["others", "seen"], 4: None, 5: []}
    assert {r.record_id: r["_hits"] and [h.title for h in r["_hits"]] for r in hits.collect()} == want


def test_many_clauses_take_few_events_at_a_time(spark, monkeypatch):
    rows = rule_set(rules(spark))[0].table.orderBy("place").select("rule.*").collect()
    texts = pa.array([[("host", "a")], [("ip", "10.1")], [("host", "b")], []] * 3, pa.map_(pa.string(), pa.string()))
    found = []
    for most in (fired.MOST_VERDICTS, 8):
        monkeypatch.setattr(fired, "MOST_VERDICTS", most)
        judged = fired.BatchRules(rows, False, True).judge(iter([(texts, pa.array([False] * len(texts)))]))
        found.append([places for batch in judged for places in batch.to_pylist()])
    assert found == [[[1, 4], [2, 3, 4], [], [3, 4]] * 3] * 2
