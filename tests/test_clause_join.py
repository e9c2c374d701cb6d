"""Clauses joined with the texts of fields."""

from helpers import rule, topic

from eventrules.operators.catalog import clause_hits
from eventrules.operators.events import ingest_events
from eventrules.operators.rules import ingest_rules


def test_texts_are_not_shuffled_to_meet_few_clauses(spark):
    texts = ingest_events(topic(spark, ['{"ip": "9"}', '{"host": "b", "ip": "10.0.0.0"}']))
    rules = ingest_rules(topic(spark, [rule("range", {"condition": "selection", "selection": {"ip|cidr": ["10.0.0.0/8", "10."]}})]))
    hits = clause_hits(texts, rules, ["record_id"], "cidr")
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [tuple(r) for r in hits.collect()] == [(2, 1, "selection", "ip|cidr")]
