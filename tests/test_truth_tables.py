"""Clause, condition and annotation behaviour on small hand-built inputs."""

import pytest
from pyspark.sql import functions as F

from eventrules.operators import detect as D
from eventrules.operators.events import ingest_events
from eventrules.operators.predicates import rule_set
from eventrules.operators.rules import ingest_rules
from helpers import rule, topic

# [test, event, selection, matches]
CLAUSE_CASES = [
    ("absent field", {}, {"a": "x"}, False),
    ("absent field, contains", {}, {"a|contains": "x"}, False),
    ("names are case-sensitive", {"A": "x"}, {"a": "x"}, False),
    ("JSON null is present", {"a": None}, {"a": "null"}, True),
    ("only the first modifier counts", {"a": "b"}, {"a|contains|all": "abc"}, True),
    ("integer as text", {"a": 7}, {"a": "7"}, True),
    ("float keeps its fraction", {"a": 1.0}, {"a": "1"}, False),
    ("float shortest form", {"a": 1.50}, {"a": "1.5"}, True),
    ("boolean as text", {"a": True}, {"a": "true"}, True),
    ("dots are not paths", {"a": {"b": "x"}}, {"a.b": "x"}, False),
    ("dotted key is literal", {"a.b": "x"}, {"a.b": "x"}, True),
    ("object has empty text", {"a": {"b": "x"}}, {"a": ""}, True),
    ("list has empty text", {"a": ["x"]}, {"a": "x"}, False),
    ("string that looks like JSON", {"a": "{}"}, {"a": ""}, False),
    ("equality", {"a": "x"}, {"a": "x"}, True),
    ("equality is case-sensitive", {"a": "X"}, {"a": "x"}, False),
    ("no wildcards", {"a": "xy"}, {"a": "x*"}, False),
    ("list membership", {"a": "y"}, {"a": ["x", "y"]}, True),
    ("list of numbers", {"a": 7}, {"a": [7]}, True),
    ("list of floats", {"a": 1.0}, {"a": [1.0]}, True),
    ("list with null", {"a": None}, {"a": [None]}, True),
    ("nested list element", {"a": "x"}, {"a": [["x"]]}, False),
    ("empty list", {"a": "x"}, {"a": []}, False),
    ("bare number never matches", {"a": 7}, {"a": 7}, False),
    ("bare boolean never matches", {"a": True}, {"a": True}, False),
    ("bare null never matches", {"a": None}, {"a": None}, False),
    ("object value never matches", {"a": "x"}, {"a": {"k": "x"}}, False),
    ("contains is reversed", {"a": "who"}, {"a|contains": "whoami"}, True),
    ("contains is reversed, miss", {"a": "run whoami"}, {"a|contains": "whoami"}, False),
    ("empty event text is contained", {"a": ""}, {"a|contains": "x"}, True),
    ("nested event value is contained", {"a": {"b": 1}}, {"a|contains": "x"}, True),
    ("list in contains has empty text", {"a": "x"}, {"a|contains": ["x"]}, False),
    ("list in contains, empty event", {"a": ""}, {"a|contains": ["x"]}, True),
    ("contains with numbers", {"a": 62}, {"a|contains": 4624}, True),
    ("cidr prefix", {"a": "10.0.0.0"}, {"a|cidr": ["10.0.0.0/8"]}, True),
    ("cidr ignores the mask", {"a": "10.0.0.5"}, {"a|cidr": ["10.0.0.0/8"]}, False),
    ("cidr host prefix", {"a": "10.0.0.15"}, {"a|cidr": ["10.0.0.1/32"]}, True),
    ("cidr any range", {"a": "10.9.9.9"}, {"a|cidr": ["192.", "10."]}, True),
    ("cidr scalar has no ranges", {"a": "10.0.0.0"}, {"a|cidr": "10.0.0.0/8"}, False),
    ("cidr object values", {"a": "10.0.0.0"}, {"a|cidr": {"k": "10.0.0.0/8"}}, True),
    ("cidr empty prefix", {"a": "anything"}, {"a|cidr": ["/8"]}, True),
    ("all clauses", {"a": "x", "b": "y"}, {"a": "x", "b": "y"}, True),
    ("all clauses, one fails", {"a": "x", "b": "z"}, {"a": "x", "b": "y"}, False),
    ("empty selection", {"a": "x"}, {}, True),
    ("list selection", {"a": "x"}, [{"a": "other"}], True),
    ("keyword selection", {"a": "x"}, "keyword", True),
]

CONDITION_CASES = [
    ({"condition": "selection"}, True),
    ({"condition": "selection", "selection": {"a": "x"}, "selection_1": {"a": "no"}}, True),
    ({"condition": "not selection"}, False),
    ({"condition": "all of selection_*", "selection_1": {"a": "x"}, "selection_2": {"b": "y"}}, True),
    ({"condition": "all of selection_*", "selection_1": {"a": "x"}, "selection_2": {"b": "no"}}, False),
    ({"condition": "all of selection_*", "selection": {"a": "no"}}, True),
    ({"condition": "1 of selection_*", "selection_1": {"a": "no"}, "selection_2": {"b": "y"}}, True),
    ({"condition": "1 of selection_*", "selection_1": {"a": "x"}, "selection_2": {"b": "y"}}, True),
    ({"condition": "1 of selection_*", "selection_1": {"a": "no"}}, False),
    ({"condition": "1 of selection_*", "selection": {"a": "x"}, "selection1": {"a": "x"}}, False),
]


def _verdicts(spark, events, rules):
    ev = ingest_events(topic(spark, events))
    rt = ingest_rules(topic(spark, rules, "rules"))
    out = D.evaluate_rules(ev, rule_set(rt)).collect()
    return {(r.record_id, r.rule_seq): r.fires for r in out}


def test_clause_cases_under_selection_and_not(spark):
    events = [c[1] for c in CLAUSE_CASES]
    rules = []
    for i, (_, _, sel, _) in enumerate(CLAUSE_CASES):
        rules.append(rule(f"s{i}", {"condition": "selection", "selection": sel}))
        rules.append(rule(f"n{i}", {"condition": "not selection", "selection": sel}))
    v = _verdicts(spark, events, rules)
    for i, (name, _, _, expected) in enumerate(CLAUSE_CASES):
        assert v[(i + 1, 2 * i + 1)] is expected, name
        # A rule without a selection entry never fires under negation; every
        # other negated rule is the exact complement.
        assert v[(i + 1, 2 * i + 2)] is (not expected), name


def test_condition_cases(spark):
    rules = [rule(f"c{i}", det) for i, (det, _) in enumerate(CONDITION_CASES)]
    v = _verdicts(spark, [{"a": "x", "b": "y"}], rules)
    for i, (det, expected) in enumerate(CONDITION_CASES):
        assert v[(1, i + 1)] is expected, det


A = rule("A", {"condition": "selection", "selection": {"a": "x"}})
B = rule("B", {"condition": "selection", "selection": {"b": "y"}})
C = rule("C", {"condition": "selection", "selection": {"matched_rules": ""}})

SEQUENCES = [
    ({"a": "x"}, [], []),
    ({"a": "no"}, [A, B], []),
    ({"a": "x", "n": {"k": [1, None]}}, [A, B], [["A", ""]]),
    ({"a": "x", "b": "y"}, [A, B], [["A", ""], ["A", "", "B", ""]]),
    ({"a": "x", "b": "y"}, [B, A], [["B", ""], ["B", "", "A", ""]]),
    ({"a": "x"}, [A, A], [["A", ""], ["A", "", "A", ""]]),
    ({"a": "x", "matched_rules": ["old", 1]}, [A], [["old", "1", "A", ""]]),
    ({"a": "x"}, [A, C], [["A", ""], ["A", "", "C", ""]]),
    ({"a": "x"}, [C, A], [["A", ""]]),
    ({"matched_rules": []}, [C], [["C", ""]]),
]


@pytest.mark.parametrize("event,rules,expected", SEQUENCES)
def test_annotation_sequences(spark, event, rules, expected):
    ev = ingest_events(topic(spark, [event]))
    rt = ingest_rules(topic(spark, rules, "rules")) if rules else ingest_rules(topic(spark, [None], "rules"))
    got = D.detect(ev, rule_set(rt)).orderBy("match_no").collect()
    assert [r.matched_rules for r in got] == expected
    assert [r.match_no for r in got] == list(range(1, len(expected) + 1))


def test_standard_semantics_contains_and_cidr(spark):
    events = [{"a": "run whoami now", "ip": "10.1.2.3"}, {"a": "who", "ip": "10.0.0.5"}, {"a": "x", "ip": "fe80::1"}]
    rules = [
        rule("contains", {"condition": "selection", "selection": {"a|contains": "whoami"}}),
        rule("contains list", {"condition": "selection", "selection": {"a|contains": ["zz", "who"]}}),
        rule("cidr", {"condition": "selection", "selection": {"ip|cidr": ["10.0.0.0/8"]}}),
        rule("cidr host", {"condition": "selection", "selection": {"ip|cidr": ["10.0.0.5"]}}),
        rule("cidr bad", {"condition": "selection", "selection": {"ip|cidr": ["10.0.0.0/33", "x/8"]}}),
    ]
    ev = ingest_events(topic(spark, events))
    rt = ingest_rules(topic(spark, rules, "rules"))
    got = D.evaluate_rules(ev, rule_set(rt), semantics="standard").collect()
    v = {(r.record_id, r.rule_seq): r.fires for r in got}
    assert v[(1, 1)] and not v[(2, 1)] and not v[(3, 1)]
    assert v[(1, 2)] and v[(2, 2)] and not v[(3, 2)]
    assert v[(1, 3)] and v[(2, 3)] and not v[(3, 3)]
    assert not v[(1, 4)] and v[(2, 4)]
    assert not any(v[(i, 5)] for i in (1, 2, 3))
