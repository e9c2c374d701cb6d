"""Filters on decoded events don't make Spark parse the messages again."""

from eventrules.functions.partitioning import spread
from eventrules.operators.events import field_text, ingest_events
from helpers import topic


def test_messages_are_parsed_once_and_after_spreading(spark):
    landed = spread(topic(spark, ['{"a": 1, "b": "x"}', "[1]", '{"a"']).coalesce(1))
    texts = field_text(ingest_events(landed), ["record_id"])
    plan = texts._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Repartition"):]
    assert plan.count("parseJson") == 1
    assert "parseJson" not in below
    assert sorted(tuple(r) for r in texts.collect()) == [(1, "a", "1"), (1, "b", "x")]


def test_documents_are_made_only_for_jobs_that_use_them(spark):
    texts = field_text(ingest_events(topic(spark, ['{"a": 1}'])), ["record_id"])
    assert "doc" not in texts._jdf.queryExecution().optimizedPlan().toString()


def test_texts_that_look_like_lists_or_objects_stay_texts(spark):
    values = [
        r'{"a": "{x}", "b": {"x": "[1]"}, "c": [1], "d": "[", "e": null}', r'{"a": "\u007bx", "b": {}, "c": []}',
        '{"a": "null", "b": {"x": 1}, "c": 1.50, "d": 1e9, "e": "1.50", "f": null, "g": true, "h": ""}',
        '{"a": 1234567890123456789012345678901234567890123, "b": "[", "c": 0.00001}',
    ]
    texts = field_text(ingest_events(topic(spark, values)), ["record_id"]).collect()
    found = [{r["field"]: r["text"] for r in texts if r["record_id"] == i + 1} for i in range(len(values))]
    assert found == [
        {"a": "{x}", "b": "", "c": "", "d": "[", "e": "null"}, {"a": "{x", "b": "", "c": ""},
        {"a": "null", "b": "", "c": "1.5", "d": "1.0E9", "e": "1.50", "f": "null", "g": "true", "h": ""},
        {"a": "1234567890123456789012345678901234567890123", "b": "[", "c": "1.0E-5"},
    ]


def test_numbers_beyond_a_double_and_negative_zero(spark):
    texts = field_text(ingest_events(topic(spark, ['{"a": 1e400, "b": -1E+400}', '{"a": -0.0, "b": 0.5}'])), ["record_id"])
    assert sorted(tuple(r) for r in texts.collect()) == [
        (1, "a", "Infinity"), (1, "b", "-Infinity"), (2, "a", "0.0"), (2, "b", "0.5")]
