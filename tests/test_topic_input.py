"""Numbering of topic messages, and JSON texts that don't end where they should."""

import pytest
from pyspark.sql import functions as F

from eventrules.functions.numbering import number_rows
from eventrules.operators.events import ingest_events
from helpers import topic


@pytest.mark.parametrize("rows", [0, 3_000, 200_000])
def test_ranks_are_exact(spark, rows):
    # offsets with gaps, in two partitions, landed in another order
    messages = spark.range(rows).select(
        (F.col("id") % 2).cast("int").alias("p"), (F.col("id") * 3 + 7).alias("o"), F.repeat(F.lit("text"), 20).alias("value")
    ).orderBy(F.xxhash64("o"))
    numbered = number_rows(messages, "p", "o", "seq")
    half = (rows + 1) // 2
    right = F.floor((F.col("o") - 7) / 6) + 1 + F.when(F.col("p") == 1, half).otherwise(0)
    assert numbered.where(F.col("seq") == right).count() == rows
    assert numbered.columns == ["p", "o", "value", "seq"]


def test_text_after_the_value_is_refused(spark):
    # deliberately broken messages, made up for the test
    good = ['{"a": 1}', '\n {"a": [1, null]}\t ', "{}"]
    broken = ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1},{"b":2}', '{"a":1}}', "", " ", '{"a":1', None]
    broken += ['{"a":1},"end of message"]', '{"a":1},"d41d8cd98f00b204e9800998ecf8427e"]']
    other = ["null", "7", "[1]"]
    found = ingest_events(topic(spark, good + broken + other)).orderBy("kafka_offset").select("error").collect()
    expected = [None] * len(good) + ["malformed_json"] * len(broken) + ["not_an_object"] * len(other)
    assert [r.error for r in found] == expected


def test_long_integers_keep_their_digits(spark):
    long = "12345678901234567890123456789012345678901234567890"
    message = f'{{"n": {long}, "m": -{long}, "f": 1.5e60, "t": "1.5E60", "k": {long[:30]}}}'
    (row,) = ingest_events(topic(spark, [message])).collect()
    assert row.fields == {"n": long, "m": f"-{long}", "f": "1.5E60", "t": "1.5E60", "k": long[:30]}
