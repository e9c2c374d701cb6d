"""Small builders for landed-topic DataFrames used across tests."""

from __future__ import annotations

import datetime as dt
import json

TOPIC_SCHEMA = (
    "record_id BIGINT, topic STRING, kafka_partition INT, kafka_offset BIGINT, "
    "kafka_ts TIMESTAMP_NTZ, msg_key STRING, value STRING"
)
T0 = dt.datetime(2025, 3, 1)


def as_text(v):
    return v if isinstance(v, str) or v is None else json.dumps(v)


def topic(spark, values, name="events", start_ts=T0):
    rows = [
        (i + 1, name, 0, i, start_ts + dt.timedelta(seconds=i), None, as_text(v))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def rule(title, detection):
    return {"title": title, "detection": detection}
