"""Alerts without their repeats: once a rule has alerted on a host, it is quiet there for an hour."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventrules.functions.workspace import saved
from eventrules.operators import detect as D
from eventrules.operators.predicates import rule_set
from eventrules.plans import jobs as J

GROUP = ["rule_seq", "msg_key"]
ALERT = "rule_seq long, record_id long, msg_key string, kafka_ts timestamp_ntz"


def sent_alerts(alerts: DataFrame, quiet_seconds: int) -> DataFrame:
    """Alerts that are sent, with ``n_held``, from alerts sorted by rule, host and time; a copy follows its original.

    A task reads its rows as a stream and keeps only the last alert sent, however many a rule and host have.
    """
    schema = StructType.fromDDL(f"{ALERT}, n_held long")
    arrow, quiet = to_arrow_schema(schema), quiet_seconds * 1_000_000

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held, before = None, 0, None
        for batch in batches:
            sent = []
            times = batch.column(3).cast(pa.int64())
            for alert in zip(*(c.to_pylist() for c in (*batch.columns[:3], times))):
                if alert == before:
                    continue
                before = alert
                if last and alert[0] == last[0] and alert[2] == last[2] and alert[3] - last[3] < quiet:
                    held += 1
                    continue
                if last:
                    sent.append((*last, held))
                last, held = alert, 0
            yield table(sent)
        if last:
            yield table([(*last, held)])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(arrow)
        return pa.RecordBatch.from_arrays([
            pa.array(c, pa.int64()).cast(f.type) if pa.types.is_timestamp(f.type) else pa.array(c, f.type)
            for c, f in zip(columns, arrow)], schema=arrow)

    return alerts.mapInArrow(task, schema)


def suppress_repeats(alerts: DataFrame, quiet_seconds: int = 3600) -> DataFrame:
    """Alerts that are sent, with ``n_held``, the number held back until the next one of the same rule and host.

    ``alerts`` has ``rule_seq``, ``record_id``, ``msg_key`` and ``kafka_ts``; copies count once.  An alert is held back if
    less than ``quiet_seconds`` have passed since the last one sent.  Those without a host are all sent.
    """
    alerts = alerts.select("rule_seq", "record_id", "msg_key", "kafka_ts")
    unknown = alerts.where("msg_key IS NULL").dropDuplicates(["rule_seq", "record_id"]).withColumn("n_held", F.lit(0).cast("long"))
    known = alerts.where("msg_key IS NOT NULL AND kafka_ts IS NOT NULL").repartition(*GROUP)
    return sent_alerts(known.sortWithinPartitions(*GROUP, "kafka_ts", "record_id"), quiet_seconds).unionByName(unknown)


def suppress_repeat_alerts(spark: SparkSession, base: str) -> DataFrame:
    pairs = D.match_pairs(J.events(spark, base), rule_set(J.rules(spark, base)), ["record_id", "msg_key", "kafka_ts"])
    return suppress_repeats(saved(pairs.drop("title", "rule_ts"), "alerts"))
