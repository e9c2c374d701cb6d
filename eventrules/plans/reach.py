"""How far an intruder could have moved along logons between machines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrules.functions.workspace import saved
from eventrules.operators.events import DOC, FIELDS, good_events
from eventrules.plans import jobs as J
from eventrules.plans.verdicts import event_verdicts
from eventrules.sources.landed import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOGON = "4624"


def machine(field: str) -> Column:
    """The machine that a text field names, up to the first dot; NULL if the event doesn't name one."""
    is_text = F.schema_of_variant(F.try_element_at(DOC, F.lit(field))) == "STRING"
    name = F.translate(F.substring_index(F.try_element_at(FIELDS, F.lit(field)), ".", 1), CAPITALS, SMALL)
    return F.when(is_text & (name != ""), name)


def earliest_reach(starts: DataFrame, moves: DataFrame) -> DataFrame:
    """``machine`` and ``since``, the earliest time at which it is reached.

    ``starts`` has the same columns; ``moves`` has ``source``, ``target`` and ``ts``.  A move counts if its source is
    reached by then.  Each round follows the moves of machines whose time became earlier in the round before, so there
    are as many rounds as moves in the longest way.
    """
    moves = saved(moves.distinct(), "moves")
    reached = changed = saved(starts.groupBy("machine").agg(F.min("since").alias("since")), "reached")
    while not changed.isEmpty():
        onward = moves.join(changed, F.col("source") == F.col("machine")).where("ts >= since")
        found = onward.groupBy(F.col("target").alias("machine")).agg(F.min("ts").alias("new"))
        merged = reached.join(found, "machine", "full").select(
            "machine", F.least("since", "new").alias("since"), (F.col("since").isNull() | (F.col("new") < F.col("since"))).alias("earlier")
        )
        merged = saved(merged, "reached")
        reached, changed = merged.select("machine", "since"), merged.where("earlier").select("machine", "since")
    return reached


def blast_radius(spark: SparkSession, base: str) -> DataFrame:
    """Every machine within reach of one with a confirmed malicious event, and since when."""
    events = good_events(J.events(spark, base))
    bad = event_verdicts(read_table(spark, base, "analyst_verdicts")).where("malicious").select("record_id")
    starts = events.join(bad, "record_id", "left_semi").select(machine("host").alias("machine"), F.col("kafka_ts").alias("since"))
    starts = saved(starts.where("machine IS NOT NULL"), "malicious")
    logons = events.where(F.try_element_at(FIELDS, F.lit("EventID")) == LOGON)
    moves = logons.select(machine("WorkstationName").alias("source"), machine("host").alias("target"), F.col("kafka_ts").alias("ts"))
    own = starts.distinct().withColumn("direct", F.lit(True))
    reached = earliest_reach(starts, moves.where("source IS NOT NULL AND target IS NOT NULL"))
    return reached.join(own, ["machine", "since"], "left").select("machine", "since", F.coalesce("direct", F.lit(False)).alias("direct"))
