"""What is known at each moment of a history, worked out in time slots so that no task sorts a whole busy key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000


def micros(ts: str) -> Column:
    """Microseconds from 1970 to a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts)


def up_to_now(rows: DataFrame, keys: list[str], value: str, total: bool, slot_seconds: int = 3600) -> DataFrame:
    """Adds ``known``: the sum of ``value`` (``total``) or its largest so far, over rows of equal ``keys``.

    ``rows`` has ``at`` in microseconds; rows of the same moment count for each other.  NULL values are left out and
    keys mustn't be NULL.  Each slot starts from what the slots before it come to, so a task sorts one slot of a key.
    """
    merge = F.sum if total else F.max
    placed = rows.withColumn("slot", F.floor(F.col("at") / (slot_seconds * SECOND)))
    earlier = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = placed.groupBy(*keys, "slot").agg(merge(value).alias("own"))
    slots = slots.select(*keys, "slot", merge("own").over(earlier).alias("before"))
    within = Window.partitionBy(*keys, "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = placed.join(slots, [*keys, "slot"]).withColumn("now", merge(value).over(within))
    known = F.coalesce("before", F.lit(0)) + F.coalesce("now", F.lit(0)) if total else F.greatest("before", "now")
    return both.withColumn("known", known).drop("slot", "before", "now")


def with_next_time(rows: DataFrame, keys: list[str], slot_seconds: int = 3600) -> DataFrame:
    """Each different ``keys`` and ``at`` of ``rows`` once, with ``next``, the next ``at`` of the same keys."""
    placed = rows.select(*keys, "at").distinct().withColumn("slot", F.floor(F.col("at") / (slot_seconds * SECOND)))
    slots = placed.groupBy(*keys, "slot").agg(F.min("at").alias("first"))
    slots = slots.select(*keys, "slot", F.lead("first").over(Window.partitionBy(*keys).orderBy("slot")).alias("later"))
    within = F.lead("at").over(Window.partitionBy(*keys, "slot").orderBy("at"))
    return placed.join(slots, [*keys, "slot"]).select(*keys, "at", F.coalesce(within, "later").alias("next"))
