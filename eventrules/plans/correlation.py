"""Alerts seen together: attacks that no single event shows, and who was behind an address."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrules.functions.timeline import SECOND, micros, up_to_now, with_next_time
from eventrules.functions.workspace import saved
from eventrules.operators import detect as D
from eventrules.operators.events import FIELDS, good_events
from eventrules.operators.predicates import rule_set
from eventrules.plans import jobs as J
from eventrules.plans.normalized import text_of


@dataclass(frozen=True)
class Correlation:
    """Alerts of rule ``title`` in groups by the text of ``group_field``.

    It holds at an alert if, within the time before it, the group has ``least`` alerts of ``counted`` (``title`` if not
    given), or as many different texts of ``value_field``.  With ``earlier`` only alerts before it count.
    """

    name: str
    title: str
    group_field: str
    least: int
    value_field: str | None = None
    counted: str | None = None
    earlier: bool = False


CORRELATIONS = (
    Correlation("guessing", "Failed logon", "TargetUserName", 5),
    Correlation("spraying", "Failed logon", "host", 5, value_field="TargetUserName"),
    Correlation("break_in", "Remote interactive logon", "TargetUserName", 1, counted="Failed logon", earlier=True),
)


def correlate(alerts: DataFrame, correlations: tuple[Correlation, ...] = CORRELATIONS, seconds: int = 86_400) -> DataFrame:
    """One row for each correlation and alert where it holds.

    ``alerts`` has ``title``, ``record_id``, ``kafka_ts`` and the event's ``fields``, each title and record once.  What
    is counted adds one when it enters the window and takes one away when it leaves it or, for texts, when the same
    text comes again.  So a running sum gives the count at every alert, however many alerts a window holds.
    """
    keys, span = ["correlation", "group_value"], seconds * SECOND
    asked, entered = [], []
    for c in correlations:
        grouped = alerts.select(
            F.lit(c.name).alias("correlation"), F.try_element_at(FIELDS, F.lit(c.group_field)).alias("group_value"), "title",
            "record_id", "kafka_ts", micros("kafka_ts").alias("at"),
            (F.try_element_at(FIELDS, F.lit(c.value_field)) if c.value_field else F.col("record_id").cast("string")).alias("counted"),
            F.lit(c.least).alias("least"), F.lit(int(c.earlier)).alias("delay"),
        ).where("group_value IS NOT NULL AND at IS NOT NULL")
        asked.append(grouped.where(F.col("title") == c.title))
        entered.append(grouped.where((F.col("title") == (c.counted or c.title)) & F.col("counted").isNotNull()))
    asked, entered = (reduce(DataFrame.unionByName, parts) for parts in (asked, entered))
    times = with_next_time(entered, [*keys, "counted", "delay"])
    enters, leaves = F.col("at") + F.col("delay"), F.least(F.col("next") + F.col("delay"), F.col("at") + span + 1)
    steps = times.select(*keys, F.inline(F.array(
        F.struct(enters.alias("at"), F.lit(1).alias("step")), F.struct(leaves.alias("at"), F.lit(-1).alias("step")))))
    counted = up_to_now(steps.unionByName(asked.drop("title", "counted", "delay"), allowMissingColumns=True), keys, "step", total=True)
    return counted.where("record_id IS NOT NULL AND known >= least").select("correlation", "record_id", "group_value", "kafka_ts")


def correlate_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Guessed and sprayed passwords, and failed logons that end in a remote one."""
    titles = {t for c in CORRELATIONS for t in (c.title, c.counted) if t}
    rules = J.rules(spark, base).where(F.col("title").isin(*titles))
    needed = F.map_filter(FIELDS, lambda k, _v: k.isin(*{f for c in CORRELATIONS for f in (c.group_field, c.value_field) if f}))
    pairs = D.match_pairs(J.events(spark, base), rule_set(rules), ["record_id", "kafka_ts", needed.alias(FIELDS)])
    return correlate(saved(pairs.dropDuplicates(["title", "record_id"]), "correlated-alerts"))


def attribute(seen: DataFrame) -> DataFrame:
    """Each alert with the latest logon from its ``src_ip`` up to its time; ties go to the largest ``record_id``.

    ``seen`` has alerts and logons: ``record_id``, ``kafka_ts``, ``src_ip`` and ``logon``, a struct of ``kafka_ts``,
    ``record_id``, ``account``, ``workstation`` and ``src_ip`` that is NULL for alerts.  Copies of a record count once.
    They are dropped by one aggregate, which both steps of ``up_to_now`` share; ``dropDuplicates`` has one for each column,
    in another order for each step, so that ``seen`` would be worked out twice.
    """
    copies = seen.groupBy("record_id", "logon").agg(F.first(F.struct("kafka_ts", "src_ip")).alias("copy"))
    once = copies.select("record_id", "logon", "copy.*").withColumn("at", micros("kafka_ts"))
    known = up_to_now(once, ["src_ip"], "logon", total=False)
    return known.where("logon IS NULL AND record_id IS NOT NULL").select(
        "record_id", "kafka_ts", "src_ip", "known.account", "known.workstation", F.col("known.kafka_ts").alias("logon_ts"))


def attribute_network_alerts(spark: SparkSession, base: str) -> DataFrame:
    """For alerts that carry an address only, the account and workstation that last logged on from it.

    Alerts and logons come from one pass over the events.  Logons pass the rules without fields, so none is judged on them.
    """
    event_id, src_ip = F.try_element_at(FIELDS, F.lit("EventID")), text_of("src_ip").alias("src_ip")
    logon = F.struct("kafka_ts", "record_id", *(F.try_element_at(FIELDS, F.lit(f)).alias(n) for f, n in (
        ("TargetUserName", "account"), ("WorkstationName", "workstation"))), src_ip)
    wanted = good_events(J.events(spark, base)).where((event_id.isNull() | (event_id == "4624")) & text_of("src_ip").isNotNull())
    seen = wanted.select("record_id", "kafka_ts", src_ip, F.when(event_id.isNotNull(), logon).alias("logon"),
                         F.when(event_id.isNull(), F.col(FIELDS)).alias(FIELDS))
    judged = D.with_hits(seen, rule_set(J.rules(spark, base)), chained=False, refused=True)
    return attribute(judged.where("logon IS NOT NULL OR size(_hits) > 0").drop(FIELDS, "_hits"))
