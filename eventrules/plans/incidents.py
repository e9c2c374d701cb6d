"""From events that analysts confirmed as malicious to whole incidents and to every machine that met the same addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrules.functions.components import components
from eventrules.functions.timeline import SECOND, micros
from eventrules.functions.workspace import run_dir, saved
from eventrules.operators.events import DOC, good_events
from eventrules.plans import jobs as J
from eventrules.plans.normalized import account, text_of
from eventrules.plans.verdicts import event_verdicts
from eventrules.sources.landed import read_table
from eventrules.sources.sinks import publish_table

SHARED_ACCOUNTS = ("SYSTEM", "Administrator", "root")  # exist on every machine
BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
ADDRESS = rf"^(?:{BYTE}[.]){{3}}{BYTE}\z"
INSIDE = r"^(?:10|192[.]168|172[.](?:1[6-9]|2[0-9]|3[01]))[.]"


def near_links(events: DataFrame, key: str, seconds: int) -> DataFrame:
    """Links ``a``, ``b`` that join all events of the same ``key`` with at most ``seconds`` between them.

    Time is cut into slots of that length.  Events of one slot are linked with its first one, and the last of a slot
    with the first of the next slot if they are near enough; any other near pair is then joined through these.
    """
    slot = F.floor(F.col("at") / (seconds * SECOND)).alias("slot")
    placed = events.where(F.col(key).isNotNull()).select("record_id", "at", F.col(key).alias("key"), slot)
    one = F.struct("at", "record_id")
    ends = saved(placed.groupBy("key", "slot").agg(F.min(one).alias("first"), F.max(one).alias("last")), "slot-ends")
    within = placed.join(ends, ["key", "slot"]).select(F.col("record_id").alias("a"), F.col("first.record_id").alias("b"))
    following = ends.select("key", (F.col("slot") - 1).alias("slot"), F.col("first").alias("next"))
    near = F.col("next.at") - F.col("last.at") <= seconds * SECOND
    return within.unionByName(ends.join(following, ["key", "slot"]).where(near).select(
        F.col("last.record_id").alias("a"), F.col("next.record_id").alias("b")))


def incidents(events: DataFrame, seconds: int = 86_400, shared_accounts: tuple[str, ...] = SHARED_ACCOUNTS) -> DataFrame:
    """``events`` with ``incident``, the smallest ``record_id`` that links of a host or account lead to.

    ``events`` has ``record_id``, ``kafka_ts``, ``host`` and ``account``, each event once.
    """
    timed = events.withColumn("at", micros("kafka_ts")).withColumn(
        "person", F.when(~F.col("account").isin(*shared_accounts), F.col("account")))
    links = near_links(timed, "host", seconds).unionByName(near_links(timed, "person", seconds))
    found = components(links).select(F.col("node").alias("record_id"), "component")
    return events.join(found, "record_id", "left").withColumn("incident", F.coalesce("component", "record_id")).drop("component")


def malicious_events(spark: SparkSession, base: str) -> DataFrame:
    return event_verdicts(read_table(spark, base, "analyst_verdicts")).where("malicious")


def group_incidents(spark: SparkSession, base: str) -> DataFrame:
    """One row for each incident; which events belong to it is published as a table of its own."""
    events = good_events(J.events(spark, base)).join(malicious_events(spark, base), "record_id", "left_semi")
    events = events.select("record_id", "kafka_ts", text_of("host").alias("host"), account().alias("account"))
    members = saved(incidents(saved(events.dropDuplicates(["record_id"]), "malicious-events")), "incident-events")
    publish_table(members.select("incident", "record_id"), run_dir(spark, "incident-members"))
    return members.groupBy("incident").agg(
        F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts"), F.count("*").alias("n_events"),
        F.count_distinct("host").alias("n_hosts"), F.count_distinct("account").alias("n_accounts"),
    )


def outside_addresses(doc: Column) -> Column:
    """Different public IPv4 addresses in the string values of an event, at any depth.

    The event is written as JSON anew, so that the only escapes left stand for characters that no address holds.
    """
    plain = F.regexp_replace(F.to_json(doc), r"\\u[0-9a-fA-F]{4}|\\.", " ")
    strings = F.filter(F.regexp_extract_all(plain, F.lit('"[^"]*":?'), F.lit(0)), lambda s: ~s.endswith(":"))
    runs = F.regexp_extract_all(F.array_join(strings, " "), F.lit("[0-9.]+"), F.lit(0))
    return F.array_distinct(F.filter(runs, lambda r: r.rlike(ADDRESS) & ~r.rlike(INSIDE)))


def sweep(events: DataFrame, malicious: DataFrame) -> DataFrame:
    """Machines that met an outside address of a malicious event, with the number of events and their times.

    ``events`` are decoded; ``malicious`` has the ``record_id`` of malicious ones.
    """
    met = good_events(events).select("record_id", "msg_key", "kafka_ts", F.explode(outside_addresses(F.col(DOC))).alias("address"))
    marked = met.distinct().join(malicious.select("record_id", F.lit(True).alias("malicious")), "record_id", "left")
    counts = saved(marked.groupBy("address", "msg_key").agg(
        F.count("*").alias("n_events"), F.count_if("malicious").alias("n_malicious"),
        F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts"),
    ), "addresses-met")
    return counts.join(counts.where("n_malicious > 0").select("address").distinct(), "address", "left_semi")


def sweep_indicators(spark: SparkSession, base: str) -> DataFrame:
    return sweep(J.events(spark, base), malicious_events(spark, base))
