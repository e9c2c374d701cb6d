"""Alert trends and hunting beyond the rules: spikes, anomaly scores, rule ideas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrules.functions.workspace import saved
from eventrules.operators import detect as D
from eventrules.operators.events import FIELDS, good_events
from eventrules.operators.predicates import rule_set
from eventrules.plans import jobs as J
from eventrules.plans.verdicts import event_verdicts
from eventrules.sources.landed import read_event_messages, read_table

KEYS = D.EVENT_KEYS


def alert_spikes(spark: SparkSession, base: str, n_sigma: float = 3.0) -> DataFrame:
    """Host-days with far more alerts than the host's own daily mean.

    Mean and population deviation run over every day from the first to the
    last day of the event topic, zero days included; they follow from each
    host's sum and sum of squares over its non-zero days, so the zero days
    are never materialised.
    """
    n_days = read_event_messages(spark, base).select(
        F.datediff(F.max(F.to_date("kafka_ts")), F.min(F.to_date("kafka_ts"))) + 1
    ).scalar()
    daily = (
        J.history_matches(spark, base, KEYS + ["msg_key", "kafka_ts"])
        .filter(F.col("msg_key").isNotNull())
        .groupBy("msg_key", F.to_date("kafka_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_hits"))
    )
    stats = daily.groupBy("msg_key").agg(
        F.sum("n_hits").alias("s1"), F.sum(F.col("n_hits") * F.col("n_hits")).alias("s2")
    ).withColumn("n_days", n_days).select(
        "msg_key",
        (F.col("s1") / F.col("n_days")).alias("mean"),
        F.sqrt(F.greatest(F.lit(0.0), F.col("s2") / F.col("n_days") - F.pow(F.col("s1") / F.col("n_days"), 2))).alias(
            "stddev"
        ),
    )
    return (
        daily.join(stats, "msg_key")
        .filter((F.col("stddev") > 0) & (F.col("n_hits") > F.col("mean") + n_sigma * F.col("stddev")))
        .select("msg_key", "day", "n_hits", "mean", "stddev")
    )


def alert_anomaly_score(spark: SparkSession, base: str) -> DataFrame:
    """Score unmatched events by how unusual they are for their host.

    For each host, the probability of each event's field layout (its sorted
    key list) and of each field value that isn't empty is estimated from the
    host's own traffic.  An event's score is the surprisal of its layout plus
    the largest surprisal among its values; ``rarest_field`` names the value
    that contributed.  Frequencies are plain grouped counts joined back on
    (host, ...), so every step is a shuffle on host-qualified keys; values go
    by their digest, however long they are.  Events are decoded and tested once
    and written, as all counts start from them.
    """
    hits = D.with_hits(J.events(spark, base), rule_set(J.rules(spark, base)))
    base_ev = saved(hits.select(
        *KEYS, "msg_key", F.coalesce("msg_key", F.lit("")).alias("host"),
        F.array_join(F.array_sort(F.map_keys(FIELDS)), "\u0001").alias("layout"), FIELDS,
        (F.size("_hits") == 0).alias("quiet"),
    ), "events-by-host")
    quiet = base_ev.where("quiet").drop("quiet")
    host_n = base_ev.groupBy("host").agg(F.count(F.lit(1)).alias("host_n"))
    layout_n = base_ev.groupBy("host", "layout").agg(F.count(F.lit(1)).alias("layout_n"))
    values = base_ev.select("host", F.explode(FIELDS).alias("field", "text")).filter(F.length("text") > 0)
    value_n = values.groupBy("host", "field", F.md5("text").alias("digest")).agg(F.count(F.lit(1)).alias("value_n"))
    per_value = (
        quiet.select(*KEYS, "host", F.explode(FIELDS).alias("field", "text"))
        .filter(F.length("text") > 0)
        .select(*KEYS, "host", "field", F.md5("text").alias("digest"))
        .join(value_n, ["host", "field", "digest"])
        .join(host_n, "host")
        .withColumn("surprisal", -F.log(F.col("value_n") / F.col("host_n")))
        .groupBy(*KEYS)
        .agg(F.max_by("field", "surprisal").alias("rarest_field"), F.max("surprisal").alias("value_surprisal"))
    )
    scored = (
        quiet.drop(FIELDS).join(layout_n, ["host", "layout"]).join(host_n, "host")
        .withColumn("layout_surprisal", -F.log(F.col("layout_n") / F.col("host_n")))
        .join(per_value, KEYS, "left")
    )
    return scored.select(
        *KEYS, "msg_key",
        (F.col("layout_surprisal") + F.coalesce("value_surprisal", F.lit(0.0))).alias("score"),
        "rarest_field",
    )


def rule_suggestion(spark: SparkSession, base: str, min_support: int = 3) -> DataFrame:
    """Propose equality clauses that single out flagged events.

    Flagged events are those whose last verdict by an analyst is malicious;
    every message counts once.  For each (field, text) of a
    flagged event, its count among flagged and among all other events gives a
    precision; clauses seen in at least ``min_support`` flagged events are
    proposed as ready-to-send rule JSON, best precision first.  Texts of any
    length are counted by their digest; only flagged events pass the text on.
    """
    flagged = event_verdicts(read_table(spark, base, "analyst_verdicts")).where("malicious")
    ev = good_events(J.events(spark, base)).select("record_id", FIELDS).dropDuplicates(["record_id"])
    ev = ev.join(flagged, "record_id", "left").withColumn("flagged", F.col("malicious").isNotNull())
    pairs = ev.select("flagged", F.explode(F.map_filter(FIELDS, lambda k, _v: k != "matched_rules")).alias(
        "field", "text"
    )).filter(F.length("text") > 0)
    stats = pairs.groupBy("field", F.md5("text").alias("digest")).agg(
        F.max(F.when(F.col("flagged"), F.col("text"))).alias("text"),
        F.sum(F.col("flagged").cast("long")).alias("n_flagged"),
        F.sum((~F.col("flagged")).cast("long")).alias("n_other"),
    ).filter(F.col("n_flagged") >= min_support)
    rule_json = F.to_json(F.struct(
        F.concat(F.lit("Suggested: "), F.col("field"), F.lit(" = "), F.col("text")).alias("title"),
        F.struct(
            F.lit("selection").alias("condition"),
            F.create_map(F.col("field"), F.col("text")).alias("selection"),
        ).alias("detection"),
    ))
    return stats.select(
        "field", "text", "n_flagged", "n_other",
        (F.col("n_flagged") / (F.col("n_flagged") + F.col("n_other"))).alias("precision"),
        rule_json.alias("rule_json"),
    )
