"""Reports over detection output: alert volume, rule health and overlap.

All reports aggregate with ``groupBy`` (partial aggregation map-side, so a
host or rule that carries a large share of the rows costs one row per task
before the shuffle).  Where a report needs pairs of rules, events are first
grouped by the set of rules they fire, so pairs are formed once per distinct
set and weighted by its count, never once per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrules.operators import detect as D
from eventrules.operators.events import FIELDS, good_events
from eventrules.operators.predicates import rule_set
from eventrules.operators.rules import rule_clauses, valid_rules
from eventrules.plans import jobs as J
from eventrules.sources.landed import read_event_messages, read_rule_messages

KEYS = D.EVENT_KEYS

# Plain SQL statement of redelivered_events over the landed event table.
REDELIVERED_EVENTS_SQL = """
SELECT arg_min(kafka_partition, kafka_partition * 1000000000000 + kafka_offset) AS first_partition,
       arg_min(kafka_offset, kafka_partition * 1000000000000 + kafka_offset) AS first_offset,
       CAST(count(*) AS INTEGER) AS n_rows,
       CAST(count(DISTINCT (kafka_partition, kafka_offset)) AS INTEGER) AS n_offsets
FROM event_messages
WHERE value IS NOT NULL AND value <> ''
GROUP BY value
HAVING count(*) >= 2
"""

# Plain SQL statement of approx_heavy_hosts (exact shares) over the landed event table.
HEAVY_HOSTS_SQL = """
SELECT msg_key, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM event_messages) AS est_share
FROM event_messages
WHERE msg_key IS NOT NULL
GROUP BY msg_key
HAVING CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM event_messages) >= 0.01
"""


def _matches(spark: SparkSession, base: str) -> DataFrame:
    return J.history_matches(spark, base, KEYS + ["msg_key", "kafka_ts", "source"])


def rule_hit_counts(spark: SparkSession, base: str) -> DataFrame:
    m = _matches(spark, base)
    agg = m.groupBy("rule_seq").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.count_distinct("kafka_partition", "kafka_offset").alias("n_events"),
        F.count_distinct("msg_key").alias("n_hosts"),
    )
    vr = valid_rules(J.rules(spark, base)).select("rule_seq", "title")
    return vr.join(agg, "rule_seq", "left").select(
        "rule_seq", "title",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_hits", "n_events", "n_hosts")],
    )


def rule_hits_daily(spark: SparkSession, base: str) -> DataFrame:
    return _matches(spark, base).groupBy("rule_seq", F.to_date("kafka_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_hits")
    )


def rule_hits_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly alert volume per rule and host, by the hour the event arrived.

    ``hour`` is ``kafka_ts`` cut to the hour as stored (no time zone shift);
    ``msg_key`` may be null and then counts as its own host.  Summed over
    hosts and the hours of a day, it gives ``rule_hits_daily``.
    """
    into_hour = F.make_dt_interval(mins=F.minute("kafka_ts"), secs=F.extract(F.lit("SECOND"), "kafka_ts"))
    return _matches(spark, base).groupBy(
        "rule_seq", "msg_key", (F.col("kafka_ts") - into_hour).alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_hits"))


def host_hit_counts(spark: SparkSession, base: str) -> DataFrame:
    return _matches(spark, base).groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.count_distinct("kafka_partition", "kafka_offset").alias("n_events"),
        F.count_distinct("rule_seq").alias("n_rules"),
    )


def top_hosts_per_rule(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    counts = (
        _matches(spark, base).filter(F.col("msg_key").isNotNull())
        .groupBy("rule_seq", "msg_key").agg(F.count(F.lit(1)).alias("n_hits"))
    )
    w = Window.partitionBy("rule_seq").orderBy(F.desc("n_hits"), F.asc("msg_key"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "rule_seq", F.col("rank").cast("int"), "msg_key", "n_hits"
    )


def dead_rules(spark: SparkSession, base: str) -> DataFrame:
    fired = _matches(spark, base).select("rule_seq").distinct()
    return valid_rules(J.rules(spark, base)).join(fired, "rule_seq", "left_anti").select(
        "rule_seq", "title", "condition"
    )


def resent_rules(spark: SparkSession, base: str) -> DataFrame:
    rt = J.rules(spark, base).filter(F.col("value").isNotNull() & (F.col("value") != ""))
    return (
        rt.groupBy(F.sha2("value", 256).alias("h"), F.length("value").alias("n"))
        .agg(
            F.min("rule_seq").alias("first_rule_seq"),
            F.count(F.lit(1)).cast("int").alias("n_copies"),
            F.sort_array(F.collect_list("rule_seq")).alias("rule_seqs"),
            F.bool_and(F.col("error").isNull()).alias("valid"),
        )
        .filter(F.col("n_copies") >= 2)
        .drop("h", "n")
    )


def title_collisions(spark: SparkSession, base: str) -> DataFrame:
    vr = valid_rules(J.rules(spark, base))
    return (
        vr.groupBy("title")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_rules"),
            F.count_distinct("value").cast("int").alias("n_versions"),
            F.sort_array(F.collect_list("rule_seq")).alias("rule_seqs"),
        )
        .filter(F.col("n_versions") >= 2)
    )


def fired_sets(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sets of fired rules with the number of event rows firing exactly that set."""
    return sets_of(J.events(spark, base), J.rules(spark, base))


def sets_of(events: DataFrame, rules: DataFrame) -> DataFrame:
    """``rules``, a set that fires together, and ``n``, the number of ``events`` on which it does."""
    return (
        D.with_hits(events, rule_set(rules), chained=False)
        .select(F.col("_hits.rule_seq").alias("rules"))
        .filter(F.size("rules") > 0)
        .groupBy("rules")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rule_overlap(spark: SparkSession, base: str) -> DataFrame:
    sets = fired_sets(spark, base).persist()
    per_rule = sets.select(F.explode("rules").alias("rule_seq"), "n").groupBy("rule_seq").agg(
        F.sum("n").alias("n_rule")
    )
    pairs = (
        sets.select(F.posexplode("rules").alias("i", "a"), "rules", "n")
        .select("a", F.explode(F.slice("rules", F.col("i") + 2, F.size("rules"))).alias("b"), "n")
        .groupBy("a", "b").agg(F.sum("n").alias("n_shared"))
    )
    na = per_rule.select(F.col("rule_seq").alias("a"), F.col("n_rule").alias("n_a"))
    nb = per_rule.select(F.col("rule_seq").alias("b"), F.col("n_rule").alias("n_b"))
    out = pairs.join(F.broadcast(na), "a").join(F.broadcast(nb), "b")
    return out.select(
        F.col("a").alias("rule_a"), F.col("b").alias("rule_b"), "n_shared", "n_a", "n_b",
        (F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))).alias("jaccard"),
    )


def hits_per_event_histogram(spark: SparkSession, base: str) -> DataFrame:
    hits = D.with_hits(J.events(spark, base), rule_set(J.rules(spark, base)))
    return hits.groupBy(F.size("_hits").cast("int").alias("k")).agg(F.count(F.lit(1)).alias("n_events"))


def noisy_rules(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    ev = J.events(spark, base)
    rt = J.rules(spark, base)
    n_total = good_events(ev).select(F.count(F.lit(1))).scalar()
    fired = D.match_pairs(ev, rule_set(rt)).groupBy("rule_seq").agg(F.count(F.lit(1)).alias("n"))
    return (
        fired.withColumn("share", F.col("n") / n_total)
        .filter(F.col("share") >= threshold)
        .join(valid_rules(rt).select("rule_seq", "title", "condition"), "rule_seq")
        .select("rule_seq", "title", "condition", "share")
    )


def retro_hunt(spark: SparkSession, base: str) -> DataFrame:
    """Pairs the live job never tested: the rule arrived after the event."""
    pairs = D.match_pairs(J.events(spark, base), rule_set(J.rules(spark, base)), KEYS + ["kafka_ts"])
    later = pairs.where(F.col("rule_ts") > F.col("kafka_ts"))
    return later.select(*KEYS, "rule_seq", "title", F.col("kafka_ts").alias("event_ts"), "rule_ts")


def startup_gap_events(spark: SparkSession, base: str) -> DataFrame:
    first_rule_ts = valid_rules(J.rules(spark, base)).select(F.min("kafka_ts")).scalar()
    ev = good_events(J.events(spark, base))
    return (
        ev.filter(first_rule_ts.isNull() | (F.col("kafka_ts") < first_rule_ts))
        .select(*KEYS, "kafka_ts")
    )


def failure_counts_by_partition(spark: SparkSession, base: str) -> DataFrame:
    return J.failure_report_job(spark, base).groupBy("origin", "kafka_partition", "reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def event_field_profile(spark: SparkSession, base: str) -> DataFrame:
    from eventrules.operators.events import field_values

    fv = field_values(J.events(spark, base), [])
    return fv.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.col("is_null").cast("long")).alias("n_null"),
        F.sum(F.col("is_nested").cast("long")).alias("n_nested"),
        F.count_distinct("text").alias("n_distinct"),
    )


def rule_fields_unseen(spark: SparkSession, base: str) -> DataFrame:
    keys = J.field_counts(J.events(spark, base)).select("field")
    rc = rule_clauses(J.rules(spark, base)).select("rule_seq", "selection", "clause_key", "field")
    unseen = rc.join(keys, "field", "left_anti")
    near = keys.select(F.lower("field").alias("lf"), F.col("field").alias("near"))
    return (
        unseen.join(near, F.lower(unseen["field"]) == near["lf"], "left")
        .groupBy("rule_seq", "selection", "clause_key", "field")
        .agg(F.min("near").alias("near_field"))
    )


def redelivered_events(spark: SparkSession, base: str) -> DataFrame:
    em = read_event_messages(spark, base).filter(F.col("value").isNotNull() & (F.col("value") != ""))
    return (
        em.groupBy(F.sha2("value", 256).alias("h"), F.length("value").alias("n"))
        .agg(
            F.min(F.struct("kafka_partition", "kafka_offset")).alias("first"),
            F.count(F.lit(1)).cast("int").alias("n_rows"),
            F.count_distinct("kafka_partition", "kafka_offset").cast("int").alias("n_offsets"),
        )
        .filter(F.col("n_rows") >= 2)
        .select(
            F.col("first.kafka_partition").alias("first_partition"),
            F.col("first.kafka_offset").alias("first_offset"),
            "n_rows", "n_offsets",
        )
    )


def rule_hit_latency(spark: SparkSession, base: str) -> DataFrame:
    m = J.history_matches(spark, base, KEYS + ["kafka_ts"], as_of="kafka_ts")
    first = m.groupBy("rule_seq").agg(F.min("rule_ts").alias("rule_ts"), F.min("kafka_ts").alias("first_hit_ts"))
    return first.select(
        "rule_seq", "rule_ts", "first_hit_ts",
        (F.timestamp_diff("MICROSECOND", "rule_ts", "first_hit_ts") / F.lit(1e6)).alias("latency_s"),
    )


def hits_by_source(spark: SparkSession, base: str) -> DataFrame:
    return _matches(spark, base).groupBy("rule_seq", "source").agg(F.count(F.lit(1)).alias("n_hits"))


def approx_distinct_hosts_per_rule(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Distinct hosts per rule from mergeable HLL sketches (exact-list mode for small counts)."""
    m = _matches(spark, base).filter(F.col("msg_key").isNotNull())
    return m.groupBy("rule_seq").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("msg_key", lg_k))).cast("long").alias("n_hosts")
    )


def approx_heavy_hosts(spark: SparkSession, base: str, min_share: float = 0.01) -> DataFrame:
    """Hosts sending at least ``min_share`` of all event messages, in one aggregation pass.

    Per-host counts are combined map-side, so a dominant host costs one row
    per task before the shuffle.  The message total is a scalar subquery (a
    count that reads no columns), planned once and shared by every row.
    """
    em = read_event_messages(spark, base)
    total = em.select(F.count(F.lit(1))).scalar()
    return (
        em.filter(F.col("msg_key").isNotNull())
        .groupBy("msg_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("msg_key", (F.col("n") / total).alias("est_share"))
        .filter(F.col("est_share") >= min_share)
    )


def sample_matches(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of match records.

    Each record is kept when a seeded hash of its identity falls below
    ``fraction``; the decision does not depend on partitioning or task order,
    so the same seed gives the same rows on any cluster.  Records of messages
    that landed more than once are counted and decided one by one.
    """
    alike = J.history_matches(spark, base).groupBy(*J.MATCH_OUT).agg(F.count("*").alias("copies"))
    each = alike.select(*J.MATCH_OUT, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    h = F.xxhash64(F.lit(seed), *KEYS, "rule_seq", "match_no", "copy")
    u = (F.pmod(h, F.lit(1 << 53)) / F.lit(float(1 << 53)))
    return each.filter(u < fraction).select(*J.MATCH_OUT)
