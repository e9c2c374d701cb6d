"""Rule-set pruning: greedy cover and overlap families.

Both work on the distinct sets of rules that events fire (``fired_sets``),
weighted by how many events fire each set, so their cost follows the number
of distinct sets rather than the number of events.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrules.operators.rules import valid_rules
from eventrules.plans import jobs as J
from eventrules.plans.reports import fired_sets, rule_overlap, sets_of


def _distinct_event_sets(spark: SparkSession, base: str) -> DataFrame:
    """Fired rule sets per distinct (partition, offset): re-landed copies count once."""
    ev = J.events(spark, base).dropDuplicates(["kafka_partition", "kafka_offset"])
    return sets_of(ev, J.rules(spark, base))


def minimal_rule_cover(spark: SparkSession, base: str) -> DataFrame:
    """Greedy set cover: repeatedly pick the rule flagging most not-yet-covered events.

    Each step is one aggregation over the still-uncovered rule sets; only the
    chosen rule (one row) comes back to the driver, which keeps the list of
    picks to filter the next step.  Ties go to the smallest rule_seq.
    """
    sets = _distinct_event_sets(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    picks: list[tuple[int, int, int, int]] = []
    chosen: list[int] = []
    covered = 0
    while True:
        remaining = sets
        if chosen:
            remaining = sets.filter(~F.arrays_overlap("rules", F.array(*[F.lit(c).cast("long") for c in chosen])))
        best = (
            remaining.select(F.explode("rules").alias("rule_seq"), "n")
            .groupBy("rule_seq").agg(F.sum("n").alias("gain"))
            .orderBy(F.desc("gain"), F.asc("rule_seq"))
            .limit(1)
            .collect()
        )
        if not best or best[0]["gain"] <= 0:
            break
        rule_seq, gain = int(best[0]["rule_seq"]), int(best[0]["gain"])
        chosen.append(rule_seq)
        covered += gain
        picks.append((len(picks) + 1, rule_seq, gain, covered))
    sets.unpersist()
    return spark.createDataFrame(picks, "step INT, rule_seq BIGINT, n_new BIGINT, n_covered BIGINT")


def rule_overlap_components(spark: SparkSession, base: str, min_jaccard: float = 0.5) -> DataFrame:
    """Families of rules linked by strong overlap, labelled by their smallest rule_seq.

    Connected components by min-label propagation over the link table: each
    round every rule takes the smallest label among itself and its neighbours,
    until no label changes.
    """
    links = (
        rule_overlap(spark, base).filter(F.col("jaccard") >= min_jaccard)
        .select(F.col("rule_a").alias("src"), F.col("rule_b").alias("dst"))
    )
    edges = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    labels = valid_rules(J.rules(spark, base)).select("rule_seq", F.col("rule_seq").alias("component"))
    labels = labels.persist(StorageLevel.MEMORY_AND_DISK)
    while True:
        proposed = edges.join(labels.withColumnRenamed("rule_seq", "src"), "src").groupBy(
            F.col("dst").alias("rule_seq")
        ).agg(F.min("component").alias("cand"))
        updated = (
            labels.join(proposed, "rule_seq", "left")
            .select("rule_seq", F.least("component", F.coalesce("cand", "component")).alias("component"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        changed = updated.join(labels.withColumnRenamed("component", "old"), "rule_seq").filter(
            F.col("component") != F.col("old")
        ).limit(1).count()
        labels.unpersist()
        labels = updated
        if changed == 0:
            break
    edges.unpersist()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return labels.join(sizes, "component").select("rule_seq", "component", "size")


__all__ = ["minimal_rule_cover", "rule_overlap_components", "fired_sets"]
