"""Detection: test every event against every rule and emit annotated matches.

Plan shape: every task holds the rule set (``predicates.rule_set``) and judges it
on batches of events.  So events are never shuffled; every operator below is a
projection over each event row.  Only ``evaluate_rules`` joins events, with the
numbers of all rules, because it gives a row for each pair.

Match output follows the live job's in-place annotation:

* an event that triggers k rules yields k records, in rule order;
* record i carries the event's existing ``matched_rules`` followed by
  ``title, ''`` for each of hits 1..i;
* after an event's first hit it carries ``matched_rules`` (text ''), which
  later rules can see -- only rules with a clause on that field can change
  their verdict, so only those are judged a second time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrules.functions.workspace import saved
from eventrules.operators.events import DOC, FIELDS, OLD_MATCHES, good_events
from eventrules.operators.predicates import REFERENCE, RuleGroup, looked_up, rule_fires, worked_out

EVENT_KEYS = ["record_id", "kafka_partition", "kafka_offset"]
MATCH_COLUMNS = ["rule_seq", "title", "match_no", "matched_rules"]


_HITS_TYPE = "array<struct<rule_seq:bigint,title:string,rule_ts:timestamp_ntz>>"


def with_hits(events: DataFrame, rules: list[RuleGroup], semantics: str = REFERENCE, as_of: str | None = None,
              chained: bool = True, refused: bool = False) -> DataFrame:
    """Decoded events with ``_hits``: the (rule_seq, title, rule_ts) of every hit in rule order.

    After its first hit an event carries ``matched_rules``, which rules with a
    clause on that field see.  Without ``chained`` each rule is judged on the
    event as landed.

    Every further group of rules goes on from the hits of the groups before,
    which are written first, so that no task holds more than one group.  The
    parsed document isn't kept then.

    With ``refused``, messages that aren't events are kept as well; their ``_hits`` is NULL.
    """
    df, hits = events if refused else good_events(events), F.array().cast(_HITS_TYPE)
    for i, group in enumerate(rules):
        if i:
            df, hits = saved(df.drop(DOC), "hits"), F.col("_hits")
        fired = group.fired(df, "_fired", semantics, hits if chained else None, as_of).withColumn("_rules", group.rules)
        new = looked_up("_rules", F.col("_fired"), lambda places, rule: F.transform(places, lambda p: F.struct(
            *[rule(p)[c].alias(c) for c in ("rule_seq", "title", "rule_ts")])))
        df = worked_out(fired.withColumn("_hits", F.concat(hits, new) if i else new).drop("_fired", "_rules"), "_hits")
    return df


def explode_hits(df: DataFrame, keep: list[str], unmatched: bool = False) -> DataFrame:
    """One record per hit with ``match_no`` and the cumulative ``matched_rules``.

    With ``unmatched``, an event without hits gives one record as well, whose ``match_no`` is NULL.
    """
    each = F.posexplode_outer if unmatched else F.posexplode
    old = F.coalesce(F.col(OLD_MATCHES), F.array().cast("array<string>"))
    titles = F.flatten(F.transform("_hits", lambda h: F.array(h["title"], F.lit(""))))
    annotated = df.select(*keep, F.size(old).alias("_n_old"), F.concat(old, titles).alias("_all"), "_hits")
    x = annotated.select(*keep, "_n_old", "_all", each("_hits").alias("_pos", "_hit"))
    return x.select(
        *keep,
        F.col("_hit.rule_seq").alias("rule_seq"),
        F.col("_hit.title").alias("title"),
        (F.col("_pos") + 1).cast("int").alias("match_no"),
        F.slice("_all", F.lit(1), F.col("_n_old") + 2 * (F.col("_pos") + 1)).alias("matched_rules"),
        F.col("_hit.rule_ts").alias("rule_ts"),
    )


def detect(
    events: DataFrame,
    rules: list[RuleGroup],
    keep: list[str] | None = None,
    semantics: str = REFERENCE,
    as_of: str | None = None,
) -> DataFrame:
    """Match records: one row per (event row, hit) with ``match_no`` and ``matched_rules``.

    ``keep`` names event columns to carry into the output (default: topic keys).
    ``as_of`` names an event timestamp column: a rule applies only if its
    arrival time is at or before it (replay of what a live job saw).
    """
    return explode_hits(with_hits(events, rules, semantics, as_of), list(keep or EVENT_KEYS))


def evaluate_rules(events: DataFrame, rules: list[RuleGroup], keep: list[str] | None = None,
                   semantics: str = REFERENCE) -> DataFrame:
    """Verdict of every valid rule on every decodable event, each rule judged alone."""
    keep = list(keep or EVENT_KEYS)
    verdicts = []
    for group in rules:
        judged = group.fired(good_events(events), "_fired", semantics).select(*keep, "_fired")
        each = group.table.select("place", F.col("rule.rule_seq").alias("rule_seq"))
        fires = F.array_contains("_fired", F.col("place")).alias("fires")
        verdicts.append(judged.crossJoin(F.broadcast(each)).select(*keep, "rule_seq", fires))
    return reduce(DataFrame.unionByName, verdicts)


def match_pairs(events: DataFrame, rules: list[RuleGroup], keep: list[str] | None = None,
                semantics: str = REFERENCE) -> DataFrame:
    """Firing (event, rule) pairs, each rule judged on the event as landed."""
    return with_hits(events, rules, semantics, chained=False).select(*(keep or EVENT_KEYS), F.inline("_hits"))


def matched_events(matches: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Events with at least one hit, their hit count and first rule.

    ``matches`` comes from ``detect`` with ``keys`` identifying an event row;
    a row's hits are one group in the match output, so this aggregate needs no
    shuffle beyond the partial aggregation Spark does map-side.
    """
    keys = list(keys or EVENT_KEYS)
    return matches.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_hits"), F.min("rule_seq").alias("first_rule_seq")
    )


def match_chained(events: DataFrame, rules: list[RuleGroup], keep: list[str] | None = None) -> DataFrame:
    """(event, rule) pairs whose chained verdict differs from the rule judged alone.

    Only rules with a clause on ``matched_rules`` that come after an event's
    first hit can differ, so only they are judged twice.
    """
    keep = list(keep or EVENT_KEYS)
    fields, first = F.col(FIELDS), F.col("_first")
    hit = with_hits(events, rules).select(*keep, FIELDS, F.get("_hits", F.lit(0))["rule_seq"].alias("_first"))
    parts = []
    for group in rules:
        def both(places: Column, rule: Callable[[Column], Column]) -> Column:
            later = F.filter(places, lambda p: rule(p)["uses_mr"] & (rule(p)["rule_seq"] > first))
            return F.transform(later, lambda p: F.struct(
                rule(p)["rule_seq"].alias("rule_seq"), rule_fires(rule(p), fields).alias("plain"),
                rule_fires(rule(p), fields, True).alias("chained")))

        judged = group.judge(hit.where(first.isNotNull()), "_judged", both)
        parts.append(judged.select(*keep, F.inline("_judged")).where("plain != chained"))
    return reduce(DataFrame.unionByName, parts)
