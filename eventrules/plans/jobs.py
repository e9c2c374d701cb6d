"""Batch jobs over landed topic tables, one function per report.

Every job takes ``(spark, base)`` where ``base`` is a folder holding the
landed tables ``event_messages``, ``rule_messages`` and ``event_files`` as
Parquet, and returns a DataFrame; nothing is collected.  Jobs share three
building blocks: the decoded events, the rule table and the packed rule set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrules.functions.partitioning import spread
from eventrules.functions.workspace import run_dir, saved
from eventrules.operators import catalog as C
from eventrules.operators import detect as D
from eventrules.operators.conditions import full_rules, match_full_rules
from eventrules.operators.events import FIELDS, good_events, ingest_events
from eventrules.operators.files import decode_event_files
from eventrules.operators.predicates import STANDARD, rule_set, selection_set
from eventrules.operators.rules import (
    decode_rules as decode_rule_entries,
    ingest_rules,
    rule_clauses as clause_table,
    validate_rules as refused_rules,
)
from eventrules.sources.landed import read_event_files, read_event_messages, read_rule_messages
from eventrules.sources.sinks import publish_table, read_published

KEYS = D.EVENT_KEYS
MATCH_OUT = KEYS + ["rule_seq", "title", "match_no", "matched_rules"]
FILE_MATCH_OUT = ["file_id", "elem_no", "rule_seq", "title", "match_no", "matched_rules"]


# ---------------------------------------------------------------- inputs

def events(spark: SparkSession, base: str) -> DataFrame:
    """Decoded event table: landed columns plus fields, doc and error."""
    return ingest_events(spread(read_event_messages(spark, base)))


def rules(spark: SparkSession, base: str) -> DataFrame:
    """Rule table: every rule message numbered and validated."""
    return ingest_rules(read_rule_messages(spark, base))


def history_matches(spark: SparkSession, base: str, keep: list[str] | None = None, **kw) -> DataFrame:
    """Chained detection of every landed event."""
    ev = events(spark, base).withColumn("source", F.try_element_at(FIELDS, F.lit("source")))
    return D.detect(ev, rule_set(rules(spark, base)), keep or KEYS, **kw)


# ---------------------------------------------------------------- ingestion

def ingest_rules_job(spark: SparkSession, base: str) -> DataFrame:
    return rules(spark, base).select("rule_seq", "record_id", "kafka_ts", "title", "condition", "error")


def ingest_events_job(spark: SparkSession, base: str) -> DataFrame:
    return events(spark, base).select(
        *KEYS, "kafka_ts", "msg_key", "event_id", F.col("n_fields").cast("int"), "error"
    )


def file_events(spark: SparkSession, base: str) -> DataFrame:
    return decode_event_files(spread(read_event_files(spark, base)))


def ingest_event_files_job(spark: SparkSession, base: str) -> DataFrame:
    return file_events(spark, base).select("file_id", "path", "elem_no", "event_id", "error")


def decode_rules_job(spark: SparkSession, base: str) -> DataFrame:
    return decode_rule_entries(rules(spark, base))


def rule_clauses_job(spark: SparkSession, base: str) -> DataFrame:
    return clause_table(rules(spark, base)).drop("value_json")


def field_text_job(spark: SparkSession, base: str) -> DataFrame:
    return good_events(events(spark, base)).select(*KEYS, F.explode(FIELDS).alias("field", "text"))


def validate_rules_job(spark: SparkSession, base: str) -> DataFrame:
    return refused_rules(rules(spark, base))


# ---------------------------------------------------------------- clause tests

def _clause_job(spark: SparkSession, base: str, op: str | None) -> DataFrame:
    return C.clause_hits(events(spark, base), rules(spark, base), KEYS, op)


def filter_present_job(spark: SparkSession, base: str) -> DataFrame:
    return _clause_job(spark, base, None)


def filter_equals_job(spark: SparkSession, base: str) -> DataFrame:
    return _clause_job(spark, base, "eq")


def filter_in_list_job(spark: SparkSession, base: str) -> DataFrame:
    return _clause_job(spark, base, "in")


def filter_contains_job(spark: SparkSession, base: str) -> DataFrame:
    return _clause_job(spark, base, "contains")


def filter_cidr_job(spark: SparkSession, base: str) -> DataFrame:
    return _clause_job(spark, base, "cidr")


def field_counts(ev: DataFrame) -> DataFrame:
    """Rows per top-level field name over decoded events (map-side combined)."""
    return good_events(ev).select(F.explode(F.map_keys(FIELDS)).alias("field")).groupBy("field").agg(
        F.count(F.lit(1)).alias("n_present")
    )


def filter_nontext_value_job(spark: SparkSession, base: str) -> DataFrame:
    """Clauses with a number, boolean, null or object value: they never match."""
    rc = clause_table(rules(spark, base)).filter(
        F.col("modifier").isNull() & F.col("kind").isin("object", "other")
    )
    counts = field_counts(events(spark, base))
    return rc.join(counts, "field", "left").select(
        "rule_seq", "selection", "clause_key", "value_json",
        F.coalesce("n_present", F.lit(0)).cast("long").alias("n_present"),
        F.lit(0).cast("long").alias("n_hits"),
    )


def filter_selection_job(spark: SparkSession, base: str) -> DataFrame:
    held = D.match_pairs(events(spark, base), selection_set(rules(spark, base)))
    return held.select(*KEYS, "rule_seq", F.col("title").alias("selection"))


def _condition_job(spark: SparkSession, base: str, condition: str) -> DataFrame:
    rt = rules(spark, base).filter(F.col("condition") == condition)
    return D.match_pairs(events(spark, base), rule_set(rt)).select(*KEYS, "rule_seq")


def condition_selection_job(spark: SparkSession, base: str) -> DataFrame:
    return _condition_job(spark, base, "selection")


def condition_not_job(spark: SparkSession, base: str) -> DataFrame:
    return _condition_job(spark, base, "not selection")


def condition_all_of_job(spark: SparkSession, base: str) -> DataFrame:
    return _condition_job(spark, base, "all of selection_*")


def condition_one_of_job(spark: SparkSession, base: str) -> DataFrame:
    return _condition_job(spark, base, "1 of selection_*")


# ---------------------------------------------------------------- detection

def evaluate_rules_job(spark: SparkSession, base: str) -> DataFrame:
    return D.evaluate_rules(events(spark, base), rule_set(rules(spark, base)))


def match_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    return D.match_pairs(events(spark, base), rule_set(rules(spark, base))).drop("rule_ts")


def detect_history_job(spark: SparkSession, base: str) -> DataFrame:
    return history_matches(spark, base).select(*MATCH_OUT)


RULE_GROUP_SIZE = 64  # rules that a task holds at once in the grouped detection job


def detect_rule_groups_job(spark: SparkSession, base: str, group_size: int = RULE_GROUP_SIZE) -> DataFrame:
    """Chained detection with the rule set cut into groups of ``group_size`` rules.

    The path a rule set takes once it outgrows one task: each group goes on
    from the hits of the groups before.  The records equal
    ``detect_history_job``'s.
    """
    ev = events(spark, base).withColumn("source", F.try_element_at(FIELDS, F.lit("source")))
    return D.detect(ev, rule_set(rules(spark, base), group_size), KEYS).select(*MATCH_OUT)


def matched_events_job(spark: SparkSession, base: str) -> DataFrame:
    """Events with a hit: computed from each event's hit array, so no shuffle."""
    hits = D.with_hits(events(spark, base), rule_set(rules(spark, base)))
    return hits.filter(F.size("_hits") > 0).select(
        *KEYS,
        F.size("_hits").cast("int").alias("n_hits"),
        F.element_at("_hits", 1)["rule_seq"].alias("first_rule_seq"),
    )


def match_chained_job(spark: SparkSession, base: str) -> DataFrame:
    return D.match_chained(events(spark, base), rule_set(rules(spark, base)))


def annotate_existing_job(spark: SparkSession, base: str) -> DataFrame:
    ev = events(spark, base).filter(F.col("old_matched_rules").isNotNull())
    m = D.detect(ev.withColumn("old_n", F.size("old_matched_rules").cast("int")),
                 rule_set(rules(spark, base)), KEYS + ["old_n"])
    return m.select(*KEYS, "rule_seq", "match_no", "old_n", "matched_rules")


def detect_replay_as_of_job(spark: SparkSession, base: str) -> DataFrame:
    return history_matches(spark, base, KEYS + ["kafka_ts"], as_of="kafka_ts").select(*MATCH_OUT)


def detect_standard_semantics_job(spark: SparkSession, base: str) -> DataFrame:
    return history_matches(spark, base, semantics=STANDARD).select(*MATCH_OUT)


def semantics_drift_job(spark: SparkSession, base: str) -> DataFrame:
    """Pairs with one verdict under the default semantics and another under the standard one."""
    parts = []
    for group in rule_set(rules(spark, base)):
        judged = group.fired(group.fired(good_events(events(spark, base)), "_reference"), "_standard", STANDARD)
        changed = F.concat(F.array_except("_reference", "_standard"), F.array_except("_standard", "_reference"))
        judged = judged.select(*KEYS, "_reference", F.explode(changed).alias("_place")).withColumn("_rules", group.rules)
        fires = F.array_contains("_reference", F.col("_place"))
        parts.append(judged.select(*KEYS, F.element_at("_rules", F.col("_place"))["rule_seq"].alias("rule_seq"),
                                   fires.alias("reference"), (~fires).alias("standard")))
    return reduce(DataFrame.unionByName, parts)


def detect_event_files_job(spark: SparkSession, base: str) -> DataFrame:
    fe = file_events(spark, base)
    return D.detect(fe, rule_set(rules(spark, base)), ["file_id", "elem_no"]).select(*FILE_MATCH_OUT)


def export_match_json_job(spark: SparkSession, base: str) -> DataFrame:
    from eventrules.operators.encode import UNFINISHED, encode_matches, with_unfinished_json

    ev = with_unfinished_json(events(spark, base))
    m = D.detect(ev, rule_set(rules(spark, base)), KEYS + [UNFINISHED])
    return encode_matches(m).select("record_id", "match_no", "value")


def refeed_matches_job(spark: SparkSession, base: str) -> DataFrame:
    """Run detection over the written match records, as a second pass would."""
    from eventrules.operators.encode import UNFINISHED, encode_matches, with_unfinished_json
    from eventrules.operators.events import decode_json_events

    rr = rule_set(rules(spark, base))
    landed = with_unfinished_json(events(spark, base))
    first = encode_matches(D.detect(landed, rr, KEYS + [UNFINISHED])).select(
        F.col("record_id").alias("src_record_id"), F.col("match_no").alias("src_match_no"), "value"
    )
    second = D.detect(decode_json_events(first, "value"), rr, ["src_record_id", "src_match_no"])
    return second.select("src_record_id", "src_match_no", "rule_seq", "title", "match_no", "matched_rules")


def failure_report_job(spark: SparkSession, base: str) -> DataFrame:
    from eventrules.operators.failures import failures

    return failures(events(spark, base), rules(spark, base))


def rule_dry_run(spark: SparkSession, base: str, rule_json: str) -> DataFrame:
    """Test one draft rule (JSON text) against all landed events before publishing it."""
    draft = spark.createDataFrame(
        [(0, "detection_rules", 0, 0, None, None, rule_json)],
        "record_id BIGINT, topic STRING, kafka_partition INT, kafka_offset BIGINT, "
        "kafka_ts TIMESTAMP_NTZ, msg_key STRING, value STRING",
    )
    rt = ingest_rules(draft)
    refused = rt.filter(F.col("error").isNotNull()).select(
        F.lit(None).cast("bigint").alias("record_id"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"),
        F.col("error"),
    )
    hits = D.match_pairs(events(spark, base), rule_set(rt)).select(
        *KEYS, F.lit(None).cast("string").alias("error")
    )
    return hits.unionByName(refused)


# A draft rule used by the registered dry run: flag shells that print the
# current user.
DEFAULT_DRAFT_RULE = (
    '{"title": "Draft: whoami in a command line", "detection": {"condition": "selection", '
    '"selection": {"CommandLine|contains": "cmd /c whoami /all"}}}'
)


def rule_dry_run_job(spark: SparkSession, base: str, rule_json: str = DEFAULT_DRAFT_RULE) -> DataFrame:
    return rule_dry_run(spark, base, rule_json)


def rerun_detect_idempotent_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the batch detection twice to one folder; readers find one run's rows."""
    out = run_dir(spark, "detect-history")
    for _ in range(2):
        publish_table(detect_history_job(spark, base), out)
    return read_published(spark, out)


def detect_refused_rules_job(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of rules that only the full rule format can run; those that it can't run either are written as a report."""
    rt = rules(spark, base)
    left_out = full_rules(rt).where("program IS NULL").select("rule_seq", "title", "condition", "error", "detail")
    publish_table(left_out, run_dir(spark, "rules-left-out"))
    return match_full_rules(events(spark, base), rt, KEYS)


# ---------------------------------------------------------------- strict runs

class RefusedMessages(ValueError):
    """A strict run met messages that detection refuses; ``report`` has the first of each topic partition."""

    def __init__(self, report: DataFrame):
        first = report.orderBy("topic", "kafka_partition").first()
        super().__init__(f"refused message, nothing was published: {first.asDict()}")
        self.report = report


def first_refused(events: DataFrame, rules: DataFrame) -> DataFrame:
    """The first refused message of each topic partition, and how many offsets come before it."""
    place = ["topic", "kafka_partition"]
    columns = [*place, "kafka_offset", "record_id", F.col("error").alias("reason")]
    messages = events.select(columns).unionByName(rules.select(columns))
    first = messages.where("reason IS NOT NULL").groupBy(*place).agg(
        F.min(F.struct("kafka_offset", "record_id", "reason")).alias("first")
    )
    before = messages.join(F.broadcast(first), place).where(F.col("kafka_offset") < F.col("first.kafka_offset"))
    counts = before.groupBy(*place).agg(F.count_distinct("kafka_offset").alias("n"))
    return first.join(counts, place, "left").select(*place, "first.*", F.coalesce("n", F.lit(0)).cast("long").alias("n_before"))


def detect_strictly(spark: SparkSession, base: str, out: str) -> None:
    """Publish the match records at ``out`` if no message is refused.

    Otherwise raise ``RefusedMessages`` before anything is written, so that the output of earlier runs stays current.
    """
    report = saved(first_refused(events(spark, base), rules(spark, base)), "refused-messages")
    if not report.isEmpty():
        raise RefusedMessages(report)
    publish_table(detect_history_job(spark, base), out)


def detect_fail_fast_job(spark: SparkSession, base: str) -> DataFrame:
    """A strict run's report: empty if it published its match records."""
    try:
        detect_strictly(spark, base, run_dir(spark, "strict-matches"))
    except RefusedMessages as refused:
        return refused.report
    return first_refused(events(spark, base), rules(spark, base))
