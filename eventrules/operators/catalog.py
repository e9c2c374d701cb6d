"""Clauses tested one by one, for reports on which of them find their field or hold.

Field texts of events are joined with the clauses on the field's name, and on the text as well where a clause asks for
that very text.  The clauses are written first, so that Spark knows their size: while they are few it sends them to all
tasks instead of shuffling all texts by the few names of fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrules.functions.workspace import saved
from eventrules.operators.events import field_text
from eventrules.operators.predicates import clause_holds, pack_clause
from eventrules.operators.rules import rule_clauses


def clause_hits(events: DataFrame, rules: DataFrame, keep: list[str], op: str | None) -> DataFrame:
    """(event, clause) pairs that hold, for clauses of valid rules with test ``op``.

    Without ``op``, all clauses whose field the event has.
    """
    named = ["rule_seq", "selection", "clause_key"]
    packed = pack_clause(F.struct("field", "modifier", "kind", "text", "vals")).alias("c")
    clauses = rule_clauses(rules).select(*named, packed, F.col("field").alias("_field"))
    texts = field_text(events, keep).withColumnsRenamed({"field": "_field", "text": "_text"})
    on = ["_field"]
    if op is not None:
        clauses = clauses.where(F.col("c.op") == op)
    if op in ("eq", "in"):
        wanted = F.array("c.text") if op == "eq" else F.array_distinct("c.vals")
        clauses, on = clauses.select("*", F.explode(wanted).alias("_text")), ["_field", "_text"]
    pairs = texts.join(saved(clauses, "clauses"), on)
    if op not in (None, "eq", "in"):
        pairs = pairs.where(clause_holds(F.col("c"), F.create_map("_field", "_text")))
    return pairs.select(*keep, *named)
