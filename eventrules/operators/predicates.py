"""Clause tests, selections and rule conditions as Spark column expressions.

Rules are data, not code: each valid rule is packed into a struct (its
conditions already resolved to the selections they use) and the whole rule
set into one array with an index (``RuleGroup``).  The expressions below walk
the rules that the index gives for an event with ``transform`` / ``forall`` /
``exists``, so a new rule needs no new plan, and the same plan serves batch
and streaming jobs.

Clause semantics (default, ``semantics="reference"``), with ``v`` the text of
the event's field:

* a clause on an absent field is false, whatever its test (JSON null is present);
* ``eq``       -- no modifier, string value: ``v`` equals it exactly;
* ``in``       -- no modifier, list value: ``v`` equals the text of some element;
* ``never``    -- no modifier, any other value: false;
* ``contains`` -- the rule's text contains ``v`` (reversed direction);
* ``cidr``     -- ``v`` starts with the part before the first ``/`` of some element.

``semantics="standard"`` changes two tests: ``contains`` looks for the rule's
text (or any list element) inside ``v``, and ``cidr`` tests real IPv4 ranges.

Logic is two-valued: no expression here returns NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrules.functions.timeline import micros
from eventrules.functions.workspace import saved
from eventrules.operators.events import FIELDS
from eventrules.operators.fired import BatchRules
from eventrules.operators.rules import valid_rules

MATCHED_RULES = "matched_rules"
REFERENCE = "reference"
STANDARD = "standard"

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"
_RANGE = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})(/([0-9]{1,2}))?\z"


def ipv4_number(text: Column) -> Column:
    """The 32-bit value of a dotted IPv4 address, NULL if ``text`` is not one."""
    parts = [F.regexp_extract(text, _IPV4, i).try_cast("long") for i in range(1, 5)]
    ok = text.rlike(_IPV4)
    for p in parts:
        ok = ok & (p <= 255)
    value = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(ok, value)


def ipv4_range(text: Column) -> Column:
    """``struct(lo, hi)`` of an ``a.b.c.d/n`` range (no mask: /32); NULL if malformed."""
    parts = [F.regexp_extract(text, _RANGE, i).try_cast("long") for i in range(1, 5)]
    has_mask = F.regexp_extract(text, _RANGE, 6) != ""
    n = F.when(has_mask, F.regexp_extract(text, _RANGE, 6).try_cast("int")).otherwise(F.lit(32))
    ok = text.rlike(_RANGE) & (n <= 32)
    for p in parts:
        ok = ok & (p <= 255)
    base = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    size = F.pow(F.lit(2.0), 32 - n).cast("long")
    lo = base - F.pmod(base, size)
    return F.when(ok, F.struct(lo.alias("lo"), (lo + size - 1).alias("hi")))


def clause_test(c: Column) -> Column:
    mod = c["modifier"]
    kind = c["kind"]
    return (
        F.when(mod.isNull() & (kind == "string"), F.lit("eq"))
        .when(mod.isNull() & (kind == "array"), F.lit("in"))
        .when(mod.isNull(), F.lit("never"))
        .otherwise(mod)
    )


def pack_clause(c: Column) -> Column:
    """The fields a clause test needs, resolved once per rule instead of per event."""
    return F.struct(
        c["field"].alias("field"),
        clause_test(c).alias("op"),
        (c["kind"] == "array").alias("is_list"),
        c["text"].alias("text"),
        c["vals"].alias("vals"),
        F.transform(c["vals"], lambda x: F.substring_index(x, "/", 1)).alias("prefixes"),
        F.filter(F.transform(c["vals"], ipv4_range), lambda r: r.isNotNull()).alias("ranges"),
    )


def _uses_selection(cond: Column, name: Column) -> Column:
    plain = cond.isin("selection", "not selection")
    return F.when(plain, name == "selection").otherwise(name.startswith("selection_"))


def pack_rule(r_cols: dict[str, Column]) -> Column:
    """One valid rule as evaluated: the selections its condition uses, all/any, negation."""
    cond = r_cols["condition"]
    used = F.filter(r_cols["selections"], lambda s: _uses_selection(cond, s["name"]))
    sels = F.transform(used, lambda s: F.transform(s["clauses"], pack_clause))
    uses_mr = F.exists(used, lambda s: F.exists(s["clauses"], lambda c: c["field"] == MATCHED_RULES))
    return F.struct(
        r_cols["rule_seq"].alias("rule_seq"),
        r_cols["title"].alias("title"),
        r_cols["kafka_ts"].alias("rule_ts"),
        (cond != "1 of selection_*").alias("all"),
        (cond == "not selection").alias("negate"),
        uses_mr.alias("uses_mr"),
        sels.alias("sels"),
    )


MOST_RULES = 50_000  # most rules that every task holds at once


def clause_gate(c: Column) -> Column:
    """``struct(weight, keys)``: an event for which the clause holds has one of the keys; NULL if there is no such key.

    The text of an equality or list clause singles out more events the longer it is; for other tests the field has to be
    there.  The first hit adds ``matched_rules``, so a clause on it gives no key.
    """
    field = c["field"]
    keys = (
        F.when(c["op"] == "eq", F.array(F.xxhash64(field, c["text"])))
        .when(c["op"] == "in", F.transform(c["vals"], lambda v: F.xxhash64(field, v)))
        .otherwise(F.array(F.xxhash64(field)))
    )
    shortest = F.coalesce(F.array_min(F.transform(c["vals"], F.length)), F.lit(2**31 - 1))
    weight = F.when(c["op"] == "eq", F.length(c["text"])).when(c["op"] == "in", shortest).otherwise(F.lit(-1))
    return F.when(field != MATCHED_RULES, F.struct(weight.alias("weight"), keys.alias("keys")))


def gate_keys(r: Column) -> Column:
    """Keys of which an event must have one for packed rule ``r`` to fire; NULL if it can fire without any."""
    gates = F.transform(r["sels"], lambda s: F.array_max(F.transform(s, clause_gate)))
    any_of = F.when(F.forall(gates, lambda g: g.isNotNull()), F.flatten(F.transform(gates, lambda g: g["keys"])))
    return F.when(~r["negate"], F.when(r["all"], F.array_max(gates)["keys"]).otherwise(any_of))


class RuleGroup:
    """Packed rules in order, with an index from what events carry to the rules that it may make fire.

    ``table`` has ``place`` (from 1), ``rule`` and ``keys``.  The index is a list of slots; each event key belongs to one
    slot, which lists the places of the rules that have such a key.  The first slot has the rules without keys.  Both
    lists are single values of a small query, so events aren't joined with anything, and an event costs as much as it
    has fields and possible rules, however many rules there are.

    Spark takes no subquery inside a higher-order function.  So the lists are columns at first, each used once, which
    lets the optimizer put them where they are used instead of copying them into every row.
    """

    def __init__(self, table: DataFrame, size: int):
        self.table = table
        self.n_slots = 4 << size.bit_length()
        self.rules = table.agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "rule"))), lambda x: x["rule"])).scalar()
        slots = F.coalesce(F.transform("keys", self._slot), F.array(F.lit(1).cast("long")))
        filled = table.select(F.explode(slots).alias("slot"), "place")
        every = table.sparkSession.range(1, self.n_slots + 2).select(F.col("id").alias("slot"), F.lit(None).cast("int").alias("place"))
        lists = filled.unionByName(every).groupBy("slot").agg(F.collect_set("place").alias("places"))
        self.index = lists.agg(
            F.transform(F.sort_array(F.collect_list(F.struct("slot", "places"))), lambda x: x["places"])
        ).scalar()

    def _slot(self, key: Column) -> Column:
        return F.pmod(key, F.lit(self.n_slots)) + 2

    def judge(self, events: DataFrame, column: str, verdict: Callable[[Column, Callable[[Column], Column]], Column]) -> DataFrame:
        """Events with ``column``, the ``verdict`` on the rules that may fire on them; all others don't.

        ``verdict`` gets the places of these rules, in order, and a function that gives the rule at a place.  Lists of
        places are cheap to build for every event; lists of rules would copy the rules.
        """
        keys = F.flatten(F.transform(
            F.map_entries(FIELDS), lambda e: F.array(F.xxhash64(e["key"], e["value"]), F.xxhash64(e["key"]))
        ))
        slots = F.array_distinct(F.concat(F.array(F.lit(1).cast("long")), F.transform(keys, self._slot)))
        places = looked_up("_index", slots, lambda slots, at: F.flatten(F.transform(slots, at)))
        found = events.withColumn("_index", self.index).withColumn("_places", places).drop("_index")
        found = worked_out(found.withColumn("_places", F.sort_array(F.array_distinct("_places"))), "_places")
        judged = found.withColumn("_rules", self.rules).withColumn(column, looked_up("_rules", F.col("_places"), verdict))
        return worked_out(judged.drop("_places", "_rules"), column)

    def fired(self, events: DataFrame, column: str, semantics: str = REFERENCE, hits: Column | None = None,
              as_of: str | None = None) -> DataFrame:
        """Events with ``column``, the places of the rules that fire on them, in order; NULL for refused messages.

        Rules are judged on whole batches of events.  With ``hits``, the hits so far, an event that has one carries
        ``matched_rules`` for the rules after it.  Of ``as_of``, see ``detect``.
        """
        if semantics not in (REFERENCE, STANDARD):
            raise ValueError(f"unknown semantics {semantics!r}")
        rows = self.table.orderBy("place").select("rule.*", micros("rule.rule_ts").alias("arrived")).collect()
        shared = events.sparkSession.sparkContext.broadcast(rows)
        standard, chained = semantics == STANDARD, hits is not None

        def judge(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            return BatchRules(shared.value, standard, chained).judge(batches)

        has_hit = F.coalesce(F.size(hits) > 0, F.lit(False)) if chained else F.lit(False)
        times = [micros(as_of)] if as_of else []
        places = F.arrow_udf(judge, "array<int>")(F.col(FIELDS), has_hit, *times)
        judged = worked_out(events.withColumn(column, places), column)
        return judged.withColumn(column, F.when(F.col(FIELDS).isNotNull(), F.col(column)))

    def with_possible(self, events: DataFrame) -> DataFrame:
        """Events with ``_possible``: the rules that may fire on them, in order."""
        return self.judge(events, "_possible", F.transform)


def worked_out(df: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` as it is, but never worked out again for a filter on it.

    Spark moves filters below the projection that makes their column, and so repeats its expressions.  It doesn't move
    them below the step that takes a list apart, here a list of one.
    """
    return df.withColumn(column, F.explode_outer(F.array(column)))


def looked_up(items: str, places: Column, use: Callable[[Column, Callable[[Column], Column]], Column]) -> Column:
    """What ``use`` makes of the places, from 1, and of a function that gives the item at a place."""
    one = F.struct(F.col(items).alias("items"), places.alias("places"))
    return F.get(F.transform(F.array(one), lambda x: use(
        x["places"], lambda place: F.element_at(x["items"], place.cast("int")))), F.lit(0))


def grouped(packed: DataFrame, max_rules: int = MOST_RULES) -> list[RuleGroup]:
    """Groups of at most ``max_rules`` from a table of packed ``rule`` and its gate ``keys``, by ``rule_seq``.

    The table is written once; counting it decides how many groups there are.
    """
    ranged = packed.withColumn("group", F.floor((F.col("rule.rule_seq") - 1) / max_rules))
    in_order = Window.partitionBy("group").orderBy("rule.rule_seq", "rule.title")
    table = saved(ranged.select("group", F.row_number().over(in_order).alias("place"), "rule", "keys"), "rule-set")
    sizes = table.groupBy("group").count().orderBy("group").collect()
    return [RuleGroup(table.where(F.col("group") == r["group"]), r["count"]) for r in sizes] or [RuleGroup(table, 0)]


def rule_set(rules: DataFrame, max_rules: int = MOST_RULES) -> list[RuleGroup]:
    """Every valid rule, packed, in groups by ``rule_seq``; a rule set of up to ``max_rules`` messages is one group.

    ``rule_seq`` numbers every rule message densely from 1, so ranges of it bound the size of a group.
    """
    cols = {c: F.col(c) for c in ("rule_seq", "title", "condition", "selections", "kafka_ts")}
    packed = valid_rules(rules).select(pack_rule(cols).alias("rule"))
    return grouped(packed.withColumn("keys", gate_keys(F.col("rule"))), max_rules)


def selection_set(rules: DataFrame, max_rules: int = MOST_RULES) -> list[RuleGroup]:
    """Every entry of every valid rule as a rule of its own that fires when the entry holds; its title is the entry's name."""
    entries = valid_rules(rules).select("rule_seq", "kafka_ts", F.inline("selections"))
    cols = {
        "rule_seq": F.col("rule_seq"), "title": F.col("name"), "condition": F.lit("selection"), "kafka_ts": F.col("kafka_ts"),
        "selections": F.array(F.struct(F.lit("selection").alias("name"), "clauses")),
    }
    packed = entries.select(pack_rule(cols).alias("rule"))
    return grouped(packed.withColumn("keys", gate_keys(F.col("rule"))), max_rules)


def clause_holds(c: Column, fields: Column, chained: bool = False, semantics: str = REFERENCE) -> Column:
    """Whether packed clause ``c`` holds on the event's ``fields`` map.

    With ``chained`` the event is judged as if it carried ``matched_rules``
    with text '' (the annotation the first hit adds).
    """
    field = c["field"]
    # Field texts are never NULL (JSON null has the text 'null'), so a NULL
    # lookup means the field is absent.  No test below is true for it.
    if chained:
        v = F.when(field == MATCHED_RULES, F.lit("")).otherwise(F.try_element_at(fields, field))
    else:
        v = F.try_element_at(fields, field)
    op = c["op"]
    if semantics == REFERENCE:
        contains = c["text"].contains(v)
        cidr = F.exists(c["prefixes"], lambda p: v.startswith(p))
    elif semantics == STANDARD:
        contains = F.when(c["is_list"], F.exists(c["vals"], lambda x: v.contains(x))).otherwise(
            v.contains(c["text"])
        )
        ip = ipv4_number(v)
        cidr = ip.isNotNull() & F.exists(c["ranges"], lambda r: ip.between(r["lo"], r["hi"]))
    else:
        raise ValueError(f"unknown semantics {semantics!r}")
    test = (
        F.when(op == "eq", v == c["text"])
        .when(op == "in", F.array_contains(c["vals"], v))
        .when(op == "contains", contains)
        .when(op == "cidr", cidr)
        .otherwise(F.lit(False))
    )
    return F.coalesce(test, F.lit(False))


def selection_holds(clauses: Column, fields: Column, chained: bool = False, semantics: str = REFERENCE) -> Column:
    """All clauses hold; a selection without clauses holds for every event."""
    return F.forall(clauses, lambda c: clause_holds(c, fields, chained, semantics))


def rule_fires(r: Column, fields: Column, chained: bool = False, semantics: str = REFERENCE) -> Column:
    """Verdict of packed rule ``r`` under its own condition."""
    def ok(s: Column) -> Column:
        return selection_holds(s, fields, chained, semantics)

    verdict = F.when(r["all"], F.forall(r["sels"], ok)).otherwise(F.exists(r["sels"], ok))
    return F.when(r["negate"], ~verdict).otherwise(verdict)
