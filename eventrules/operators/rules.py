"""Decode, number and validate detection rules.

A rule message is one JSON object.  Only ``title`` and ``detection`` matter:
``detection.condition`` is one of four fixed conditions and every other entry
of ``detection`` is a named selection, an object of clauses.  A clause key is
``field`` or ``field|modifier`` (only the first modifier counts, so
``a|contains|all`` acts as ``a|contains``); its value is a string, a list or
another JSON value.

The decoded rule table keeps every message, numbered by topic order
(``rule_seq``), with the first reason that refuses it:

``malformed_json``, ``unsupported_condition``, ``unsupported_modifier``,
``bad_cidr`` (a range made only of slashes) or ``missing_title``.

Rules are small, so decoding favours clarity: several passes of
``from_json`` keep keys in document order (which decides the clause reported
for a refused rule), while the parsed VARIANT tells the kind of each value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrules.functions.jsontext import kind_of, parse_whole, typed, typed_text, value_text
from eventrules.functions.numbering import number_rows

# The four conditions a rule may use.
SUPPORTED_CONDITIONS = ("selection", "not selection", "all of selection_*", "1 of selection_*")
# The two field modifiers a clause may use.
SUPPORTED_MODIFIERS = ("contains", "cidr")

_RAW_MAP = "map<string,string>"
_VAR_MAP = "map<string,variant>"


def _children(raw: Column, tv: Column) -> Column:
    """Entries of a JSON object in document order: ``struct(key, raw, tv)``.

    ``raw`` is the object's JSON text (``from_json`` keeps key order), ``tv``
    its ``typed`` VARIANT (which gives each child's kind).
    """
    obj = tv["v"].try_cast(_VAR_MAP)
    return F.coalesce(
        F.transform(
            F.map_entries(F.when(tv["t"].startswith("OBJECT"), F.from_json(raw, _RAW_MAP))),
            lambda e: F.struct(
                e["key"].alias("key"), e["value"].alias("raw"), typed(F.try_element_at(obj, e["key"])).alias("tv")
            ),
        ),
        F.array(),
    )


def _vals(c: Column) -> Column:
    """Text of each list element or object value of a clause value, in order."""
    tv = c["tv"]
    t = tv["t"]
    as_obj = tv["v"].try_cast(_VAR_MAP)
    return (
        F.when(t.startswith("ARRAY"), F.transform(tv["v"].try_cast("array<variant>"), value_text))
        .when(
            t.startswith("OBJECT"),
            F.transform(F.map_keys(F.from_json(c["raw"], _RAW_MAP)), lambda k: value_text(F.try_element_at(as_obj, k))),
        )
        .otherwise(F.array().cast("array<string>"))
    )


def _clause(c: Column) -> Column:
    """A clause from ``struct(key, raw, tv)``: key as written, field, first modifier, value."""
    key = c["key"]
    bar = F.instr(key, "|")
    return F.struct(
        key.alias("clause_key"),
        F.substring_index(key, "|", 1).alias("field"),
        F.when(bar > 0, F.substring_index(F.substr(key, bar + 1), "|", 1)).alias("modifier"),
        kind_of(c["tv"]["t"]).alias("kind"),
        typed_text(c["tv"]).alias("text"),
        _vals(c).alias("vals"),
        F.to_json(c["tv"]["v"]).alias("value_json"),
    )


def _selection(e: Column) -> Column:
    """A detection entry from ``struct(key, raw, tv, children)`` with its clauses."""
    is_obj = e["tv"]["t"].startswith("OBJECT")
    return F.struct(
        e["key"].alias("name"),
        kind_of(e["tv"]["t"]).alias("kind"),
        F.when(is_obj, F.size(e["children"])).otherwise(F.lit(0)).alias("n_clauses"),
        F.transform(e["children"], _clause).alias("clauses"),
    )


def _bad_modifier(c: Column) -> Column:
    return c["modifier"].isNotNull() & ~c["modifier"].isin(*SUPPORTED_MODIFIERS)


def _bad_cidr(c: Column) -> Column:
    return (c["modifier"] == "cidr") & F.exists(c["vals"], lambda v: v.rlike("^/+$"))


def _first_key(sels: Column, bad) -> Column:
    keys = F.flatten(
        F.transform(sels, lambda s: F.transform(F.filter(s["clauses"], bad), lambda c: c["clause_key"]))
    )
    return F.try_element_at(keys, F.lit(1))


def decode_rule_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``title``, ``condition``, ``selections``, ``error`` and ``detail``.

    Built level by level (message, detection, entries, clauses) so that each
    step refers to the previous step's column instead of repeating it.
    """
    v = F.col(value_col)
    out = (
        df.withColumn("_obj", parse_whole(v).try_cast(_VAR_MAP))
        .withColumn("_det", typed(F.try_element_at(F.col("_obj"), F.lit("detection"))))
        .withColumn("_title", typed(F.try_element_at(F.col("_obj"), F.lit("title"))))
        .withColumn(
            "_entries",
            F.filter(
                _children(F.try_element_at(F.from_json(v, _RAW_MAP), F.lit("detection")), F.col("_det")),
                lambda e: e["key"] != "condition",
            ),
        )
        .withColumn(
            "_entries",
            F.transform("_entries", lambda e: F.struct(
                e["key"].alias("key"), e["raw"].alias("raw"), e["tv"].alias("tv"),
                _children(e["raw"], e["tv"]).alias("children"))),
        )
        .withColumn("selections", F.transform("_entries", _selection))
    )
    det_obj = F.col("_det.v").try_cast(_VAR_MAP)
    cond_tv = typed(F.try_element_at(det_obj, F.lit("condition")))
    obj = F.col("_obj")
    out = (
        out.withColumn("_cond", cond_tv)
        .withColumn("title", F.when(obj.isNotNull() & F.col("_title.v").isNotNull(), typed_text(F.col("_title"))))
        .withColumn("condition", F.when(F.col("_cond.v").isNotNull(), typed_text(F.col("_cond"))))
    )
    sels = F.col("selections")
    cond = F.col("condition")
    error = (
        F.when(obj.isNull(), F.lit("malformed_json"))
        .when(cond.isNull() | ~cond.isin(*SUPPORTED_CONDITIONS), F.lit("unsupported_condition"))
        .when(F.exists(sels, lambda s: F.exists(s["clauses"], _bad_modifier)), F.lit("unsupported_modifier"))
        .when(F.exists(sels, lambda s: F.exists(s["clauses"], _bad_cidr)), F.lit("bad_cidr"))
        .when(~F.map_contains_key(obj, F.lit("title")), F.lit("missing_title"))
    )
    out = out.withColumn("error", error)
    err = F.col("error")
    detail = (
        F.when(err == "unsupported_condition", cond)
        .when(err == "unsupported_modifier", _first_key(sels, _bad_modifier))
        .when(err == "bad_cidr", _first_key(sels, _bad_cidr))
    )
    return out.withColumn("detail", detail).drop("_obj", "_det", "_title", "_entries", "_cond")


def ingest_rules(rule_messages: DataFrame) -> DataFrame:
    """The rule table: every rule message, numbered by (partition, offset), with its error.

    ``rule_seq`` is the 1-based rank by topic order, refused rows included, so
    it does not change when the topic is read again.
    """
    numbered = number_rows(rule_messages, "kafka_partition", "kafka_offset", "rule_seq")
    return decode_rule_messages(numbered, "value")


def valid_rules(rules: DataFrame) -> DataFrame:
    """Rules that detection may use."""
    return rules.filter(F.col("error").isNull())


def decode_rules(rules: DataFrame) -> DataFrame:
    """One row per (valid rule, detection entry other than the condition)."""
    return valid_rules(rules).select(
        "rule_seq", F.inline("selections")
    ).select("rule_seq", F.col("name").alias("selection"), "kind", "n_clauses")


def rule_clauses(rules: DataFrame) -> DataFrame:
    """One row per clause of every object selection of every valid rule."""
    sel = valid_rules(rules).select("rule_seq", F.inline("selections"))
    return sel.select(
        "rule_seq", F.col("name").alias("selection"), F.inline("clauses")
    )


def validate_rules(rules: DataFrame) -> DataFrame:
    """Refused rules with their reason and the condition or clause at fault."""
    return rules.filter(F.col("error").isNotNull()).select(
        "rule_seq", F.col("error").alias("reason"), "detail", F.col("value").alias("raw")
    )
