"""Decode event messages into addressable events.

An event is any JSON object; only its top-level keys are addressable, with
exact case, and a key such as ``a.b`` is one literal name.  Each message is
parsed once with ``parse_in_list``; the parsed VARIANT gives both the field
texts that rules compare and the whole document for the JSON output.

Messages that cannot be events keep their row and get an ``error``:

* ``malformed_json``    -- NULL, empty, not JSON, or a key repeated at any level;
* ``not_an_object``     -- valid JSON that is an array or a scalar;
* ``bad_matched_rules`` -- an object whose ``matched_rules`` is not an array.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrules.functions.jsontext import FIRST, element_json_text, is_nested, parse_in_list, value_text

MATCHED_RULES = "matched_rules"

LONG_NUMBER = "^-?[0-9][.][0-9]+E[0-9]{2,}$"

# Columns added by decode_events.
DOC = "doc"                # MAP<STRING, VARIANT>: the whole event, top level split out
FIELDS = "fields"          # MAP<STRING, STRING>: text of every top-level field
OLD_MATCHES = "old_matched_rules"  # ARRAY<STRING>: existing annotation, or NULL
ERROR = "error"


MEMBERS = "map<string,variant>"

# Signs that texts alone don't tell what a member is: one that starts like a list or an object, a number that may be
# beyond a double, or a negative zero.  Most messages have none; looking for plain text is quicker than for a pattern.
UNCLEAR = ('"[', '"{', '"\\u00', "-0.")
LARGE_NUMBER = "[0-9](?:[eE][+]?[0-9]{3}|[0-9]{308})"


def written_texts(value: Column) -> Column:
    """Compared text of every member of the JSON object in ``value``, NULL if its texts don't tell their kind.

    Numbers are read into the form that rules compare, and lists and objects stay JSON text.  That is quicker
    than taking each member out of a VARIANT, which comes with the names of all members every time.
    """
    texts = F.from_json(value, "map<string,string>")
    unclear = reduce(Column.__or__, [value.contains(sign) for sign in UNCLEAR]) | value.rlike(LARGE_NUMBER)
    return F.when(~unclear, F.transform_values(texts, lambda _k, t: F.when(
        t.startswith("{") | t.startswith("["), F.lit("")).otherwise(F.coalesce(t, F.lit("null")))))


def parsed_texts(parsed: Column, value: Column | None, path: str) -> Column:
    """The same for any object at ``path`` of VARIANT ``parsed``, by the kind of each member; NULL if it isn't an object.

    A VARIANT holds integers of more than 38 digits as doubles; their digits are taken from ``value`` if there is one.
    """
    texts = F.transform_values(F.try_variant_get(parsed, path, MEMBERS), lambda _k, x: value_text(x))
    if value is None:
        return texts
    return F.map_zip_with(texts, F.from_json(value, "map<string,string>"), lambda _k, t, raw: F.when(
        t.rlike(LONG_NUMBER) & raw.rlike("^-?[0-9]+$"), raw).otherwise(t))


def decode_variant_events(df: DataFrame, parsed_col: str, value_col: str | None = None, path: str = "$") -> DataFrame:
    """Decode events already parsed into VARIANT column ``parsed_col`` (NULL = malformed), where they are at ``path``.

    ``value_col`` names the text that they were parsed from, if there is one.

    The new columns come from a list of one that is taken apart.  Spark doesn't move filters on them below that step, so
    a message is parsed once, and only after the input was spread over all tasks.  ``doc`` is made above it, for jobs
    that use it.
    """
    parsed, value = F.col(parsed_col), F.col(value_col) if value_col else None
    texts = parsed_texts(parsed, value, path)
    if value_col:
        texts = F.coalesce(written_texts(value), texts)
    out = df.withColumn("_fields", F.when(parsed.isNotNull(), texts))
    annotated = F.map_contains_key("_fields", F.lit(MATCHED_RULES))
    old = F.when(annotated, F.try_variant_get(parsed, f"{path}.{MATCHED_RULES}", "array<variant>"))
    error = (
        F.when(parsed.isNull(), F.lit("malformed_json"))
        .when(F.col("_fields").isNull(), F.lit("not_an_object"))
        .when(annotated & old.isNull(), F.lit("bad_matched_rules"))
    )
    out = out.withColumn("_error", error)
    ok = F.col("_error").isNull()
    decoded = {
        ERROR: F.col("_error"),
        FIELDS: F.when(ok, F.col("_fields")),
        OLD_MATCHES: F.when(ok, F.transform(old, element_json_text)),
        "event_id": F.when(ok, F.try_element_at("_fields", F.lit("id"))),
        "n_fields": F.when(ok, F.size("_fields")),
    }
    kept = [c for c in df.columns if c not in decoded and c != DOC]
    out = out.select(*kept, F.inline_outer(F.array(F.struct(*[c.alias(name) for name, c in decoded.items()]))))
    return out.withColumn(DOC, F.when(F.col(ERROR).isNull(), F.try_variant_get(parsed, path, MEMBERS)))


def decode_json_events(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``doc``, ``fields``, ``old_matched_rules``, ``event_id``, ``n_fields`` and ``error``.

    ``value_col`` holds the event text.  Rows are never dropped here; callers
    split good and bad rows on ``error``.
    """
    parsed = df.withColumn("_parsed", parse_in_list(F.col(value_col)))
    return decode_variant_events(parsed, "_parsed", value_col, FIRST).drop("_parsed")


def ingest_events(event_messages: DataFrame) -> DataFrame:
    """Decoded event table: one row per landed message, re-landed copies kept."""
    return decode_json_events(event_messages, "value")


def good_events(decoded: DataFrame) -> DataFrame:
    """Rows that decoded into events."""
    return decoded.filter(F.col(ERROR).isNull())


def field_text(decoded: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (event, top-level field) with the field's compared text."""
    return good_events(decoded).select(
        *keys, F.explode(FIELDS).alias("field", "text")
    )


def field_values(decoded: DataFrame, keys: list[str]) -> DataFrame:
    """Like ``field_text`` but also flags JSON null and nested values."""
    return good_events(decoded).select(
        *keys,
        F.explode(F.map_entries(F.map_zip_with(FIELDS, DOC, lambda _k, t, x: F.struct(
            t.alias("text"),
            (F.schema_of_variant(x) == "VOID").alias("is_null"),
            is_nested(x).alias("is_nested"),
        )))).alias("e"),
    ).select(*keys, F.col("e.key").alias("field"), "e.value.*")
