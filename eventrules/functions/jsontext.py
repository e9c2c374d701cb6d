"""Text and kind of JSON values, as detection compares them.

Every comparison in a rule is between strings.  A JSON value becomes text the
way a tree-model JSON library prints a scalar node:

* a string is itself;
* an integer is its digits;
* a number with a fraction or exponent is the shortest decimal that reads back
  to the same double, with at least one fraction digit and E notation below
  0.001 or from 10^7 (``1.0``, ``1.5``, ``1000.0``, ``1.23456789E7``);
* ``true`` / ``false``;
* JSON ``null`` is the four letters ``null``;
* an object or an array is the empty string.

Values are held as Spark VARIANT, produced once per message by
``try_parse_json``.  The functions here only build Column expressions; they
run inside the JVM and inside whole-stage code generation where Spark allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Where ``parse_in_list`` puts the text's value.
FIRST = "$[0]"


def parse_in_list(text: Column) -> Column:
    """A VARIANT list with the text's JSON value at ``FIRST``; NULL when it isn't JSON or something follows the value.

    The parser stops after the first value. So the text becomes the first element of a list whose second is the text's
    own digest, which no text can hold in the same place. Reading a value out of the list is cheaper than copying it
    into a VARIANT of its own.
    """
    mark = F.md5(text)
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    return F.get(F.filter(F.array(marked), lambda x: F.try_variant_get(x, "$[1]", "string") == mark), F.lit(0))


def parse_whole(text: Column) -> Column:
    """The text's JSON value as a VARIANT; NULL when it isn't JSON or something follows the value."""
    return F.try_variant_get(parse_in_list(text), FIRST, "variant")


def variant_type(x: Column) -> Column:
    """Top-level type name of a VARIANT value, as ``schema_of_variant`` prints it."""
    return F.schema_of_variant(x)


def typed(x: Column) -> Column:
    """``struct(v, t)``: a VARIANT value beside its type name, so the type is computed once."""
    return F.struct(x.alias("v"), variant_type(x).alias("t"))


def nested_type(t: Column) -> Column:
    """True for the type name of a JSON object or array."""
    return t.startswith("OBJECT") | t.startswith("ARRAY")


def is_nested(x: Column) -> Column:
    """True when the VARIANT value is a JSON object or array."""
    return nested_type(variant_type(x))


def kind_of(t: Column) -> Column:
    """Kind of a rule value from its type name: 'string', 'array', 'object' or 'other'."""
    return (
        F.when(t == "STRING", F.lit("string"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("other"))
    )


def text_of(v: Column, t: Column) -> Column:
    """Compared text of VARIANT ``v`` whose type name is ``t`` (see module doc).

    Integer tokens too long for a BIGINT are held as DECIMAL(p, 0) with
    p > 18 and keep their digits; every other DECIMAL or DOUBLE came from a
    number with a fraction or exponent and prints as a double.
    """
    big_integer = t.rlike(r"^DECIMAL\((19|[2-9][0-9]|[1-9][0-9]{2,}),0\)$")
    fractional = t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
    return (
        F.when(t.isin("STRING", "BIGINT", "BOOLEAN"), v.cast("string"))  # most values; ``t`` is worked out anew for each test
        .when(t == "VOID", F.lit("null"))
        .when(nested_type(t), F.lit(""))
        .when(big_integer, v.cast("string"))
        .when(fractional, v.cast("double").cast("string"))
        .otherwise(v.cast("string"))
    )


def typed_text(s: Column) -> Column:
    """``text_of`` for a ``typed`` struct."""
    return text_of(s["v"], s["t"])


def value_text(x: Column) -> Column:
    """Compared text of a VARIANT value (``x`` should be a column or lambda variable)."""
    return text_of(x, variant_type(x))


def element_json_text(x: Column) -> Column:
    """Text of an existing annotation element: strings as is, others as JSON text."""
    return F.when(is_nested(x), F.to_json(x)).otherwise(value_text(x))
