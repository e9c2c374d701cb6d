"""Secrets in texts: known forms, and literals that end up under a sensitive name.

Three patterns find keys by their form. Everything else is found by what it is assigned to: the text is read as source or
configuration, every ``name = value`` (also ``:=``, ``=>`` and ``name: value``, with quotes or without) becomes a pair of
a name and its literals, and constants are followed through later assignments. So in ``a = "..."; db_password = a`` the
first line holds the secret. A literal counts when the most sensitive name that it reaches and its own looks together
score enough.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from math import log2

from pyspark.sql import DataFrame

from eventrules.llm.texts import per_text

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

#: How sensitive a value is that a name with this word holds.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "pass": 0.8, "secret": 1.0, "token": 0.9,
    "apikey": 1.0, "key": 0.7, "credential": 0.9, "credentials": 0.9, "auth": 0.7, "bearer": 0.9, "signature": 0.6,
}
#: Words after which a name holds something about a secret, not the secret.
HARMLESS = {
    "name", "length", "len", "size", "count", "limit", "type", "field", "label", "path", "file", "url", "uri", "id",
    "regex", "pattern", "expiry", "ttl", "hint", "prompt", "public", "index", "column", "map", "code",
}
#: Parts of values that stand for a secret to be filled in.
PLACEHOLDERS = ("example", "changeme", "change_me", "your", "xxxx", "****", "placeholder", "dummy", "${", "{{", "<", "%(")
LEAST_SCORE = 0.5

# A name with the assignment after it. Names are only tried at their start, so long words are read once.
SITE = re.compile(
    r"""(?<![\w$.-])([^\W\d][\w$.-]*+)["'`]?\]?[\x20\t]*+(?::=|=>|=(?![=~])|:(?![:=/]))[\x20\t]*+"""
)
PART = re.compile(
    r'''[rbuf]{0,2}(?:"""(.*?)"""|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`]*+)`)'''
    r"""|([^\s"'`,;#(){}\[\]<>+]++)(?!\()""",
    re.DOTALL,
)
JOINED = re.compile(r"[\x20\t]*+(?:\+|\.\.|&)[\x20\t]*+(?:\\?\n[\x20\t]*+)?")
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Value:
    """What a name holds: literals of its own and values of other names; ``score`` is the highest that reached it."""

    __slots__ = ("literals", "others", "score")

    def __init__(self):
        self.literals: list[tuple[int, int]] = []
        self.others: list[Value] = []
        self.score = 0.0


def name_score(name: str) -> float:
    """How likely a variable or setting of this name holds a secret, from 0 to 1."""
    words = [w.lower() for w in WORDS.findall(name)]
    if not words or words[-1] in HARMLESS or "public" in words:
        return 0.0
    return max(SENSITIVE.get(w, 0.0) for w in words)


def literal_score(literal: str, quoted: bool) -> float:
    """How much a literal looks like a secret, from 0 to 1: by its information, and not when it is a placeholder."""
    literal = literal if quoted else literal.rstrip(".!?")
    low = literal.lower()
    if len(literal) < 6 or low in SENSITIVE or any(p in low for p in PLACEHOLDERS):
        return 0.0
    bits = sum(-n * log2(n / len(literal)) for n in Counter(literal).values())
    letters, digits = any(map(str.isalpha, literal)), any(map(str.isdigit, literal))
    others = not literal.replace(" ", "").isalnum()
    mixed = letters + digits + others > 1 or not (literal.islower() or literal.isupper() or literal.istitle())
    if not (mixed if quoted else letters and digits):  # plain words and plain numbers
        bits /= 3
    return min(1.0, bits / 24)


def sensitive_literals(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that a sensitive name holds, directly or through other names."""
    low = text.lower()
    if not any(word in low for word in SENSITIVE):
        return []
    held: dict[str, Value] = {}
    reached: dict[tuple[int, int], tuple[float, bool]] = {}
    for site in SITE.finditer(text):
        value, at = Value(), site.end()
        quotes = set()
        while part := PART.match(text, at):
            group = part.lastindex
            span = part.span(group)
            known = group == 5 and held.get(part[5].rstrip("."))
            if known:
                value.others.append(known)
            elif span[0] < span[1]:
                value.literals.append(span)
                if group < 5:
                    quotes.add(span)
            joined = JOINED.match(text, part.end())
            if not joined:
                break
            at = joined.end()
        held[site[1]] = value
        score, waiting = name_score(site[1]), [value]
        while score and waiting:  # every value is passed once for each higher score
            one = waiting.pop()
            if one.score < score:
                one.score = score
                waiting += one.others
                for span in one.literals:
                    reached[span] = (score, span in quotes or text[span[0] - 1] in "\"'`")
    return sorted(
        span for span, (score, quoted) in reached.items()
        if score * literal_score(text[slice(*span)], quoted) >= LEAST_SCORE
    )


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans as (kind, start, end) in code points, by start, then in the order of ``KINDS``."""
    low = text.lower()
    found = []
    if any(word in low for word in ("passw", "secret", "token", "api")):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    covered = sorted((start, end) for _, start, end in found)
    at, reach = 0, 0
    for start, end in sensitive_literals(text):
        while at < len(covered) and covered[at][0] <= start:
            reach = max(reach, covered[at][1])
            at += 1
        if end > reach:
            found.append(("literal", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _scanner() -> Callable[[str], tuple]:
    return lambda text: (secret_spans(text),)


def find_secrets(docs: DataFrame, text: str = "text", to: str = "secrets") -> DataFrame:
    """Adds ``to``: a list of ``kind``, ``start`` and ``end`` (exclusive), in code points of the whole text.

    Kinds are ``assign``, ``access`` and ``hex`` for the three forms, and ``literal`` for what only its name gives away;
    literals inside a span of another kind aren't listed again. A constant counts from its assignment on. NULL and empty
    texts have no spans. Repeated rows get equal results; a column that is already called ``to`` is replaced.
    """
    spans = per_text("spans array<struct<kind:string,start:int,end:int>>", _scanner)
    return docs.withColumn(to, spans(text)["spans"])
