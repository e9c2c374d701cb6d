"""A plain-Python statement of rule decoding and detection, used as a test oracle.

It shares no code with the library: JSON is parsed with the standard
library, one message at a time, and rules are walked with ordinary loops.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal

CONDITIONS = ("selection", "not selection", "all of selection_*", "1 of selection_*")


class DuplicateKey(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise DuplicateKey(keys)
    return dict(pairs)


def parse(text):
    """Parsed JSON, or None for NULL, empty, invalid or repeated-key text."""
    if text is None:
        return None
    try:
        return ("ok", json.loads(text, object_pairs_hook=_no_dups, parse_constant=_reject))
    except (ValueError, DuplicateKey):
        return None


def _reject(name):
    raise ValueError(name)


def java_double(x: float) -> str:
    """A double printed the way Java prints it: shortest digits, E notation outside [1e-3, 1e7)."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    sign = "-" if x < 0 else ""
    d = Decimal(repr(abs(x)))
    _, digit_tuple, exp = d.as_tuple()
    sci = len(digit_tuple) + exp - 1
    if 1e-3 <= abs(x) < 1e7:
        plain = format(d, "f")
        return sign + (plain if "." in plain else plain + ".0")
    digits = "".join(map(str, digit_tuple)).rstrip("0") or "0"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{sci}"


def text(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if v is None:
        return "null"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return java_double(v)
    return ""


def json_text(v) -> str:
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return text(v)


def decode_rule(raw):
    """(title, condition, selections, error, detail) of one rule message."""
    p = parse(raw)
    if p is None or not isinstance(p[1], dict):
        return None, None, [], "malformed_json", None
    obj = p[1]
    det = obj.get("detection")
    cond = text(det["condition"]) if isinstance(det, dict) and "condition" in det else None
    sels = []
    if isinstance(det, dict):
        for name, val in det.items():
            if name == "condition":
                continue
            clauses = []
            if isinstance(val, dict):
                for key, cv in val.items():
                    field = key.split("|")[0]
                    modifier = key.split("|")[1] if "|" in key else None
                    if isinstance(cv, list):
                        vals = [text(e) for e in cv]
                    elif isinstance(cv, dict):
                        vals = [text(e) for e in cv.values()]
                    else:
                        vals = []
                    kind = ("string" if isinstance(cv, str) else "array" if isinstance(cv, list)
                            else "object" if isinstance(cv, dict) else "other")
                    clauses.append(dict(key=key, field=field, modifier=modifier, kind=kind, text=text(cv), vals=vals))
            sels.append((name, clauses))
    title = text(obj["title"]) if "title" in obj else None
    error, detail = None, None
    bad_mod = [c["key"] for _, cs in sels for c in cs if c["modifier"] is not None and c["modifier"] not in ("contains", "cidr")]
    bad_cidr = [c["key"] for _, cs in sels for c in cs
                if c["modifier"] == "cidr" and any(v != "" and set(v) == {"/"} for v in c["vals"])]
    if cond not in CONDITIONS:
        error, detail = "unsupported_condition", cond
    elif bad_mod:
        error, detail = "unsupported_modifier", bad_mod[0]
    elif bad_cidr:
        error, detail = "bad_cidr", bad_cidr[0]
    elif "title" not in obj:
        error = "missing_title"
    return title, cond, sels, error, detail


def clause_holds(c, fields) -> bool:
    if c["field"] not in fields:
        return False
    v = fields[c["field"]]
    m = c["modifier"]
    if m is None:
        if c["kind"] == "string":
            return v == c["text"]
        if c["kind"] == "array":
            return v in c["vals"]
        return False
    if m == "contains":
        return v in c["text"]
    if m == "cidr":
        return any(v.startswith(x.split("/")[0]) for x in c["vals"])
    raise ValueError(m)


def selection_holds(clauses, fields) -> bool:
    return all(clause_holds(c, fields) for c in clauses)


def fires(cond, sels, fields) -> bool:
    if cond in ("selection", "not selection"):
        ok = all(selection_holds(cs, fields) for n, cs in sels if n == "selection")
        return ok if cond == "selection" else not ok
    pref = [cs for n, cs in sels if n.startswith("selection_")]
    if cond == "all of selection_*":
        return all(selection_holds(cs, fields) for cs in pref)
    return any(selection_holds(cs, fields) for cs in pref)


def decode_event(raw):
    """(fields, old_matched_rules, error) of one event message."""
    p = parse(raw)
    if p is None:
        return None, None, "malformed_json"
    ev = p[1]
    if not isinstance(ev, dict):
        return None, None, "not_an_object"
    if "matched_rules" in ev and not isinstance(ev["matched_rules"], list):
        return None, None, "bad_matched_rules"
    old = [e if isinstance(e, str) else json_text(e) for e in ev["matched_rules"]] if "matched_rules" in ev else None
    return {k: text(v) for k, v in ev.items()}, old, None


def detect(fields, old, rules):
    """Match records (rule_seq, title, match_no, matched_rules) of one event, in rule order."""
    out = []
    annotation = list(old or [])
    current = dict(fields)
    for seq, title, cond, sels in rules:
        if fires(cond, sels, current):
            annotation += [title, ""]
            out.append((seq, title, len(out) + 1, list(annotation)))
            current["matched_rules"] = ""
    return out
