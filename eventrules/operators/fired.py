"""Rules that fire, worked out for a batch of events at once.

A clause is the same question for all events, so it is asked once for each batch: what holds is an array of verdicts,
one for each event, and rules combine such arrays.  Clauses that several rules share are tested once.  The meaning of
clauses and conditions is that of ``predicates``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Row

MATCHED_RULES = b"matched_rules"
#: Most verdicts on clauses, in bytes, that a task holds at once. With more clauses it takes fewer events at a time.
MOST_VERDICTS = 50_000_000

_IPV4 = re.compile(rb"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})")

# Verdicts of a clause, a selection or a rule: one for each event, or one for all of them.
Verdicts = np.ndarray | bool


def all_of(parts: Iterable[Verdicts]) -> Verdicts:
    held: Verdicts = True
    for part in parts:
        if part is False:
            return False
        held = part if held is True else held if part is True else held & part
    return held


def any_of(parts: Iterable[Verdicts]) -> Verdicts:
    held: Verdicts = False
    for part in parts:
        if part is True:
            return True
        held = part if held is False else held if part is False else held | part
    return held


def opposite(held: Verdicts) -> Verdicts:
    return not held if isinstance(held, bool) else ~held


def address(text: bytes) -> int:
    """The number of a dotted IPv4 address, -1 if ``text`` is not one."""
    found = _IPV4.fullmatch(text)
    parts = [int(p) for p in found.groups()] if found else [256]
    return -1 if max(parts) > 255 else reduce(lambda n, p: n << 8 | p, parts)


def holds_for(clause: Row, standard: bool) -> Callable[[pa.Array], np.ndarray]:
    """The test of a packed clause other than equality, as a function of different texts."""
    of_list = [v.encode() for v in clause.vals]
    text = None if clause.text is None else clause.text.encode()

    def each(texts: pa.Array, test: Callable[[bytes], bool]) -> np.ndarray:
        return np.fromiter(map(test, texts.to_pylist()), bool, len(texts))

    def found(test: Callable, texts: pa.Array, patterns: list[bytes]) -> np.ndarray:
        held = np.zeros(len(texts), bool)
        for p in patterns:
            held |= test(texts, p).to_numpy(zero_copy_only=False) if p else True
        return held

    def within_rule(texts: pa.Array) -> np.ndarray:
        held = np.zeros(len(texts), bool)
        if text is not None:
            short = pc.less_equal(pc.binary_length(texts), len(text)).to_numpy(zero_copy_only=False)
            held[short] = each(texts.filter(pa.array(short)), text.__contains__)
        return held

    def in_ranges(texts: pa.Array) -> np.ndarray:
        numbers = np.fromiter(map(address, texts.to_pylist()), np.int64, len(texts))
        return reduce(np.logical_or, [(numbers >= r.lo) & (numbers <= r.hi) for r in clause.ranges], np.zeros(len(texts), bool))

    if clause.op == "cidr":
        prefixes = [p.encode() for p in clause.prefixes]
        return in_ranges if standard else lambda texts: found(pc.starts_with, texts, prefixes)
    if clause.op != "contains":
        return lambda texts: np.zeros(len(texts), bool)
    wanted = of_list if clause.is_list else [] if text is None else [text]
    return (lambda texts: found(pc.match_substring, texts, wanted)) if standard else within_rule


class FieldTests:
    """All clauses on one field, by their numbers."""

    def __init__(self, clauses: list[tuple[int, Row]], standard: bool):
        asked = defaultdict(list)
        for i, c in clauses:
            for text in {c.text} if c.op == "eq" else set(c.vals) if c.op == "in" else ():
                if text is not None:
                    asked[text.encode()].append(i)
        self.texts, self.askers = pa.array(asked, pa.binary()), list(asked.values())
        self.others = [(i, holds_for(c, standard)) for i, c in clauses if c.op not in ("eq", "in", "never")]

    def run(self, texts: pa.Array, rows: np.ndarray, held: dict[int, np.ndarray]) -> None:
        """Sets in ``held`` for each clause the ``rows`` whose text it holds for."""
        if self.askers:
            place = pc.fill_null(pc.index_in(texts, self.texts), -1).to_numpy()
            known = np.flatnonzero(place >= 0)
            known = known[np.argsort(place[known], kind="stable")]
            starts = np.flatnonzero(np.diff(place[known], prepend=-1))
            for same in np.split(known, starts[1:]) if len(known) else ():
                for i in self.askers[place[same[0]]]:
                    held[i][rows[same]] = True
        if self.others:
            coded = texts.dictionary_encode()
            codes = coded.indices.to_numpy()
            for i, test in self.others:
                verdicts = test(coded.dictionary)
                if verdicts.any():
                    held[i][rows[verdicts[codes]]] = True


class BatchRules:
    """Packed rules in order, ready to be judged on batches of events.

    With ``chained``, an event that has a hit carries ``matched_rules`` with text '' for the rules after it.
    """

    def __init__(self, rules: list[Row], standard: bool, chained: bool):
        numbers: dict[tuple, int] = {}
        by_field = defaultdict(list)
        self.rules = []
        for rule in rules:
            sels = []
            for clauses in rule.sels:
                sels.append([])
                for c in clauses:
                    key = (c.field, c.op, c.is_list, c.text, tuple(c.vals))
                    if key not in numbers:
                        numbers[key] = len(numbers)
                        by_field[c.field.encode()].append((numbers[key], c))
                    sels[-1].append(numbers[key])
            self.rules.append((rule, sels))
        self.size, self.chained = len(numbers), chained
        self.fields = {f: FieldTests(clauses, standard) for f, clauses in by_field.items()}
        self.annotated = {i: False for i, _ in by_field.get(MATCHED_RULES, ())}
        found = defaultdict(lambda: np.zeros(1, bool))
        if self.annotated:
            self.fields[MATCHED_RULES].run(pa.array([b""], pa.binary()), np.zeros(1, np.int64), found)
        self.annotated |= {i: True for i in found}

    def clauses(self, events: pa.MapArray) -> dict[int, np.ndarray]:
        """For each clause that holds for some event, its verdicts."""
        held: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(len(events), bool))
        offsets = events.offsets.to_numpy()
        first, n = offsets[0], offsets[-1] - offsets[0]
        rows = np.repeat(np.arange(len(events)), np.diff(offsets))
        names = events.keys.slice(first, n).cast(pa.binary()).dictionary_encode()
        texts = events.items.slice(first, n).cast(pa.binary())
        codes = names.indices.to_numpy()
        for code, name in enumerate(names.dictionary.to_pylist()):
            if name in self.fields:
                own = np.flatnonzero(codes == code)
                self.fields[name].run(texts.take(pa.array(own)), rows[own], held)
        return held

    def fired(self, events: pa.MapArray, hit: np.ndarray, since: np.ndarray | None) -> pa.ListArray:
        """Places, from 1, of the rules that fire on each event, in order.

        ``hit`` tells which events have a hit already.  Given ``since``, rules that arrived later don't count.
        """
        held, hit = self.clauses(events), hit.copy()

        def verdict(rule: Row, sels: list[list[int]], known: Callable[[int], Verdicts]) -> Verdicts:
            parts = (all_of(map(known, s)) for s in sels)
            out = all_of(parts) if rule["all"] else any_of(parts)
            return opposite(out) if rule.negate else out

        def landed(i: int) -> Verdicts:
            return held[i] if i in held else False

        def annotated(i: int) -> Verdicts:
            return self.annotated[i] if i in self.annotated else landed(i)

        found, places = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
        for place, (rule, sels) in enumerate(self.rules, 1):
            out = verdict(rule, sels, landed)
            if self.chained and rule.uses_mr:
                out = np.where(hit, verdict(rule, sels, annotated), out)
            if since is not None:
                out = out & (since >= rule.arrived) if rule.arrived is not None else False
            if out is False:
                continue
            rows = np.arange(len(events)) if out is True else np.flatnonzero(out)
            hit[rows] = True
            found.append(rows)
            places.append(np.full(len(rows), place, np.int32))
        rows = np.concatenate(found)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(events)))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(places)[np.argsort(rows, kind="stable")]))

    def judge(self, batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        """``fired`` for columns of field texts, of whether there is a hit and, if rules' times count, of the events' times."""
        step = max(1, MOST_VERDICTS // max(1, self.size))
        for events, hit, *times in batches:
            hits = hit.to_numpy(zero_copy_only=False)
            since = pc.fill_null(times[0], np.iinfo(np.int64).min).to_numpy() if times else None
            parts = [self.fired(events.slice(i, step), hits[i : i + step], None if since is None else since[i : i + step])
                     for i in range(0, len(events), step)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
