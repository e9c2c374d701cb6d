"""Reports over detection output and over single clauses, counted again from plain detection."""

from collections import Counter, defaultdict
from itertools import combinations

import bruteforce as bf
import pytest
from test_against_bruteforce import _oracle

from eventrules.plans import jobs, reports


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def plain(base):
    """Decoded events with the rules that fire on them, alone and chained, and the valid rules with their rows."""
    rules, valid, events = _oracle(base)
    rows = []
    for row in events:
        fields, old, error = bf.decode_event(row["value"])
        if error is None:
            alone = [seq for seq, _, cond, sels in valid if bf.fires(cond, sels, fields)]
            rows.append((row, fields, alone, [h[0] for h in bf.detect(fields, old, valid)]))
    return rows, {v[0]: v for v in valid}, {seq: row for seq, (row, _) in rules.items()}


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def place(row):
    return row["record_id"], row["kafka_partition"], row["kafka_offset"]


def test_alert_volume(spark, base, plain):
    rows, valid, _ = plain
    hits = [(seq, row) for row, _, _, chained in rows for seq in chained]
    by_rule, by_host = defaultdict(list), defaultdict(list)
    for seq, row in hits:
        by_rule[seq].append(row)
        by_host[row["msg_key"]].append((seq, row))
    distinct = lambda found: len({place(r)[1:] for r in found})
    assert rows_of(reports.rule_hit_counts(spark, base)) == Counter(
        (seq, v[1], len(by_rule[seq]), distinct(by_rule[seq]), len({r["msg_key"] for r in by_rule[seq]} - {None})) for seq, v in valid.items())
    assert rows_of(reports.host_hit_counts(spark, base)) == Counter(
        (host, len(found), distinct(r for _, r in found), len({seq for seq, _ in found})) for host, found in by_host.items())
    assert {r.rule_seq for r in reports.dead_rules(spark, base).collect()} == {seq for seq in valid if not by_rule[seq]}
    assert rows_of(reports.hits_per_event_histogram(spark, base)) == Counter(Counter(len(c) for *_, c in rows).items())


def test_rules_that_fire_together_or_often(spark, base, plain):
    rows, _, messages = plain
    single, pairs = Counter(), Counter()
    for _, _, alone, _ in rows:
        single.update(alone)
        pairs.update(combinations(sorted(alone), 2))
    got = {(r.rule_a, r.rule_b): (r.n_shared, r.n_a, r.n_b) for r in reports.rule_overlap(spark, base).collect()}
    assert got == {(a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    assert {r.rule_seq for r in reports.noisy_rules(spark, base).collect()} == {s for s, n in single.items() if 2 * n >= len(rows)}
    later = Counter((*place(row), seq) for row, _, alone, _ in rows for seq in alone if messages[seq]["kafka_ts"] > row["kafka_ts"])
    assert rows_of(reports.retro_hunt(spark, base).select(*jobs.KEYS, "rule_seq")) == later


def test_single_clauses_and_entries(spark, base, plain):
    rows, valid, _ = plain
    want = defaultdict(Counter)
    kinds = {("string", None): "eq", ("array", None): "in"}
    for row, fields, _, _ in rows:
        for seq, _, _, sels in valid.values():
            for name, clauses in sels:
                want["selection"][(*place(row), seq, name)] += bf.selection_holds(clauses, fields)
                for c in clauses:
                    key = (*place(row), seq, name, c["key"])
                    want["present"][key] += c["field"] in fields
                    want[c["modifier"] or kinds.get((c["kind"], None), "never")][key] += bf.clause_holds(c, fields)
    for kind, job in {"present": jobs.filter_present_job, "eq": jobs.filter_equals_job, "in": jobs.filter_in_list_job,
                      "contains": jobs.filter_contains_job, "cidr": jobs.filter_cidr_job, "selection": jobs.filter_selection_job}.items():
        assert rows_of(job(spark, base)) == +want[kind], kind
