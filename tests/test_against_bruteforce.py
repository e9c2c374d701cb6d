"""Library output equals a plain-Python oracle on the landed tables, odd rows included."""

import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from eventrules.plans import jobs

TABLE_SETS = ["sf0.001", "odd"]


def _rows(path):
    return pq.read_table(path).to_pylist()


def _oracle(base):
    rule_rows = sorted(_rows(f"{base}/rule_messages.parquet"), key=lambda r: (r["kafka_partition"], r["kafka_offset"]))
    rules = {}
    for seq, r in enumerate(rule_rows, start=1):
        rules[seq] = (r, bf.decode_rule(r["value"]))
    valid = [(seq, d[0], d[1], d[2]) for seq, (_, d) in rules.items() if d[3] is None]
    events = _rows(f"{base}/event_messages.parquet")
    return rules, valid, events


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request, data_dir):
    base = str(data_dir / request.param)
    return base, _oracle(base)


def test_ingest_rules(spark, tables):
    base, (rules, _, _) = tables
    got = {r.rule_seq: r for r in jobs.ingest_rules_job(spark, base).collect()}
    assert set(got) == set(rules)
    for seq, (row, (title, cond, _, error, _)) in rules.items():
        g = got[seq]
        assert g.record_id == row["record_id"]
        assert (g.error, g.title if error != "malformed_json" else None, g.condition if error != "malformed_json" else None) == (
            error, title if error != "malformed_json" else None, cond if error != "malformed_json" else None
        ), (seq, row["value"])


def test_validate_rules_detail(spark, tables):
    base, (rules, _, _) = tables
    got = {r.rule_seq: (r.reason, r.detail) for r in jobs.validate_rules_job(spark, base).collect()}
    want = {seq: (d[3], d[4]) for seq, (_, d) in rules.items() if d[3] is not None}
    assert got == want


def test_ingest_events(spark, tables):
    base, (_, _, events) = tables
    got = Counter(
        (r.record_id, r.kafka_partition, r.kafka_offset, r.error, r.event_id)
        for r in jobs.ingest_events_job(spark, base).collect()
    )
    want = Counter()
    for e in events:
        fields, _, err = bf.decode_event(e["value"])
        want[(e["record_id"], e["kafka_partition"], e["kafka_offset"], err, fields.get("id") if fields else None)] += 1
    assert got == want


def test_field_text(spark, tables):
    base, (_, _, events) = tables
    got = Counter(tuple(r) for r in jobs.field_text_job(spark, base).collect())
    want = Counter()
    for e in events:
        fields, _, err = bf.decode_event(e["value"])
        for k, v in (fields or {}).items():
            want[(e["record_id"], e["kafka_partition"], e["kafka_offset"], k, v)] += 1
    assert got == want


def test_detect_history(spark, tables):
    base, (_, valid, events) = tables
    got = Counter(
        (r.record_id, r.kafka_partition, r.kafka_offset, r.rule_seq, r.title, r.match_no, tuple(r.matched_rules))
        for r in jobs.detect_history_job(spark, base).collect()
    )
    want = Counter()
    for e in events:
        fields, old, err = bf.decode_event(e["value"])
        if err:
            continue
        for seq, title, n, mr in bf.detect(fields, old, valid):
            want[(e["record_id"], e["kafka_partition"], e["kafka_offset"], seq, title, n, tuple(mr))] += 1
    assert got == want


def test_match_pairs_and_chaining(spark, tables):
    base, (_, valid, events) = tables
    pairs = Counter((r.record_id, r.kafka_offset, r.rule_seq) for r in jobs.match_pairs_job(spark, base).collect())
    want = Counter()
    for e in events:
        fields, _, err = bf.decode_event(e["value"])
        if err:
            continue
        for seq, _, cond, sels in valid:
            if bf.fires(cond, sels, fields):
                want[(e["record_id"], e["kafka_offset"], seq)] += 1
    assert pairs == want


def test_rule_hits_hourly(spark, tables):
    from eventrules.plans import reports

    base, (_, valid, events) = tables
    hourly = reports.rule_hits_hourly(spark, base).collect()
    got = {(r.rule_seq, r.msg_key, r.hour): r.n_hits for r in hourly}
    want = Counter()
    for e in events:
        fields, old, err = bf.decode_event(e["value"])
        if err:
            continue
        hour = e["kafka_ts"].replace(minute=0, second=0, microsecond=0)
        for seq, _, _, _ in bf.detect(fields, old, valid):
            want[(seq, e["msg_key"], hour)] += 1
    assert got == dict(want)
    daily = Counter()
    for (seq, _, hour), n in got.items():
        daily[(seq, hour.date())] += n
    assert dict(daily) == {(r.rule_seq, r.day): r.n_hits for r in reports.rule_hits_daily(spark, base).collect()}


def _annotated(event, detected):
    """The event as the match output holds it: old annotation elements as they were, then the new titles."""
    old = event.get("matched_rules", [])
    return {**event, "matched_rules": old + detected[len(old):]}


def _written(events, valid):
    """(record_id, match_no, annotated event) of every hit."""
    for e in events:
        fields, old, err = bf.decode_event(e["value"])
        if not err:
            for _, _, n, mr in bf.detect(fields, old, valid):
                yield e["record_id"], n, json.dumps(_annotated(bf.parse(e["value"])[1], mr), sort_keys=True)


def test_match_json(spark, tables):
    base, (_, valid, events) = tables
    got = Counter(
        (r.record_id, r.match_no, json.dumps(bf.parse(r.value)[1], sort_keys=True))
        for r in jobs.export_match_json_job(spark, base).collect()
    )
    assert got == Counter(_written(events, valid))


def test_second_pass_reads_numbers_as_written(spark, data_dir, tmp_path):
    base = data_dir / "sf0.001"
    landed = pq.read_table(base / "event_messages.parquet")
    texts = [v or "" for v in landed["value"].to_pylist()]
    chosen = [i for i, v in enumerate(texts) if re.search(r'"duration"\s*:\s*1\.0\b', v)][:6]
    assert chosen
    chosen += [i for i, v in enumerate(texts) if "matched_rules" in v][:4]
    pq.write_table(landed.take(chosen), tmp_path / "event_messages.parquet")
    pq.write_table(pq.read_table(base / "rule_messages.parquet"), tmp_path / "rule_messages.parquet")
    _, valid, events = _oracle(tmp_path)
    want = Counter()
    for record_id, n, text in _written(events, valid):
        for seq, title, m, mr in bf.detect(*bf.decode_event(text)[:2], valid):
            want[(record_id, n, seq, title, m, tuple(mr))] += 1
    rows = jobs.refeed_matches_job(spark, str(tmp_path)).collect()
    assert want and Counter((*r[:5], tuple(r.matched_rules)) for r in rows) == want
