"""Jobs on alerts over time and on analysts' verdicts, against plain loops over made-up rows."""

import datetime as dt
import heapq
import random
from eventrules.plans.reach import blast_radius, earliest_reach
from eventrules.plans.repeats import suppress_repeats

T0 = dt.datetime(2025, 3, 1, 0, 30)


def test_repeats_equal_a_loop(spark):
    rng = random.Random(4)
    alerts = [(rng.choice([1, 2]), i, rng.choice(["busy"] * 6 + ["a", "b ", "B", None]), T0 + dt.timedelta(seconds=rng.randrange(0, 400_000, 300)))
              for i in range(3_000)]
    alerts += [(3, i, "edge", T0 + dt.timedelta(seconds=s)) for i, s in enumerate([0, 0, 3_599, 3_600, 7_199, 7_200, 90_000])]
    want, last = {}, {}
    for seq, record, host, ts in sorted(alerts, key=lambda a: (a[3], a[1])):
        sent = last.get((seq, host))
        if host is None or sent is None or (ts - want[sent][1]).total_seconds() >= 3_600:
            want[seq, record] = [host, ts, 0]
            last[seq, host] = (seq, record)
        else:
            want[sent][2] += 1
    table = spark.createDataFrame(alerts, "rule_seq long, record_id long, msg_key string, kafka_ts timestamp_ntz")
    got = suppress_repeats(table).collect()
    assert len(got) == len(want) and {(r.rule_seq, r.record_id): [r.msg_key, r.kafka_ts, r.n_held] for r in got} == want
    assert suppress_repeats(table.limit(0)).count() == 0


def test_copies_of_an_alert_count_once(spark):
    alerts = [(1, i, host, T0 + dt.timedelta(minutes=i)) for i in (0, 5, 70) for host in ("a", None)]
    table = spark.createDataFrame(alerts * 2, "rule_seq long, record_id long, msg_key string, kafka_ts timestamp_ntz")
    got = sorted((r.msg_key or "", r.record_id, r.n_held) for r in suppress_repeats(table).collect())
    assert got == [("", 0, 0), ("", 5, 0), ("", 70, 0), ("a", 0, 1), ("a", 70, 0)]


def test_reach_equals_a_search_by_time(spark):
    rng = random.Random(8)
    at = lambda: T0 + dt.timedelta(minutes=rng.randrange(500))
    moves = [(f"m{rng.randrange(60)}", f"m{rng.randrange(60)}", at()) for _ in range(150)]
    starts = [("m1", at()), ("m1", at()), ("m2", at())]
    since, waiting = {}, [(ts, machine) for machine, ts in starts]
    heapq.heapify(waiting)
    while waiting:
        ts, machine = heapq.heappop(waiting)
        if machine not in since:
            since[machine] = ts
            for source, target, moved in moves:
                if source == machine and moved >= ts:
                    heapq.heappush(waiting, (moved, target))
    reached = earliest_reach(
        spark.createDataFrame(starts, "machine string, since timestamp_ntz"),
        spark.createDataFrame(moves, "source string, target string, ts timestamp_ntz"))
    assert len(since) > 3 and {r.machine: r.since for r in reached.collect()} == since


def test_blast_radius_starts_at_malicious_events(spark, data_dir):
    rows = blast_radius(spark, str(data_dir / "odd")).collect()
    assert rows and len({r.machine for r in rows}) == len(rows) and any(r.direct for r in rows)
    assert all(r.machine and "." not in r.machine and r.since is not None for r in rows)
