"""Reports with a plain SQL statement equal that statement run by DuckDB on the landed table."""

from collections import Counter

import duckdb
import pytest

from eventrules.plans import reports

TABLE_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def base(request, data_dir):
    return str(data_dir / request.param)


def _duck(base, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW event_messages AS SELECT * FROM read_parquet('{base}/event_messages.parquet')")
    return con.execute(sql).fetchall()


def test_redelivered_events_sql(spark, base):
    got = Counter(tuple(r) for r in reports.redelivered_events(spark, base).collect())
    want = Counter(tuple(r) for r in _duck(base, reports.REDELIVERED_EVENTS_SQL))
    assert got == want
    assert got


def test_heavy_hosts_sql(spark, base):
    got = {r.msg_key: r.est_share for r in reports.approx_heavy_hosts(spark, base).collect()}
    want = dict(_duck(base, reports.HEAVY_HOSTS_SQL))
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12)
