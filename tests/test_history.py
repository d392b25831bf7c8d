"""Sessions, stored quantiles, the rank test and change points against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from gristmill.operators.history import change_points, daily_quantiles, merged_quantiles, rank_test
from gristmill.operators.intervals import session_parts, sessions
from gristmill.plans import history
from tests.oracle import assert_same, duck_rows

START = dt.datetime(2024, 2, 28, 22)
MINUTE = 60_000_000


def test_sessions_match_result_sql(spark, sf001):
    assert_same(history.run_sessions(spark, sf001), history.RUN_SESSIONS_SQL, sf001)


def test_sessions_split_after_idle_time_only(spark):
    """Gaps of exactly the idle time, long runs that bridge gaps, equal starts, nulls and a busy id."""
    rng = random.Random(4)
    rows = [(1, 0, 5 * MINUTE), (1, 35 * MINUTE, -9), (1, 65 * MINUTE + 1, 0), (1, 65 * MINUTE + 1, 300 * MINUTE), (1, 390 * MINUTE, None)]
    rows += [(None, 7 * MINUTE, 1), (None, 8 * MINUTE, 1)] + [(2, rng.randrange(20_000) * MINUTE, rng.randrange(60) * MINUTE) for _ in range(600)]
    table = [(s, i % 7, START + dt.timedelta(microseconds=at), took, i, i % 3 == 0) for i, (s, at, took) in enumerate(rows)]
    expected = []
    for session in (1, 2, None):
        latest = None
        for at, took in sorted((at, max(took or 0, 0)) for s, at, took in rows if s == session):
            if latest is None or at > latest + 30 * MINUTE:
                expected.append([session, at, 0])
            expected[-1][2] += 1
            latest = max(latest or 0, at + took)
    runs = spark.createDataFrame(table, "session_id int, query_id long, ts timestamp_ntz, elapsed_us long, granted_kb long, spilled boolean")
    halves = [session_parts(runs.where(F.col("granted_kb") % 2 == half), 30 * MINUTE) for half in (0, 1)]
    for parts in (session_parts(runs, 30 * MINUTE), halves[0].unionByName(halves[1])):
        found = {(r.session_id, r.session_start, r.runs) for r in sessions(parts, 30 * MINUTE).collect()}
        assert found == {(s, START + dt.timedelta(microseconds=at), n) for s, at, n in expected}


def test_weekly_quantiles(spark, sf001):
    _, rows = duck_rows("SELECT query_id, CAST(date_trunc('week', ts) AS DATE), list(elapsed_us ORDER BY elapsed_us) "
                        "FROM (SELECT DISTINCT * FROM exec_runs) GROUP BY 1, 2", sf001)
    exact = {(query, week): values for query, week, values in rows}
    found = history.elapsed_quantiles_by_week(spark, sf001).collect()
    assert len(found) == len(exact)
    for row in found:
        values = exact[row.query_id, row.week_start]
        assert row.runs == len(values)
        for share, value in ((0.5, row.p50_us), (0.95, row.p95_us), (0.99, row.p99_us)):
            _assert_near(values, share, value)


def _assert_near(values: list[int], share: float, value: int) -> None:
    """``value`` is one of the sorted ``values``, at most 1% of them from the asked rank."""
    ranks = [i for i, v in enumerate(values, 1) if v == value]
    assert min(abs(rank - math.ceil(share * len(values))) for rank in ranks) <= math.ceil(len(values) / 100)


def test_quantiles_of_busy_days(spark):
    rows = spark.range(400_000).select(F.lit(1).alias("k"), (F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(F.col("id") % 3)).alias("at"),
                                       F.pmod(F.xxhash64("id"), F.lit(1_000_000)).alias("v"))
    summaries = daily_quantiles(rows, "k", "at", "v")
    assert summaries.agg(F.max(F.octet_length("sketch"))).first()[0] < 60_000
    row = merged_quantiles(summaries, ["k"], {"p": 0.5, "q": 0.99}).first()
    values = sorted(r.v for r in rows.collect())
    _assert_near(values, 0.5, row.p)
    _assert_near(values, 0.99, row.q)


def test_rank_test(spark):
    """Against all pairs; with ties, equal values only, one level only, and values of every size."""
    rng = random.Random(5)
    rows = [(key, rng.choice([140, 150]), int(rng.choice([1, 1.5]) * 10 ** rng.uniform(0, 1 + key))) for key in range(6) for _ in range(150)]
    rows += [(6, level, 5) for level in (140, 150, 150)] + [(7, 140, 1), (8, 140, 1), (8, 150, 0), (8, 150, -3), (8, 130, 9), (8, 150, None)]
    rows += [(9, 140 + 10 * (i > 2000), i) for i in range(4000)]
    found = {r.k: r for r in rank_test(spark.createDataFrame(rows, "k long, level int, v long"), "k", "level", 140, 150, "v").collect()}
    assert set(found) == {0, 1, 2, 3, 4, 5, 6, 8, 9}
    for key, row in found.items():
        a, b = ([v for k, lev, v in rows if (k, lev) == (key, level) and v is not None] for level in (140, 150))
        share = sum((y > x) + (y == x) / 2 for x in a for y in b) / len(a) / len(b)
        size, ties = len(a) + len(b), sum((a + b).count(v) ** 3 - (a + b).count(v) for v in set(a + b)) if key < 9 else 0
        s = math.sqrt(len(a) * len(b) / 12 * (size + 1 - ties / size / (size - 1)))
        z = (share - 0.5) * len(a) * len(b) / s if s else 0
        assert tuple(row)[1:] == pytest.approx((len(a), len(b), share, z, p if (p := math.erfc(abs(z) / 2 ** 0.5)) >= 1e-300 else 0), rel=1e-9)


def test_change_points(spark):
    """Against every way of cutting short histories; a history of equal values has no cut."""
    rng = random.Random(6)
    rows = [(key, day, int(100 * rng.choice([1, 1.1, 1.3]) * (1 + 4 * (day > 4) * (key % 3) + 9 * (day > 7) * (key % 2))))
            for key in range(12) for day in range(10) for _ in range(rng.choice([0, 1, 5]))]
    rows += [(20, day, 7) for day in range(9)] + [(21, 0, 0), (21, 1, -5), (22, 3, 1), (22, 3, 500), (None, 1, 5), (None, 2, None)]
    table = spark.createDataFrame([(k, START + dt.timedelta(days=day), v) for k, day, v in rows], "k long, at timestamp_ntz, v long")
    expected = set()
    for key in range(12):
        days = sorted({day for k, day, _ in rows if k == key})
        logs = [[math.log(v) for k, d, v in rows if (k, d) == (key, day)] for day in days]

        def spread(first, last, logs=logs):
            x = sum(logs[first:last], [])
            return sum((v - sum(x) / len(x)) ** 2 for v in x)

        n = sum(map(len, logs))
        each = 3 * spread(0, len(days)) / n * math.log(n)
        ways = [(0, *cut, len(days)) for size in range(len(days)) for cut in combinations(range(1, len(days)), size)]
        best = min(ways, key=lambda way: sum(map(spread, way, way[1:])) + each * (len(way) - 2))
        for before, at, after in zip(best, best[1:], best[2:]):
            x, y = sum(logs[before:at], []), sum(logs[at:after], [])
            expected.add((key, (START + dt.timedelta(days=days[at])).date(), len(x), len(y), round(math.exp(sum(y) / len(y) - sum(x) / len(x)), 6)))
    found = {(*tuple(r)[:4], round(r.factor, 6)) for r in change_points(table, "k", "at", "v").collect()}
    assert found == expected and len(expected) > 8
