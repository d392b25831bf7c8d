"""Interval sweeps, item pairs, SQL text and published tables against plain versions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from gristmill.functions.sqltext import normalized_statement, statement_template
from gristmill.operators.baskets import frequent_pairs
from gristmill.operators.intervals import peak_by_hour
from gristmill.plans import tables, workload
from gristmill.sources.loads import publish, published
from tests.oracle import assert_same, duck_rows

START = dt.datetime(2024, 2, 28, 22)
HOUR = dt.timedelta(hours=1)


def _peaks(rows: list[tuple]) -> dict:
    held = [(start, start + dt.timedelta(microseconds=length), kb) for start, length, kb in rows if length and length > 0 and kb and kb > 0]
    instants = {at for start, end, _ in held for at in (start, end)}
    out = {}
    for n in range(80):
        hour = START + n * HOUR
        loads = [(-sum(kb for s, e, kb in held if s <= at < e), at, sum(s <= at < e for s, e, _ in held))
                 for at in {hour} | {at for at in instants if hour <= at < hour + HOUR}]
        if max(count for *_, count in loads):
            least, at, _ = min(loads)
            out[hour] = (-least, at, max(count for *_, count in loads))
    return out


def test_peaks_match_a_sweep_by_hand(spark):
    """With long intervals, shared instants, ends at the full hour, empty hours, and a burst in one minute."""
    rng = random.Random(1)
    second = dt.timedelta(seconds=1)
    rows = [(START + rng.randrange(20_000) * second, rng.choice([0, -5, 1, 10_000_000, 1_800_000_000]), rng.choice([0, 1, 500])) for _ in range(150)]
    rows += [(START + 30 * HOUR, 3 * 3_600_000_000, 7), (START + 31 * HOUR, 3_600_000_000, 9), (START + 32 * HOUR, 1, 9), (START, None, 5), (START, 5, None)]
    rows += [(START + 50 * HOUR + dt.timedelta(microseconds=i % 40), 25, 3) for i in range(100)]
    found = peak_by_hour(spark.createDataFrame(rows, "ts timestamp_ntz, us long, kb long"), "ts", "us", "kb").collect()
    assert {r.hour_start: tuple(r)[1:] for r in found} == _peaks(rows)


def test_pairs_of_wide_baskets(spark):
    rng = random.Random(2)
    rows = [(basket, rng.randrange(300)) for basket in range(200) for _ in range(rng.choice([1, 3, 8]))]
    rows += [(basket, item) for basket in range(200, 206) for item in range(250)] * 2 + [(None, 1), (1, None)]
    baskets: dict[int, set] = {}
    for basket, item in rows:
        if basket is not None and item is not None:
            baskets.setdefault(basket, set()).add(item)
    both = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    single = Counter(item for items in baskets.values() for item in items)
    least = 0.029 * len(baskets)
    found = frequent_pairs(spark.createDataFrame(rows, "basket long, item long"), "basket", "item", "0.029").collect()
    assert {tuple(r)[:5] for r in found} == {(a, b, n, single[a], single[b]) for (a, b), n in both.items() if n >= least}
    assert all(r.lift == pytest.approx(r.both * len(baskets) / (r.n_a * r.n_b)) for r in found) and len(found) > 30_000


TEXTS = ["SELECT 'A', N'it''s' FROM [T 1].\"b 2\" WHERE x1 = 10.5 AND y=-3", "select  'a' -- it's 5\r\n from t", "/* 'x' */ SELECT 1.2.3, 5x, 1.5x, @p1, #t2, a$3",
         "SELECT '-- no comment', '/* nor */' /* unclosed 'x", "x = 'unclosed -- 5", "[unclosed 'A' 5", 'a "unclosed \'A\' 5', "", "  \t ", "'a' 'B''' ''", "A'B'c-1-/2",
         "É5 ΟΔΟΣ 'É' 7é 7", "IN (1,2,  3)\t\t\n  ORDER BY 2 \n", "'x  \r\n y  '  ", "'" + "a''" * 20_000 + "' B 1", "x" * 50_000 + " 12 " + "/*" + "*" * 50_000 + "*/ 3"]


def _cut(text: str):
    """The kinds and texts of a statement's tokens, found character by character."""
    at = 0
    while at < len(text):
        for kind, opening, closing in (("comment", "--", "\n"), ("comment", "/*", "*/"), ("name", "[", "]"), ("name", '"', '"')):
            if text.startswith(opening, at):
                end = text.find(closing, at + len(opening))
                end = len(text) if end < 0 else end + len(closing) * (closing != "\n")
                break
        else:
            kind, end = "other", at + 1
            if text[at] == "'":
                kind = "literal"
                while end < len(text) and (text[end] != "'" or text[end:end + 2] == "''"):
                    end += 2 if text[end] == "'" else 1
                end = min(end + 1, len(text))
        yield kind, text[at:end]
        at = end


def _template(text: str) -> str:
    out = ""
    for kind, part in _cut(text):
        if kind == "literal":
            out = re.sub(r"(?<![\w@#$])[Nn]$", "", out) + "\0"
        elif kind == "name":
            out += "".join(chr(ord(c) + 0xE000) if c.isdigit() else c for c in part)       # hides the digits
        else:
            out += " " if kind == "comment" else part
    out = re.sub(r"(?<![^\W]|[@#$])[0-9]+(\.[0-9]+)?(?![^\W]|[@#$])", "\0", out).lower()
    out = "".join(chr(ord(c) - 0xE000) if 0xE000 <= ord(c) < 0xF000 else c for c in out)
    return re.sub(r"[ \t\n\v\f\r]+", " ", out).strip(" ").replace("\0", "?")


def _normalized(text: str) -> str:
    runs = ((literal, "".join(part for _, part in parts)) for literal, parts in groupby(_cut(text), lambda token: token[0] == "literal"))
    out = "".join(part if literal else part.lower() for literal, part in runs)
    return re.sub(r" (?=\n|\Z)", "", re.sub(r"[ \t]+", " ", out.replace("\r\n", "\n")))


def test_statement_texts(spark):
    found = spark.createDataFrame([(t,) for t in [*TEXTS, None]], "text string").select(
        "text", statement_template(F.col("text")).alias("template"), normalized_statement(F.col("text")).alias("normal")).collect()
    for row in found[:-1]:
        assert row.template == _template(row.text)
        assert row.normal == _normalized(row.text)
    assert found[-1].template is None and found[-1].normal is None
    assert found[0].template == 'select ?, ? from [t 1]."b 2" where x1 = ? and y=-?'


def test_family_costs(spark, sf001):
    """Against the run log summed in Python by a template that is cut by hand."""
    texts = {q: None if t is None else _template(t) for q, t in duck_rows(
        "SELECT query_id, substring(text, start_offset // 2 + 1, greatest(CASE WHEN end_offset = -1 THEN length(rtrim(text, ' ')) "
        "ELSE end_offset // 2 END - start_offset // 2, 0)) FROM statement_texts", sf001)[1]}
    families: dict = {}
    for query_id, *sums in duck_rows("""
            SELECT query_id, count(*), count(*) FILTER (WHERE spilled), sum(elapsed_us), sum(cpu_us), sum(logical_reads)
            FROM (SELECT DISTINCT * FROM exec_runs) GROUP BY 1""", sf001)[1]:
        families.setdefault(texts.get(query_id), []).append((query_id, sums))
    expected = {template: (min(q for q, _ in rows), len(rows), *[sum(v for v in column if v is not None) for column in zip(*[s for _, s in rows])])
                for template, rows in families.items()}
    found = workload.statement_family_costs(spark, sf001).collect()
    assert {r.template: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_tables_are_replaced_together(spark, sf0001, scratch, monkeypatch):
    target = f"{scratch}/facts"
    tables.build_order_lines(spark, sf0001, target)
    lines, orphans = tables.order_lines(spark, target)
    assert_same(orphans, "SELECT DISTINCT d.* FROM order_details d ANTI JOIN order_headers h ON h.order_id = d.order_id", sf0001)
    before = lines.count()
    tables.build_order_lines(spark, sf0001, target)
    assert tables.order_lines(spark, target)[0].count() == before == lines.count()     # old readers go on

    from gristmill.sources import loads
    monkeypatch.setattr(loads, "_record_batch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        publish(spark.range(3), target)
    assert published(spark, target).columns[-1] == "part"
