"""Property tests: the column rules against plain Python on generated values."""

from __future__ import annotations

from decimal import ROUND_DOWN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gristmill.functions import scalar
from gristmill.functions.statparse import parse_stat_lines

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

money = st.decimals(min_value=Decimal("-999999.9999"), max_value=Decimal("999999.9999"), places=4,
                    allow_nan=False, allow_infinity=False)
rate = st.decimals(min_value=Decimal("0.0001"), max_value=Decimal("9999.9999"), places=4,
                   allow_nan=False, allow_infinity=False)


@SETTINGS
@given(st.lists(st.tuples(money, rate), min_size=1, max_size=40))
def test_money_divide_is_truncated_quotient(spark, pairs):
    df = spark.createDataFrame(pairs, "a decimal(19,4), r decimal(19,4)")
    got = [r.v for r in df.select(scalar.money_divide("a", "r").alias("v")).collect()]
    want = [(a / r).quantize(Decimal("0.0001"), rounding=ROUND_DOWN) for a, r in pairs]
    assert got == want


text = st.text(alphabet=st.sampled_from(list("ab Ωé中\t\r\n ")), max_size=30)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), text), st.integers(0, 70), st.integers(-1, 70)),
                min_size=1, max_size=40))
def test_statement_slice_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "t string, s int, e int")
    got = [(r.c, r.n) for r in df.select(scalar.statement_slice("t", "s", "e").alias("c"),
                                         scalar.text_length("t").alias("n")).collect()]
    want = []
    for t, s, e in rows:
        if t is None:
            want.append((None, None))
            continue
        length = len(t.rstrip(" "))
        start, end = s // 2, (length if e == -1 else e // 2)
        want.append((t[start:end] if end > start else "", length))
    assert got == want


def _line(values, cut):
    labels = ["Scan count", "logical reads", "physical reads", "read-ahead reads",
              "lob logical reads", "lob physical reads", "lob read-ahead reads"]
    line = "Table 'T1'. " + ", ".join(f"{l} {v}" for l, v in zip(labels, values)) + "."
    return line[:cut]


@SETTINGS
@given(st.lists(st.tuples(st.lists(st.integers(0, 10**9), min_size=7, max_size=7), st.integers(5, 200)),
                min_size=1, max_size=30))
def test_io_line_counters_match_python(spark, cases):
    rows = [(i, _line(values, cut)) for i, (values, cut) in enumerate(cases)]
    parsed = {r.msg_id: r for r in parse_stat_lines(spark.createDataFrame(rows, "msg_id long, line string"),
                                                    keep=("msg_id",)).collect()}
    names = ["scan_count", "logical_reads", "physical_reads", "read_ahead_reads",
             "lob_logical_reads", "lob_physical_reads", "lob_read_ahead_reads"]
    for i, (values, cut) in enumerate(cases):
        full = _line(values, 10**6)
        if "scan count" not in full[:cut].lower():
            assert i not in parsed
            continue
        for name, value, label in zip(names, values, ["Scan count", "logical reads", "physical reads",
                                                      "read-ahead reads", "lob logical reads",
                                                      "lob physical reads", "lob read-ahead reads"]):
            # The counter is complete when the line still holds the character after its digits.
            anchor = (", " if name != "scan_count" else ". ") + f"{label} {value}"
            pos = full.find(anchor)
            complete = pos >= 0 and pos + len(anchor) < cut
            assert parsed[i][name] == (value if complete else None), (full[:cut], name)


piece = st.sampled_from(["Scan", "scan", "SCAN", "count", "Segment", "reads", "CPU", "cpu", "time",
                         "=", "12", "Table 'x'.", ",", " ", "  ", "\t", "\r", "lob"])


@SETTINGS
@given(st.lists(st.lists(piece, max_size=8).map(lambda parts: " ".join(parts)), min_size=1, max_size=40))
def test_line_selection_matches_kind_detection(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "msg_id long, line string")
    selected = {r.msg_id for r in parse_stat_lines(df, keep=("msg_id",)).collect()}
    tagged = {r.msg_id for r in parse_stat_lines(df, keep=("msg_id",), all_lines=True).collect()
              if r.kind is not None}
    assert selected == tagged
