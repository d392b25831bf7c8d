"""Edge cases of the scalar rules and operators, on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gristmill.functions import scalar, sqlfuncs
from gristmill.operators import relational, sales
from gristmill.operators.generate import amplify_table, generate_sales
from gristmill.operators.keys import identity_keys


def _one(spark, expr, schema="x int"):
    return spark.createDataFrame([(1,)], schema).select(expr.alias("v")).first()["v"]


def test_inclusive_day_count_and_midnights(spark):
    sqlfuncs.define_inclusive_day_count(spark)
    assert spark.sql("SELECT inclusive_day_count(TIMESTAMP_NTZ'2018-01-01 00:00:00', "
                     "TIMESTAMP_NTZ'2018-12-31 00:00:00')").first()[0] == 365
    late, early = dt.datetime(2018, 1, 1, 23, 59), dt.datetime(2018, 1, 2, 0, 1)
    df = spark.createDataFrame([(late, early)], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(scalar.datediff_days("a", "b").alias("d"), scalar.inclusive_day_count("a", "b").alias("n")).first()
    assert (row.d, row.n) == (1, 2)


def test_money_divide_truncates_and_zero_rate_fails(spark):
    df = spark.createDataFrame([(Decimal("2"), Decimal("3")), (Decimal("-2"), Decimal("3"))],
                               "a decimal(19,4), r decimal(19,4)")
    assert [r.v for r in df.select(scalar.money_divide("a", "r").alias("v")).collect()] == \
        [Decimal("0.6666"), Decimal("-0.6666")]
    zero = spark.createDataFrame([(Decimal("1"), Decimal("0"))], "a decimal(19,4), r decimal(19,4)")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        zero.select(scalar.money_divide("a", "r")).collect()


def test_converted_totals_differ_on_unmatched_rates(spark):
    sqlfuncs.define_to_base_currency(spark)
    rows = [(None, None, Decimal("10")), (1, Decimal("2"), Decimal("10")), (9, None, Decimal("10"))]
    df = spark.createDataFrame(rows, "rate_id long, average_rate decimal(19,4), sub_total decimal(19,4)")
    assert sales.converted_total_case(df).first()[0] == Decimal("15")
    assert sales.converted_total_with_function(df, "to_base_currency").first()[0] == Decimal("25")
    empty = df.where(F.lit(False))
    assert sales.converted_total_case(empty).first()[0] is None
    assert sales.converted_total_with_function(empty, "to_base_currency").first()[0] is None


def test_staged_join_repeats_headers(spark):
    headers = spark.createDataFrame([(1, "a"), (2, "b")], "order_id long, po string")
    staged = spark.createDataFrame([(1,), (1,), (3,), (None,)], "order_id long")
    out = relational.inner_join_staged(headers, staged, "order_id").collect()
    assert sorted((r.order_id, r.po) for r in out) == [(1, "a"), (1, "a")]


def test_outer_apply_keeps_rows_with_empty_result(spark):
    left = spark.createDataFrame([(1,), (2,)], "k long")
    right = spark.createDataFrame([(1, "x")], "k long, v string").alias("t")
    out = relational.outer_apply(left, lambda o: right.where(F.col("t.k") == o("k")).select("t.v"))
    assert sorted((r.k, r.v) for r in out.collect()) == [(1, "x"), (2, None)]


def test_between_is_inclusive_and_exact(spark):
    values = ["99.9999", "100", "110", "110.0001", None]
    df = spark.createDataFrame([(Decimal(v) if v else None,) for v in values], "p decimal(19,4)")
    got = sorted(r.p for r in relational.filter_between(df, "p", 100, 110).collect())
    assert got == [Decimal("100"), Decimal("110")]


def test_statement_slice_and_length(spark):
    df = spark.createDataFrame([("abcdef", 0, -1), ("abcdef", 4, 8), ("ab  ", 0, -1), (None, 0, -1),
                                ("abcdef", 8, 4)], "t string, s int, e int")
    rows = df.select(scalar.statement_slice("t", "s", "e").alias("c"), scalar.text_length("t").alias("n")).collect()
    assert [r.c for r in rows] == ["abcdef", "cd", "ab", None, ""]
    assert rows[2].n == 2 and rows[3].n is None
    tab = spark.createDataFrame([("a\tb\r ",)], "t string").select(scalar.text_length("t")).first()[0]
    assert tab == 4


def test_integer_divide_truncates(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2)], "a long, b long")
    assert [r.v for r in df.select(scalar.integer_divide("a", "b").alias("v")).collect()] == [3, -3]


def test_union_distinct_treats_nulls_as_equal(spark):
    a = spark.createDataFrame([(1, None)], "x long, y string")
    assert relational.union_distinct(a, a).count() == 1


def test_keys_continue_across_appends(spark):
    first = identity_keys(spark.createDataFrame([(i,) for i in (5, 3, 9)], "id long"), ["id"])
    last = max(r.key for r in first.collect())
    second = identity_keys(spark.createDataFrame([(i,) for i in (1, 2)], "id long"), ["id"], start=last + 1)
    assert sorted(r.key for r in first.union(second).collect()) == [1, 2, 3, 4, 5]


def test_generated_sales_are_repeatable_and_in_range(spark):
    as_of = dt.datetime(2026, 6, 30, 12, 0)
    a = generate_sales(spark, 5000, as_of, seed=3)
    b = generate_sales(spark, 5000, as_of, seed=3).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    row = a.agg(F.min("sale_date"), F.max("sale_date"), F.max("total"), F.max("freight"), F.min("total")).first()
    assert row[0] >= (as_of - dt.timedelta(days=1233)).date() and row[1] <= as_of.date()
    assert row[2] < Decimal("891829") and row[3] < Decimal("891") and row[4] >= 0
    assert a.schema["total"].dataType.simpleString() == "decimal(12,2)"


def test_amplify_scales_each_copy_by_one_factor(spark):
    df = spark.createDataFrame([(1, Decimal("10.0000")), (2, Decimal("20.0000"))], "id long, amt decimal(19,4)")
    out = amplify_table(df, 3, "amt", seed=1).collect()
    assert len(out) == 6
    for copy in (1, 2, 3):
        rows = {r.id: r.amt for r in out if r.copy == copy}
        assert abs(rows[2] - 2 * rows[1]) <= Decimal("0.0001") and Decimal("10") <= rows[1] < Decimal("20")


def test_primary_key_check_reports_null_and_repeated(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 3), (2, None)], "a long, b int")
    got = {(r.a, r.b, r.row_count) for r in relational.primary_key_check(df, ["a", "b"]).collect()}
    assert got == {(1, 1, 2), (None, 3, 1), (2, None, 1)}


def test_text_search_pattern_is_literal(spark):
    df = spark.createDataFrame([("WHERE unit_price BETWEEN 1",), ("where unitXprice between",),
                                ("where  unit_price between",), ("where unit_price between -- exec_stats",),
                                (None,)], "text string")
    got = [r.text for r in relational.filter_like(df, "text", "where unit_price between", "exec_stats").collect()]
    assert got == ["WHERE unit_price BETWEEN 1"]


def test_case_when_convert_and_literal_table(spark):
    from gristmill.sources.catalog import literal_table
    df = literal_table(spark, [(1, "2018-01-01"), (5, None)], "n int, d string")
    out = df.select(scalar.case_when([(F.col("n") > 3, "big"), (F.col("n") > 0, F.lit("small"))], "none").alias("c"),
                    scalar.convert_type("d", "date").alias("d")).collect()
    assert [(r.c, str(r.d) if r.d else None) for r in out] == [("small", "2018-01-01"), ("big", None)]


def test_cte_query_names_dataframes(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "x long")
    out = relational.cte_query(spark, "WITH d AS (SELECT DISTINCT x FROM {t}) SELECT count(*) AS n FROM d", t=df)
    assert out.first().n == 2


def test_sorts_by_aggregate_with_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 9), (3, 5), (4, 1)], "k long, total long")
    assert [r.k for r in relational.sort_by_aggregate(df, "total", "k").collect()] == [2, 1, 3, 4]
    assert [r.k for r in relational.sort_bounded(df, F.col("total").desc(), F.col("k")).collect()] == [2, 1, 3, 4]


def test_money_division_is_exact_up_to_the_limits(spark):
    from decimal import Decimal as D
    from gristmill.functions.sqlfuncs import define_to_base_currency
    cases = [("950000000000000", "1", "950000000000000"), ("999999999999999.9999", "1", "999999999999999.9999"),
             ("-999999999999999.9999", "3", "-333333333333333.3333"), ("2", "3", "0.6666"), ("-2", "3", "-0.6666"), ("0.0001", "7", "0")]
    df = spark.createDataFrame([(D(a), D(r), D(q)) for a, r, q in cases], "a decimal(19,4), r decimal(19,4), q decimal(19,4)")
    name = define_to_base_currency(spark)
    for row in df.select("q", scalar.money_divide("a", "r").alias("built"), F.expr(f"{name}(a, r)").alias("sql")).collect():
        assert row.built == row.sql == row.q
    for rate in ("0", "0.0001"):
        too_much = spark.createDataFrame([(D("999999999999999"), D(rate))], "a decimal(19,4), r decimal(19,4)")
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO|REMAINDER_BY_ZERO|OUT_OF_RANGE"):
            too_much.select(scalar.money_divide("a", "r")).collect()


def test_wall_clock_differences_ignore_the_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2026-03-08 01:30:00' AS a, TIMESTAMP_NTZ '2026-03-08 03:30:00.000001' AS b")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select((scalar.wall_micros("b") - scalar.wall_micros("a")).alias("d")).first().d == 7_200_000_001
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_filter_null_both_ways(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x long")
    assert [r.x for r in relational.filter_null(df, "x").collect()] == [None]
    assert sorted(r.x for r in relational.filter_null(df, "x", is_null=False).collect()) == [1, 3]
