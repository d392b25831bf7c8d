"""Plan shape (pushdown, no Python stages, top-k without a full sort) and result invariance
under different execution settings."""

from __future__ import annotations

from collections import Counter

import pytest
from gristmill.plans import orders, sales, workload
from gristmill.plans.common import runs
from tests.oracle import norm_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_sql_function_is_inlined_without_python(spark, sf001):
    plan = _plan(orders.converted_total_udf(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(sales.top_sales_by_total(spark, sf001))


def test_band_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(orders.price_band_lines(spark, sf001))
    assert "PushedFilters: [IsNotNull(unit_price), GreaterThanOrEqual(unit_price,100.0000)" in plan
    daily = _plan(sales.daily_sales_totals(spark, sf001))
    assert "ReadSchema: struct<sale_date:date,total:decimal(12,2),freight:decimal(12,2)>" in daily


SETTINGS = [
    {"spark.sql.adaptive.enabled": "false"},
    {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"},
    {"spark.sql.shuffle.partitions": "1"},
    {"spark.sql.shuffle.partitions": "13"},
]
JOBS = [orders.order_totals_reconcile, orders.staged_order_join_qty5, workload.query_stats_report,
        workload.grant_status_labels, workload.runs_with_text, sales.daily_sales_totals]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_results_do_not_depend_on_settings(spark, sf001, job):
    expected = Counter(norm_rows(tuple(r) for r in job(spark, sf001).collect()))
    for setting in SETTINGS:
        old = {k: spark.conf.get(k, None) for k in setting}
        try:
            for k, v in setting.items():
                spark.conf.set(k, v)
            got = Counter(norm_rows(tuple(r) for r in job(spark, sf001).collect()))
        finally:
            for k, v in old.items():
                if v is None:
                    spark.conf.unset(k)
                else:
                    spark.conf.set(k, v)
        assert got == expected, setting


def _is_sorted(values, descending=False):
    pairs = list(zip(values, values[1:]))
    return all(a >= b for a, b in pairs) if descending else all(a <= b for a, b in pairs)


def test_ordered_results_keep_their_order(spark, sf001):
    for job in (orders.price_band_lines, orders.price_band_lines_wide):
        assert _is_sorted([r.line_total for r in job(spark, sf001).collect()])
    assert _is_sorted([r.total for r in sales.daily_sales_totals(spark, sf001).collect()], descending=True)
    assert _is_sorted([r.total for r in sales.columnar_copy_daily_totals(spark, sf001).collect()], descending=True)
    assert _is_sorted([r.sub_total_base for r in orders.converted_daily_totals(spark, sf001).collect()],
                      descending=True)
    top = [(r.total, -r.sale_id) for r in sales.top_sales_by_total(spark, sf001).collect()]
    assert _is_sorted(top, descending=True)
