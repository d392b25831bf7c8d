"""Each job against SQL stating its result, run in DuckDB over the sf0.01 tables."""

from __future__ import annotations

import pytest

from gristmill.plans import orders, sales, statements, tables, workload
from tests.oracle import assert_same

# (job, result SQL, whether the row order is part of the result)
CASES = {
    "daily_sales_totals": (sales.daily_sales_totals, sales.DAILY_SALES_TOTALS_SQL, False),
    "monthly_sales_by_name": (sales.monthly_sales_by_name, sales.MONTHLY_SALES_BY_NAME_SQL, False),
    "late_sales_by_month": (sales.late_sales_by_month, sales.LATE_SALES_BY_MONTH_SQL, False),
    "top_sales_by_total": (sales.top_sales_by_total, sales.TOP_SALES_BY_TOTAL_SQL, True),
    "columnar_copy_daily_totals": (sales.columnar_copy_daily_totals, sales.COLUMNAR_COPY_DAILY_TOTALS_SQL, False),
    "order_base_amounts": (orders.order_base_amounts, orders.ORDER_BASE_AMOUNTS_SQL, False),
    "orders_with_rates": (orders.orders_with_rates, orders.ORDERS_WITH_RATES_SQL, False),
    "orders_without_rate": (orders.orders_without_rate, orders.ORDERS_WITHOUT_RATE_SQL, False),
    "converted_total_case": (orders.converted_total_case, orders.CONVERTED_TOTAL_CASE_SQL, False),
    "converted_total_udf": (orders.converted_total_udf, orders.CONVERTED_TOTAL_UDF_SQL, False),
    "converted_daily_totals": (orders.converted_daily_totals, orders.CONVERTED_DAILY_TOTALS_SQL, False),
    "account_sales_totals": (orders.account_sales_totals, orders.ACCOUNT_SALES_TOTALS_SQL, False),
    "top_orders_by_base_amount": (orders.top_orders_by_base_amount, orders.TOP_ORDERS_BY_BASE_AMOUNT_SQL, True),
    "order_ship_day_count": (orders.order_ship_day_count, orders.ORDER_SHIP_DAY_COUNT_SQL, False),
    "order_totals_reconcile": (orders.order_totals_reconcile, orders.ORDER_TOTALS_RECONCILE_SQL, False),
    "product_line_totals": (orders.product_line_totals, orders.PRODUCT_LINE_TOTALS_SQL, False),
    "price_band_lines": (orders.price_band_lines, orders.PRICE_BAND_LINES_SQL, False),
    "price_band_lines_wide": (orders.price_band_lines_wide, orders.PRICE_BAND_LINES_WIDE_SQL, False),
    "staged_order_join_qty40": (orders.staged_order_join_qty40, orders.STAGED_ORDER_JOIN_QTY40_SQL, False),
    "staged_order_join_qty5": (orders.staged_order_join_qty5, orders.STAGED_ORDER_JOIN_QTY5_SQL, False),
    "detail_lines_dedup": (orders.detail_lines_dedup, orders.DETAIL_LINES_DEDUP_SQL, False),
    "orphan_detail_lines": (orders.orphan_detail_lines, orders.ORPHAN_DETAIL_LINES_SQL, False),
    "primary_key_check_details": (orders.primary_key_check_details, orders.PRIMARY_KEY_CHECK_DETAILS_SQL, False),
    "exec_runs_dedup": (workload.exec_runs_dedup, workload.EXEC_RUNS_DEDUP_SQL, False),
    "primary_key_check_runs": (workload.primary_key_check_runs, workload.PRIMARY_KEY_CHECK_RUNS_SQL, False),
    "query_stats_report": (workload.query_stats_report, workload.QUERY_STATS_REPORT_SQL, False),
    "compare_runs_by_level": (workload.compare_runs_by_level, workload.COMPARE_RUNS_BY_LEVEL_SQL, False),
    "spill_rate_by_level": (workload.spill_rate_by_level, workload.SPILL_RATE_BY_LEVEL_SQL, False),
    "grant_waste_by_query": (workload.grant_waste_by_query, workload.GRANT_WASTE_BY_QUERY_SQL, False),
    "query_regressions": (workload.query_regressions, workload.QUERY_REGRESSIONS_SQL, True),
    "daily_run_counts": (workload.daily_run_counts, workload.DAILY_RUN_COUNTS_SQL, False),
    "late_run_report": (workload.late_run_report, workload.LATE_RUN_REPORT_SQL, False),
    "daily_grant_trend": (workload.daily_grant_trend, workload.DAILY_GRANT_TREND_SQL, False),
    "top_statements_by_elapsed": (workload.top_statements_by_elapsed, workload.TOP_STATEMENTS_BY_ELAPSED_SQL, True),
    "runs_with_text": (workload.runs_with_text, workload.RUNS_WITH_TEXT_SQL, False),
    "known_query_ids": (workload.known_query_ids, workload.KNOWN_QUERY_IDS_SQL, False),
    "io_stats_extract": (workload.io_stats_extract, workload.IO_STATS_EXTRACT_SQL, False),
    "run_io_totals": (workload.run_io_totals, workload.RUN_IO_TOTALS_SQL, False),
    "statement_commands": (statements.statement_commands, statements.STATEMENT_COMMANDS_SQL, False),
    "statement_lengths": (statements.statement_lengths, statements.STATEMENT_LENGTHS_SQL, False),
    "statement_object_names": (statements.statement_object_names, statements.STATEMENT_OBJECT_NAMES_SQL, False),
    "statement_text_search": (statements.statement_text_search, statements.STATEMENT_TEXT_SEARCH_SQL, False),
    "statement_text_groups": (statements.statement_text_groups, statements.STATEMENT_TEXT_GROUPS_SQL, False),
    "bulk_customer_report": (orders.bulk_customer_report, orders.BULK_CUSTOMER_REPORT_SQL, False),
    "order_fx_difference": (orders.order_fx_difference, orders.ORDER_FX_DIFFERENCE_SQL, False),
    "object_stats_report": (workload.object_stats_report, workload.OBJECT_STATS_REPORT_SQL, False),
    "daily_totals_by_level": (workload.daily_totals_by_level, workload.DAILY_TOTALS_BY_LEVEL_SQL, False),
    "peak_grant_by_hour": (workload.peak_grant_by_hour, workload.PEAK_GRANT_BY_HOUR_SQL, False),
    "statement_text_normalized": (statements.statement_text_normalized, statements.STATEMENT_TEXT_NORMALIZED_SQL, False),
    "frequent_product_pairs": (orders.frequent_product_pairs, orders.FREQUENT_PRODUCT_PAIRS_SQL, False),
    "order_line_facts_build": (tables.order_line_facts_build, tables.ORDER_LINE_FACTS_SQL, False),
    "table_reads_by_level": (workload.table_reads_by_level, workload.TABLE_READS_BY_LEVEL_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, sf001, name):
    job, sql, ordered = CASES[name]
    assert_same(job(spark, sf001), sql, sf001, ordered=ordered)
