"""Jobs over order headers, order lines and currency rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gristmill.functions.scalar import money_divide, trim_blanks
from gristmill.functions.sqlfuncs import define_inclusive_day_count, define_to_base_currency
from gristmill.operators.baskets import frequent_pairs
from gristmill.operators.relational import (filter_between, filter_null, inner_join_staged, primary_key_check,
                                            sort_ascending, sort_bounded, stage_table, top_k, with_staged)
from gristmill.operators.sales import (base_amount, converted_total_case as total_case,
                                       converted_total_with_function, with_rates)
from gristmill.plans.common import load

DETAIL_COLUMNS = ["detail_id", "order_id", "line_no", "product_id", "qty", "unit_price",
                  "unit_price_discount", "line_total", "carrier_tracking", "modified_at"]

# Base amount in DuckDB: cut division done in scaled integers, since DuckDB divides decimals
# as doubles. ``h`` is the order header and ``r`` its (left-joined) rate.
DUCK_BASE_AMOUNT = (
    "CASE WHEN r.average_rate IS NULL THEN h.sub_total ELSE CAST(CAST("
    "(CAST(h.sub_total * 10000 AS HUGEINT) * 10000) // CAST(r.average_rate * 10000 AS HUGEINT)"
    " AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(19,4)) END")


def _orders_with_base(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    headers = load(spark, root, "order_headers", "order_id", "rate_id", "sub_total", *extra)
    rates = load(spark, root, "currency_rates", "rate_id", "average_rate")
    return with_rates(headers, rates).withColumn("sub_total_base", base_amount())


def order_base_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Every order's sub-total in base currency."""
    return _orders_with_base(spark, root).select("order_id", "rate_id", "sub_total", "sub_total_base")


ORDER_BASE_AMOUNTS_SQL = f"""
SELECT h.order_id, h.rate_id, h.sub_total, {DUCK_BASE_AMOUNT} AS sub_total_base
FROM order_headers h LEFT JOIN currency_rates r ON h.rate_id = r.rate_id
"""


def orders_with_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every order with its average rate, null when it has none."""
    headers = load(spark, root, "order_headers", "order_id", "rate_id", "sub_total")
    rates = load(spark, root, "currency_rates", "rate_id", "average_rate")
    return with_rates(headers, rates).select("order_id", "rate_id", "average_rate", "sub_total")


ORDERS_WITH_RATES_SQL = """
SELECT h.order_id, h.rate_id, r.average_rate, h.sub_total
FROM order_headers h LEFT JOIN currency_rates r ON h.rate_id = r.rate_id
"""


def orders_without_rate(spark: SparkSession, root: str) -> DataFrame:
    """Orders naming a rate id that has no rate (null rate ids are not listed)."""
    headers = load(spark, root, "order_headers", "order_id", "rate_id", "sub_total")
    rates = load(spark, root, "currency_rates", "rate_id")
    return filter_null(headers, "rate_id", is_null=False).join(rates, on="rate_id", how="left_anti") \
        .select("order_id", "rate_id", "sub_total")


ORDERS_WITHOUT_RATE_SQL = """
SELECT h.order_id, h.rate_id, h.sub_total FROM order_headers h
WHERE h.rate_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM currency_rates r WHERE r.rate_id = h.rate_id)
"""


def converted_total_case(spark: SparkSession, root: str) -> DataFrame:
    """Grand total in base currency, converting when the order has a rate id."""
    headers = load(spark, root, "order_headers", "rate_id", "sub_total")
    rates = load(spark, root, "currency_rates", "rate_id", "average_rate")
    return total_case(with_rates(headers, rates))


CONVERTED_TOTAL_CASE_SQL = f"""
SELECT CAST(SUM(CASE WHEN h.rate_id IS NULL THEN h.sub_total
                     WHEN r.average_rate IS NULL THEN NULL ELSE {DUCK_BASE_AMOUNT} END)
            AS DECIMAL(29,4)) AS sub_total_base
FROM order_headers h LEFT JOIN currency_rates r ON h.rate_id = r.rate_id
"""


def converted_total_udf(spark: SparkSession, root: str) -> DataFrame:
    """Grand total in base currency through the reusable ``to_base_currency`` SQL function."""
    headers = load(spark, root, "order_headers", "rate_id", "sub_total")
    rates = load(spark, root, "currency_rates", "rate_id", "average_rate")
    name = define_to_base_currency(spark)
    return converted_total_with_function(with_rates(headers, rates), name)


CONVERTED_TOTAL_UDF_SQL = f"""
SELECT CAST(SUM({DUCK_BASE_AMOUNT}) AS DECIMAL(29,4)) AS sub_total_base
FROM order_headers h LEFT JOIN currency_rates r ON h.rate_id = r.rate_id
"""


def converted_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders and base-currency sub-total per order day, largest total first."""
    orders = _orders_with_base(spark, root, "order_date")
    per_day = (orders.groupBy(F.to_date("order_date").alias("order_day"))
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.sum("sub_total_base").cast("decimal(29,4)").alias("sub_total_base")))
    # One row per calendar day: a bounded result, ordered in one partition.
    return sort_bounded(per_day, F.col("sub_total_base").desc())


CONVERTED_DAILY_TOTALS_SQL = f"""
SELECT CAST(h.order_date AS DATE) AS order_day, COUNT(*) AS orders,
       CAST(SUM({DUCK_BASE_AMOUNT}) AS DECIMAL(29,4)) AS sub_total_base
FROM order_headers h LEFT JOIN currency_rates r ON h.rate_id = r.rate_id
GROUP BY 1 ORDER BY sub_total_base DESC
"""


def account_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders and base-currency sub-total per account, blanks around the account trimmed.

    A few accounts hold a large share of the orders; the partial aggregate folds them on the
    map side, so the shuffle moves one row per account per task.
    """
    orders = _orders_with_base(spark, root, "account_number")
    return (orders.groupBy(trim_blanks("account_number").alias("account_number"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("sub_total_base").cast("decimal(29,4)").alias("sub_total_base")))


ACCOUNT_SALES_TOTALS_SQL = f"""
SELECT regexp_replace(h.account_number, '^[ \\t]+|[ \\t]+$', '', 'g') AS account_number,
       COUNT(*) AS orders, CAST(SUM({DUCK_BASE_AMOUNT}) AS DECIMAL(29,4)) AS sub_total_base
FROM order_headers h LEFT JOIN currency_rates r ON h.rate_id = r.rate_id
GROUP BY 1
"""


def top_orders_by_base_amount(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` orders with the largest base-currency sub-total, ties by order id."""
    return top_k(order_base_amounts(spark, root), k, "sub_total_base", ["order_id"])


TOP_ORDERS_BY_BASE_AMOUNT_SQL = f"""
SELECT h.order_id, h.rate_id, h.sub_total, {DUCK_BASE_AMOUNT} AS sub_total_base
FROM order_headers h LEFT JOIN currency_rates r ON h.rate_id = r.rate_id
ORDER BY sub_total_base DESC, h.order_id ASC LIMIT 100
"""


def order_ship_day_count(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days from order to shipment, both ends counted, via the SQL function."""
    name = define_inclusive_day_count(spark)
    headers = load(spark, root, "order_headers", "order_id", "order_date", "ship_date")
    return headers.select("order_id", F.call_function(name, F.col("order_date"), F.col("ship_date"))
                          .alias("ship_days"))


ORDER_SHIP_DAY_COUNT_SQL = """
SELECT order_id, CAST(date_diff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE)) + 1 AS INT)
       AS ship_days
FROM order_headers
"""


def _unique_lines(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Order lines with re-sent copies collapsed: rows sharing a detail_id are exact copies, so
    one row per detail_id is exact, and the shuffle carries only the projected columns."""
    wanted = list(dict.fromkeys(["detail_id", *columns]))
    return load(spark, root, "order_details", *wanted).dropDuplicates(["detail_id"])


def order_totals_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose header sub-total differs from the sum of their (de-duplicated) lines."""
    lines = (_unique_lines(spark, root, "order_id", "line_total").groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum("line_total").cast("decimal(29,4)").alias("lines_total")))
    headers = load(spark, root, "order_headers", "order_id", "sub_total")
    joined = headers.join(lines, on="order_id", how="left")
    return (joined.where(F.col("lines_total").isNull() | (F.col("lines_total") != F.col("sub_total")))
            .select("order_id", "sub_total", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    "lines_total",
                    (F.col("sub_total") - F.col("lines_total")).cast("decimal(30,4)").alias("diff")))


ORDER_TOTALS_RECONCILE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details),
per_order AS (SELECT order_id, COUNT(*) AS lines, SUM(line_total) AS lines_total
              FROM lines GROUP BY order_id)
SELECT h.order_id, h.sub_total, CAST(COALESCE(p.lines, 0) AS BIGINT) AS lines,
       CAST(p.lines_total AS DECIMAL(29,4)) AS lines_total,
       CAST(h.sub_total - p.lines_total AS DECIMAL(30,4)) AS diff
FROM order_headers h LEFT JOIN per_order p ON h.order_id = p.order_id
WHERE p.lines_total IS NULL OR p.lines_total <> h.sub_total
"""


def product_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, distinct orders, quantity and line total per product.

    The distinct-order count is planned in two aggregation steps, first keyed on
    (product, order), so a very popular product is spread over many tasks before its final
    per-product merge.
    """
    lines = _unique_lines(spark, root, "product_id", "order_id", "qty", "line_total")
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"),
        F.sum("qty").cast("bigint").alias("qty"),
        F.sum("line_total").cast("decimal(29,4)").alias("line_total"))


PRODUCT_LINE_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details)
SELECT product_id, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(qty) AS BIGINT) AS qty, CAST(SUM(line_total) AS DECIMAL(29,4)) AS line_total
FROM lines GROUP BY product_id
"""


def price_band(spark: SparkSession, root: str, lo, hi) -> DataFrame:
    """Order lines with ``lo <= unit_price <= hi`` (repeats kept), sorted by line total."""
    details = load(spark, root, "order_details")
    return sort_ascending(filter_between(details, "unit_price", lo, hi), "line_total", "detail_id")


def price_band_lines(spark: SparkSession, root: str) -> DataFrame:
    """The narrow band: unit price 100 to 110."""
    return price_band(spark, root, 100, 110)


def price_band_lines_wide(spark: SparkSession, root: str) -> DataFrame:
    """The wide band, unit price 100 to 12,600: a large sort that spills rather than fails."""
    return price_band(spark, root, 100, 12600)


PRICE_BAND_LINES_SQL = f"""
SELECT {', '.join(DETAIL_COLUMNS)} FROM order_details
WHERE unit_price BETWEEN 100 AND 110 ORDER BY line_total
"""

PRICE_BAND_LINES_WIDE_SQL = f"""
SELECT {', '.join(DETAIL_COLUMNS)} FROM order_details
WHERE unit_price BETWEEN 100 AND 12600 ORDER BY line_total
"""

STAGED_IDS = T.StructType([T.StructField("order_id", T.LongType(), True)])


def staged_order_join(spark: SparkSession, root: str, min_qty: int) -> DataFrame:
    """Stage the order id of every line with ``qty > min_qty`` (repeats kept), then return the
    matching headers, one row per staged id."""
    details = load(spark, root, "order_details", "order_id", "qty")
    staged = stage_table(details.where(F.col("qty") > F.lit(min_qty)), STAGED_IDS)
    headers = load(spark, root, "order_headers", "order_id", "order_date", "po_number",
                   "account_number", "sub_total")
    return inner_join_staged(headers, staged, "order_id") \
        .select("order_id", "order_date", "po_number", "account_number", "sub_total")


def staged_order_join_qty40(spark: SparkSession, root: str) -> DataFrame:
    return staged_order_join(spark, root, 40)


def staged_order_join_qty5(spark: SparkSession, root: str) -> DataFrame:
    return staged_order_join(spark, root, 5)


STAGED_ORDER_JOIN_QTY40_SQL = """
SELECT h.order_id, h.order_date, h.po_number, h.account_number, h.sub_total
FROM (SELECT order_id FROM order_details WHERE qty > 40) s JOIN order_headers h ON h.order_id = s.order_id
"""

STAGED_ORDER_JOIN_QTY5_SQL = STAGED_ORDER_JOIN_QTY40_SQL.replace("qty > 40", "qty > 5")


def detail_lines_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with exact re-sent copies collapsed to one."""
    return load(spark, root, "order_details").distinct()


DETAIL_LINES_DEDUP_SQL = "SELECT DISTINCT * FROM order_details"


def orphan_detail_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order lines whose order id is null or has no header.

    The anti join runs first so only orphans reach the de-duplicating shuffle.
    """
    details = load(spark, root, "order_details", "detail_id", "order_id", "line_no", "qty", "line_total")
    headers = load(spark, root, "order_headers", "order_id")
    return details.join(headers, on="order_id", how="left_anti").dropDuplicates(["detail_id"]) \
        .select("detail_id", "order_id", "line_no", "qty", "line_total")


ORPHAN_DETAIL_LINES_SQL = """
SELECT DISTINCT d.detail_id, d.order_id, d.line_no, d.qty, d.line_total FROM order_details d
WHERE d.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = d.order_id)
"""


def primary_key_check_details(spark: SparkSession, root: str) -> DataFrame:
    """Order-line keys (order id, line number) that are null or repeated, with row counts."""
    details = load(spark, root, "order_details", "order_id", "line_no")
    return primary_key_check(details, ["order_id", "line_no"])


PRIMARY_KEY_CHECK_DETAILS_SQL = """
SELECT order_id, line_no, COUNT(*) AS row_count FROM order_details GROUP BY order_id, line_no
HAVING COUNT(*) > 1 OR order_id IS NULL OR line_no IS NULL
"""


def approx_distinct_accounts_by_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Orders and an estimate of distinct accounts per month (HyperLogLog++).

    Each task keeps a fixed-size sketch per month, so memory and shuffle stay constant however
    many accounts there are; ``rsd`` is the relative standard deviation of the estimate.
    """
    headers = load(spark, root, "order_headers", "order_date", "account_number")
    return (headers.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month_id"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct(trim_blanks("account_number"), rsd).alias("accounts")))


def bulk_customer_report(spark: SparkSession, root: str, min_qty: int = 40) -> DataFrame:
    """Customers who order in bulk, and how much of those orders the bulk lines make up.

    The ids of orders with a line of more than ``min_qty`` pieces are staged once; headers and
    lines are both cut down to them.
    """
    lines = load(spark, root, "order_details", "detail_id", "order_id", "qty", "line_total").dropDuplicates(["detail_id"])
    headers = load(spark, root, "order_headers", "order_id", "customer_id")
    bulk = F.col("qty") > min_qty

    def report(ids: DataFrame) -> DataFrame:
        per_order = lines.join(ids, "order_id", "left_semi").groupBy("order_id").agg(
            F.count(F.when(bulk, True)).alias("bulk_lines"), F.sum(F.when(bulk, F.col("line_total"))).alias("bulk_total"),
            F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("lines_total"))
        totals = [F.sum(c).cast("decimal(29,4)").alias(c) for c in ["bulk_total", "lines_total"]]
        return (headers.join(ids, "order_id", "left_semi").join(per_order, "order_id").groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("bulk_orders"), F.sum("bulk_lines").alias("bulk_lines"), F.sum("lines").alias("lines"), *totals)
                .select("customer_id", "bulk_orders", "bulk_lines", "bulk_total", "lines", "lines_total"))

    return with_staged(lines.where(bulk).select("order_id").distinct(), STAGED_IDS, report)


BULK_CUSTOMER_REPORT_SQL = """
WITH d AS (SELECT DISTINCT detail_id, order_id, qty, line_total FROM order_details),
ids AS (SELECT DISTINCT order_id FROM d WHERE qty > 40)
SELECT h.customer_id, COUNT(DISTINCT h.order_id) AS bulk_orders, COUNT(*) FILTER (WHERE d.qty > 40) AS bulk_lines,
       CAST(SUM(d.line_total) FILTER (WHERE d.qty > 40) AS DECIMAL(29,4)) AS bulk_total, COUNT(*) AS lines,
       CAST(SUM(d.line_total) AS DECIMAL(29,4)) AS lines_total
FROM order_headers h JOIN ids ON ids.order_id = h.order_id JOIN d ON d.order_id = h.order_id GROUP BY h.customer_id
"""


def order_fx_difference(spark: SparkSession, root: str) -> DataFrame:
    """Gain or loss on shipped foreign-currency orders between their own rate and the rate when they shipped.

    The rate when an order shipped is its currency's latest on or before that day. Each rate holds
    until the currency's next one, so the search is an equi-join on currency with a range of days.
    """
    rates = load(spark, root, "currency_rates", "rate_id", "rate_date", "to_code", "average_rate")
    headers = load(spark, root, "order_headers", "order_id", "rate_id", "sub_total", "ship_date").where("ship_date IS NOT NULL")
    orders = headers.join(rates.select("rate_id", F.col("to_code").alias("currency"), F.col("average_rate").alias("order_rate")), "rate_id")
    periods = (rates.groupBy("to_code", "rate_date").agg(F.max_by("average_rate", "rate_id").alias("ship_rate"))
               .withColumn("until", F.lead("rate_date").over(Window.partitionBy("to_code").orderBy("rate_date"))))
    day = F.to_date("ship_date")
    holds = ((F.col("currency") == F.col("to_code")) & (day >= F.col("rate_date"))
             & (F.col("until").isNull() | (day < F.col("until"))))
    return (orders.join(periods, holds, "left")
            .withColumn("base_at_order", money_divide("sub_total", "order_rate"))
            .withColumn("base_at_ship", F.when(F.col("ship_rate").isNotNull(), money_divide("sub_total", "ship_rate")))
            .select("order_id", "currency", "order_rate", "ship_rate", "base_at_order", "base_at_ship",
                    (F.col("base_at_ship") - F.col("base_at_order")).alias("difference")))


ORDER_FX_DIFFERENCE_SQL = """
WITH o AS (SELECT h.order_id, r.to_code AS currency, r.average_rate AS order_rate, h.sub_total,
                  (SELECT s.average_rate FROM currency_rates s WHERE s.to_code = r.to_code AND s.rate_date <= CAST(h.ship_date AS DATE)
                   ORDER BY s.rate_date DESC, s.rate_id DESC LIMIT 1) AS ship_rate
           FROM order_headers h JOIN currency_rates r ON r.rate_id = h.rate_id WHERE h.ship_date IS NOT NULL),
b AS (SELECT order_id, currency, order_rate, ship_rate,
             CAST(CAST((CAST(sub_total * 10000 AS HUGEINT) * 10000) // CAST(order_rate * 10000 AS HUGEINT) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(19,4)) AS base_at_order,
             CAST(CAST((CAST(sub_total * 10000 AS HUGEINT) * 10000) // CAST(ship_rate * 10000 AS HUGEINT) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(19,4)) AS base_at_ship
      FROM o)
SELECT *, CAST(base_at_ship - base_at_order AS DECIMAL(20,4)) AS difference FROM b
"""


def frequent_product_pairs(spark: SparkSession, root: str, min_share: str = "0.001") -> DataFrame:
    """Products that are often in the same order, and how much more often than by chance."""
    lines = load(spark, root, "order_details", "order_id", "product_id")
    return frequent_pairs(lines, "order_id", "product_id", min_share).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("both").alias("orders_both"),
        F.col("n_a").alias("orders_a"), F.col("n_b").alias("orders_b"), "lift")


FREQUENT_PRODUCT_PAIRS_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_details),
total AS (SELECT count(DISTINCT order_id) AS n FROM held),
counts AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_both AS DOUBLE) * total.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b, total
WHERE 1000 * orders_both >= total.n
"""
