"""Jobs over the day-sales book (``sale_records``).

Each job takes a session and the folder holding the tables and returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over views named like the tables; the
tests run them in DuckDB to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions.scalar import random_uniform
from gristmill.functions.sqlfuncs import define_months_table
from gristmill.operators.relational import cte_query, filter_null, sort_bounded, top_k
from gristmill.operators.sales import daily_totals
from gristmill.plans.common import load
from gristmill.sources.layout import columnar_copy


def daily_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total and freight per sale date, largest total first (null dates form one row).

    The sums are partial aggregates per task, merged in parallel; the result has one row per
    calendar day, so it is ordered in a single partition.
    """
    sales = load(spark, root, "sale_records", "sale_date", "total", "freight")
    return sort_bounded(daily_totals(sales, "sale_date", "total", "freight"), F.col("total").desc())


DAILY_SALES_TOTALS_SQL = """
SELECT sale_date, CAST(SUM(total) AS DECIMAL(22,2)) AS total,
       CAST(SUM(freight) AS DECIMAL(22,2)) AS freight
FROM sale_records GROUP BY sale_date ORDER BY total DESC
"""


def columnar_copy_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals answered from a narrow three-column copy of the sales table.

    The copy is written, read back for the totals, and dropped once the (small) result has been
    checkpointed to the shared folder.
    """
    sales = load(spark, root, "sale_records")

    def totals(copy: DataFrame) -> DataFrame:
        return sort_bounded(daily_totals(copy, "sale_date", "total", "freight"), F.col("total").desc())

    return columnar_copy(sales, ["sale_date", "total", "freight"], totals)


COLUMNAR_COPY_DAILY_TOTALS_SQL = DAILY_SALES_TOTALS_SQL


def monthly_sales_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Sales, total and freight per calendar month, labelled with the English month name.

    A SQL ``WITH`` query over the sales table joined to the ``months_table()`` table function;
    the function's twelve rows are broadcast, which is safe whatever the data size.
    """
    sales = load(spark, root, "sale_records", "sale_date", "total", "freight")
    months = define_months_table(spark)
    return cte_query(spark, f"""
        WITH per_month AS (
            SELECT year(sale_date) AS year, month(sale_date) AS month_id, count(*) AS sales,
                   sum(total) AS total, sum(freight) AS freight
            FROM {{sales}} WHERE sale_date IS NOT NULL
            GROUP BY year(sale_date), month(sale_date))
        SELECT /*+ BROADCAST(m) */ p.year, p.month_id, m.month, p.sales, p.total, p.freight
        FROM per_month p LEFT JOIN {months}() m ON m.month_id = p.month_id""", sales=sales)


MONTHLY_SALES_BY_NAME_SQL = """
SELECT CAST(year(sale_date) AS INT) AS year, CAST(month(sale_date) AS INT) AS month_id,
       monthname(sale_date) AS month, COUNT(*) AS sales,
       CAST(SUM(total) AS DECIMAL(22,2)) AS total, CAST(SUM(freight) AS DECIMAL(22,2)) AS freight
FROM sale_records WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3
"""


def top_sales_by_total(spark: SparkSession, root: str, k: int = 10000) -> DataFrame:
    """The ``k`` sales with the largest total, ties by sale id, in that order."""
    sales = load(spark, root, "sale_records")
    return top_k(sales, k, "total", ["sale_id"])


TOP_SALES_BY_TOTAL_SQL = """
SELECT sale_id, sale_date, total, freight, loaded_at FROM sale_records
ORDER BY total DESC, sale_id ASC LIMIT 10000
"""


def sample_sale_records(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample: each row is kept with probability ``fraction``.

    The draw hashes the seed with the row's key, so the same seed keeps the same rows whatever
    the partitioning, file layout or task retries, and the filter needs no shuffle.
    """
    sales = load(spark, root, "sale_records")
    return sales.where(random_uniform(seed, "sale_id") < F.lit(fraction))


def late_sales_by_month(spark: SparkSession, root: str, max_days: int = 1) -> DataFrame:
    """Per month of sale date: sales, those loaded more than ``max_days`` calendar days after
    their sale date, and the longest delay in days. It shows how far back an incremental load
    has to revisit daily totals. Sales without a date are left out."""
    book = filter_null(load(spark, root, "sale_records", "sale_date", "loaded_at"), "sale_date", is_null=False)
    delay = F.datediff(F.to_date("loaded_at"), F.col("sale_date"))
    return (book.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month_id"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.count(F.when(delay > F.lit(max_days), True)).alias("late_sales"),
                 F.max(delay).alias("max_delay_days")))


LATE_SALES_BY_MONTH_SQL = """
SELECT CAST(year(sale_date) AS INT) AS year, CAST(month(sale_date) AS INT) AS month_id, COUNT(*) AS sales,
       COUNT(*) FILTER (WHERE date_diff('day', sale_date, CAST(loaded_at AS DATE)) > 1) AS late_sales,
       CAST(MAX(date_diff('day', sale_date, CAST(loaded_at AS DATE))) AS INT) AS max_delay_days
FROM sale_records WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""
