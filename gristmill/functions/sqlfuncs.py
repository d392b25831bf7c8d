"""Reusable SQL functions: defined once per session, then called from SQL or ``F.expr``.

These are SQL-bodied functions, not Python UDFs: Spark substitutes the body into the plan
(also inside aggregates and GROUP BY), so they cost nothing at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# English month names with their calendar numbers.
MONTHS = [
    ("January", 1), ("February", 2), ("March", 3), ("April", 4), ("May", 5), ("June", 6),
    ("July", 7), ("August", 8), ("September", 9), ("October", 10), ("November", 11),
    ("December", 12),
]


def define_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> str:
    """Create or replace a session function ``name(params) RETURNS returns RETURN body``.

    ``returns`` is a type for a scalar function or ``TABLE (col type, ...)`` for a table
    function. An existing function of that name is dropped first, so re-running a job picks up
    a changed body.
    """
    if spark.catalog.functionExists(name):
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    spark.sql(f"CREATE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return name


def define_inclusive_day_count(spark: SparkSession, name: str = "inclusive_day_count") -> str:
    """``name(start, end) -> int``: calendar days from start to end, both ends counted."""
    return define_function(
        spark, name, "start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ", "INT",
        "CAST(datediff(CAST(end_ts AS DATE), CAST(start_ts AS DATE)) + 1 AS INT)")


def define_to_base_currency(spark: SparkSession, name: str = "to_base_currency") -> str:
    """``name(amount, rate) -> decimal(19,4)``: the amount if the rate is null, else the amount
    divided by the rate and cut to four decimals."""
    return define_function(
        spark, name, "amount DECIMAL(19,4), rate DECIMAL(19,4)", "DECIMAL(19,4)",
        "CASE WHEN rate IS NULL THEN amount "
        "ELSE CAST(CAST((amount * 10000 - coalesce(try_mod(amount * 10000, rate), 0)) / rate AS DECIMAL(28,0)) * 0.0001 "
        "AS DECIMAL(19,4)) END")


def define_months_table(spark: SparkSession, name: str = "months_table") -> str:
    """``name()`` as a table function of (month, month_id), January = 1 to December = 12."""
    values = ", ".join(f"('{month}', {number})" for month, number in MONTHS)
    return define_function(
        spark, name, "", "TABLE (month STRING, month_id INT)",
        f"SELECT month, month_id FROM VALUES {values} AS months(month, month_id)")


def months_table(spark: SparkSession) -> DataFrame:
    """The twelve month names as a DataFrame, read through the table function."""
    name = define_months_table(spark)
    return spark.sql(f"SELECT month, month_id FROM {name}()")
