"""Repeatable data generation and table amplification.

Random values come from :func:`gristmill.functions.scalar.random_uniform`, a hash of a seed and
the row's keys, so a lost task recomputes exactly the same rows and the output does not depend
on how Spark partitions the work.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gristmill.functions.scalar import days_before, ntz_literal, random_uniform


def _scaled_decimal(units, scale: int, dtype: T.DecimalType):
    """Integer ``units`` of 10^-scale as an exact decimal."""
    return (units.cast(T.DecimalType(dtype.precision, 0))
            * F.lit(Decimal(1).scaleb(-scale))).cast(dtype)


def generate_sales(spark: SparkSession, n: int, as_of: dt.datetime, seed: int = 0,
                   max_days_back: int = 1233, max_total: int = 891829, max_freight: int = 891) -> DataFrame:
    """``n`` sales: a date up to ``max_days_back`` days before ``as_of``, a total below
    ``max_total`` and freight below ``max_freight``, both with two decimals.

    ``spark.range`` spreads the ids over tasks, and three independent draws per row (one
    stream each) replace a loop of single-row inserts.
    """
    ids = spark.range(1, n + 1).withColumnRenamed("id", "sale_id")
    u_date = random_uniform(seed, "sale_id", F.lit(1))
    u_total = random_uniform(seed, "sale_id", F.lit(2))
    u_freight = random_uniform(seed, "sale_id", F.lit(3))
    as_of_lit = ntz_literal(as_of)
    return ids.select(
        "sale_id",
        F.to_date(days_before(as_of_lit, u_date * F.lit(max_days_back))).alias("sale_date"),
        _scaled_decimal(F.floor(u_total * F.lit(max_total * 100)), 2, T.DecimalType(12, 2)).alias("total"),
        _scaled_decimal(F.floor(u_freight * F.lit(max_freight * 100)), 2, T.DecimalType(12, 2)).alias("freight"))


def copy_factor(seed: int, copy_col: str = "copy") -> F.Column:
    """One factor in [1, 2) per copy number, drawn from ``seed`` (15 decimals, exact)."""
    return (F.lit(1) + random_uniform(seed, copy_col)).cast(T.DecimalType(19, 15))


def amplify_table(df: DataFrame, copies: int, column: str, seed: int = 0,
                  copy_col: str = "copy") -> DataFrame:
    """Repeat every row ``copies`` times, scaling ``column`` by one random factor per copy.

    The copies are generated in place (``explode`` of a sequence), not by joining to a table of
    copy numbers, so the work stays map-only. The scaled value is rounded to the column's scale
    and keeps its decimal type.
    """
    dtype = df.schema[column].dataType
    out = df.withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.lit(copies))))
    scaled = F.col(column) * copy_factor(seed, copy_col)
    if isinstance(dtype, T.DecimalType):
        scaled = F.round(scaled, dtype.scale).cast(dtype)
    return out.withColumn(column, scaled)
