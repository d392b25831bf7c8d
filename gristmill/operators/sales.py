"""Sales operators: per-day totals, currency conversion and the converted grand totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.functions.scalar import money_divide, to_base_currency


def daily_totals(df: DataFrame, day: str, *amounts: str) -> DataFrame:
    """Group by ``day`` and sum each amount column under its own name.

    Decimal sums stay exact (``decimal(p+10, s)``) and skip nulls; a day whose amounts are all
    null sums to null. The aggregate is split into a map-side partial sum and a final sum, so
    the shuffle carries one row per day per task however skewed the days are.
    """
    return df.groupBy(day).agg(*[F.sum(a).alias(a) for a in amounts])


def with_rates(orders: DataFrame, rates: DataFrame, rate_id: str = "rate_id",
               rate: str = "average_rate") -> DataFrame:
    """Left join of orders to their currency rate; unmatched or null rate ids get a null rate.

    The rate table is a small dimension: Spark broadcasts it when its size estimate is under the
    broadcast threshold, and otherwise falls back to a shuffled join.
    """
    return orders.join(rates.select(rate_id, rate), on=rate_id, how="left")


def base_amount(amount: str = "sub_total", rate: str = "average_rate"):
    """Per-row amount in base currency: the amount if no rate was found, else cut division."""
    return to_base_currency(amount, rate)


def converted_total_case(df: DataFrame, amount: str = "sub_total", rate: str = "average_rate",
                         rate_id: str = "rate_id", alias: str = "sub_total_base") -> DataFrame:
    """Grand total that converts when the row has a rate id.

    A row whose rate id has no rate converts to null and drops out of the sum; no rows (or only
    null values) give one row holding null.
    """
    value = F.when(F.col(rate_id).isNull(), F.col(amount)).otherwise(money_divide(amount, rate))
    return df.agg(F.sum(value).cast("decimal(29,4)").alias(alias))


def converted_total_with_function(df: DataFrame, function_name: str, amount: str = "sub_total",
                                  rate: str = "average_rate", alias: str = "sub_total_base") -> DataFrame:
    """Grand total through a session SQL function ``function_name(amount, rate)``, which tests
    the rate (not the rate id) for null; Spark inlines its body into the aggregate."""
    return df.agg(F.sum(F.call_function(function_name, F.col(amount), F.col(rate)))
                  .cast("decimal(29,4)").alias(alias))
