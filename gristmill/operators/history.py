"""How a measured value develops per key: stored quantile summaries, a rank test, and lasting changes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

SKETCH_K = 2048     # values that a sketch keeps per level; ranks are then off by about 0.1% of the rows


def daily_quantiles(rows: DataFrame, key: str, at: str, value: str, k: int = SKETCH_K) -> DataFrame:
    """One summary per key and calendar day: ``key, day, rows, sketch``.

    A sketch has a limited size (some 30 kB with the default ``k``) however many rows the day has.
    Rows without a key are summed up like any other; those without a time or value are left out.
    """
    return (rows.where(F.col(at).isNotNull() & F.col(value).isNotNull()).groupBy(key, F.to_date(at).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_bigint(value, F.lit(k)).alias("sketch")))


def merged_quantiles(summaries: DataFrame, keys: list[str | Column], quantiles: dict[str, float]) -> DataFrame:
    """Approximate quantiles of all rows behind ``summaries``, one row per value of ``keys``.

    ``quantiles`` gives a share between 0 and 1 per new column, each of which holds one of the
    summed-up values. Any set of whole days can be put together, without the rows themselves.
    """
    merged = summaries.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.withColumns({name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(share)))
                               for name, share in quantiles.items()}).drop("sketch")


@F.pandas_udf(DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """The probability that a standard normal value lies at least as far from 0 as ``z``; 0 below 1e-300."""
    p = z.map(lambda value: math.erfc(abs(value) / math.sqrt(2)))
    return p.where(p >= 1e-300, 0.0)


def rank_test(rows: DataFrame, key: str, level: str, baseline: int, other: int, value: str) -> DataFrame:
    """Per key, whether ``value`` is greater at level ``other`` than at ``baseline`` (Mann-Whitney).

    ``key, baseline_rows, other_rows, greater_share, z, p_value``, for keys with rows at both levels.
    ``greater_share`` is the share of pairs of a baseline and another row in which the other one's
    value is greater, equal ones counting half; ``z`` allows for ties. Rows without a value are
    left out.

    Rows are first counted by value. Values are then ranked within ranges about 1% wide, and each
    range adds the baseline rows of the ranges below it, so a key with very many rows is ranked by
    many tasks.
    """
    a, b, both = F.col("a"), F.col("b"), (F.col("a") + F.col("b")).cast("double")
    values = (rows.where(F.col(level).isin(baseline, other) & F.col(value).isNotNull()).groupBy(key, F.col(value).alias("value"))
              .agg(F.count_if(F.col(level) == baseline).alias("a"), F.count_if(F.col(level) == other).alias("b"))
              .withColumn("range", F.floor(F.log2(F.greatest("value", F.lit(1))) * 64)))

    def under(*by: str, order: str) -> Column:
        window = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("a").over(window), F.lit(0)).cast("double")

    ranges = (values.withColumn("under", under(key, "range", order="value")).groupBy(key, "range")
              .agg(F.sum(b * (F.col("under") + a / 2)).alias("wins"), F.sum(both * both * both - both).alias("ties"),
                   F.max(both).alias("most"), F.sum("a").alias("a"), F.sum("b").alias("b")))
    totals = (ranges.withColumn("under", under(key, order="range")).groupBy(key)
              .agg(F.sum(F.col("wins") + b * F.col("under")).alias("wins"), F.sum("ties").alias("ties"), F.max("most").alias("most"),
                   F.sum("a").alias("a"), F.sum("b").alias("b")).where((a > 0) & (b > 0)))
    pairs = a.cast("double") * b
    spread = F.sqrt(pairs / 12 * (both + 1 - F.col("ties") / (both * (both - 1))))
    z = F.when(F.col("most") == both, 0.0).otherwise((F.col("greater_share") - 0.5) * pairs / spread)
    return (totals.withColumn("greater_share", F.col("wins") / pairs).withColumn("z", z)
            .select(key, a.alias("baseline_rows"), b.alias("other_rows"), "greater_share", "z", two_sided_p("z").alias("p_value")))


def change_points(rows: DataFrame, key: str, at: str, value: str, weight: float = 3.0) -> DataFrame:
    """Days on which the level of ``value`` changed lastingly: ``key, changed_on, rows_before, rows_after, factor``.

    Each key's history is cut between days into periods so that the squared distances of the
    value's logarithm from its period's mean, plus ``weight * variance * ln(rows)`` per cut, are
    least over all ways of cutting. Of equal ways the one with the fewest cuts counts, then the
    earliest. The counts and ``factor``, the ratio of the geometric means, compare the periods next
    to the cut. Values below 1 count as 1; rows without a time or value are left out.

    Rows are summed per day first, so one history has at most as many entries as there are days.
    """
    log = F.log(F.greatest(F.col(value), F.lit(1)).cast("double"))
    days = (rows.where(F.col(at).isNotNull() & F.col(value).isNotNull()).select(key, F.to_date(at).alias("day"), log.alias("x"))
            .groupBy(key, "day").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("var"),
                                     F.min("x").alias("low"), F.max("x").alias("high")))
    history = (days.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("day", "n", "mean", "var"))).alias("days"),
                                     F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
               .select(F.col(key).alias("key"), F.transform("days.day", F.unix_date).alias("day"), "days.n", "days.mean", "days.var"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(row.key, *cut) for row in batch.itertuples() for cut in _cuts(row.day, row.n, row.mean, row.var, weight)]
            yield pd.DataFrame(found, columns=["key", "day", "rows_before", "rows_after", "factor"])

    kind = rows.schema[key].dataType.simpleString()
    cuts = history.mapInPandas(find, f"key {kind}, day int, rows_before long, rows_after long, factor double")
    return cuts.select(F.col("key").alias(key), F.date_from_unix_date("day").alias("changed_on"), "rows_before", "rows_after", "factor")


def _cuts(day: np.ndarray, n: np.ndarray, mean: np.ndarray, var: np.ndarray, weight: float) -> list[tuple]:
    """The best cuts of one history, as ``(day, rows before, rows after, factor)``."""
    size, total = len(n), n.sum()
    off = mean - (n * mean).sum() / total
    count, sums, squares = (np.concatenate([[0], np.cumsum(part)]) for part in (n, n * off, n * (var + off ** 2)))
    per_cut = weight * squares[-1] / total * math.log(total)
    close = 1e-9 * squares[-1]          # costs nearer than this differ by rounding only
    # From the last day back: the least cost of the days from each on, its cuts, and where its first period ends.
    cost, cuts, end = np.zeros(size + 1), np.zeros(size + 1, int), np.zeros(size + 1, int)
    for first in range(size - 1, -1, -1):
        rest = slice(first + 1, size + 1)
        within = squares[rest] - squares[first] - (sums[rest] - sums[first]) ** 2 / (count[rest] - count[first])
        costs = within + cost[rest]
        costs[:-1] += per_cut
        equal = np.flatnonzero(costs <= costs.min() + close)
        needed = cuts[rest][equal] + (equal < size - first - 1)
        best = equal[np.argmin(needed)]
        cost[first], cuts[first], end[first] = costs[best], needed.min(), first + 1 + best
    bounds = [0]
    while bounds[-1] < size:
        bounds.append(end[bounds[-1]])
    rows = np.diff(count[bounds])
    level = np.diff(sums[bounds]) / rows
    return [(int(day[bounds[i]]), int(rows[i - 1]), int(rows[i]), math.exp(level[i] - level[i - 1])) for i in range(1, len(rows))]
