"""Analytics over a log of recorded statement runs: statistics reports and level comparisons.

Every aggregate here is a partial aggregate (count, sum, min, max, max_by), so a statement that
holds a large share of the runs is folded on the map side and costs one row per task in the
shuffle, not one task for all its runs.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.functions.scalar import integer_divide, null_default, statement_command
from gristmill.operators.relational import filter_like, lookup_name
from gristmill.operators.sequence import last_by


def run_statistics(runs: DataFrame, key: str = "query_id", *more: Column) -> DataFrame:
    """Per ``key``, with any aggregates in ``more``: run count, totals, minima and maxima of grant, used memory, elapsed time
    and logical reads (over non-null values), and the values of the latest run by (ts, exec_id).
    """
    last = last_by(F.struct("granted_kb", "used_kb", "ideal_kb", "elapsed_us", "logical_reads"),
                   "ts", "exec_id")
    return runs.groupBy(key).agg(
        F.count(F.lit(1)).alias("exec_count"),
        F.sum("granted_kb").alias("total_grant_kb"), F.count("granted_kb").alias("n_grant"),
        F.min("granted_kb").alias("min_grant_kb"), F.max("granted_kb").alias("max_grant_kb"),
        F.sum("used_kb").alias("total_used_kb"), F.count("used_kb").alias("n_used"),
        F.min("used_kb").alias("min_used_kb"), F.max("used_kb").alias("max_used_kb"),
        F.sum("elapsed_us").alias("total_elapsed_us"), F.count("elapsed_us").alias("n_elapsed"),
        F.min("elapsed_us").alias("min_elapsed_us"), F.max("elapsed_us").alias("max_elapsed_us"),
        F.sum("logical_reads").alias("total_reads"), F.count("logical_reads").alias("n_reads"),
        F.min("logical_reads").alias("min_reads"), F.max("logical_reads").alias("max_reads"),
        last.alias("last"), *more)


def query_stats_report(runs: DataFrame, texts: DataFrame, objects: DataFrame,
                       include: str, exclude: str | None = None, owner: int | None = None) -> DataFrame:
    """Run statistics of the statements whose text matches ``include`` and not ``exclude``.

    With ``owner``, only statements of the object with this id are reported. ``runs`` may hold
    re-sent copies of a run (exec_id, query_id, ts, granted_kb, used_kb, ideal_kb,
    elapsed_us, logical_reads); ``texts`` has query_id, object_id, text, start_offset,
    end_offset, created_at; ``objects`` has object_id and name. Averages are sums divided by
    the count of non-null values with truncation; times are in milliseconds.
    """
    matching = filter_like(texts, "text", include, exclude)
    if owner is not None:
        matching = matching.where(F.col("object_id") == owner)
    # A semi join with the matching ids drops the other runs first, so copies are looked for, and
    # statistics taken, among the remaining runs only.
    kept = runs.join(matching.select("query_id"), on="query_id", how="left_semi")
    stats = run_statistics(kept.dropDuplicates(["exec_id"]))
    named = lookup_name(matching, objects, "object_id", "name", "obj_name")
    j = stats.join(named, on="query_id", how="inner")

    def avg(total, n):
        return integer_divide(F.col(total), F.col(n))

    return j.select(
        "query_id",
        null_default("obj_name", "Ad-Hoc").alias("obj_name"),
        statement_command("text", "start_offset", "end_offset").alias("command"),
        F.col("created_at").alias("created"),
        F.col("exec_count").cast("bigint").alias("exec_count"),
        avg("total_grant_kb", "n_grant").alias("avg_grant_kb"),
        F.col("last.granted_kb").alias("last_grant_kb"),
        "min_grant_kb", "max_grant_kb",
        avg("total_used_kb", "n_used").alias("avg_used_kb"),
        F.col("last.used_kb").alias("last_used_kb"),
        "min_used_kb", "max_used_kb",
        F.col("last.ideal_kb").alias("ideal_kb"),
        integer_divide(avg("total_elapsed_us", "n_elapsed"), F.lit(1000)).alias("avg_time_ms"),
        integer_divide(F.col("last.elapsed_us"), F.lit(1000)).alias("last_time_ms"),
        integer_divide(F.col("min_elapsed_us"), F.lit(1000)).alias("min_time_ms"),
        integer_divide(F.col("max_elapsed_us"), F.lit(1000)).alias("max_time_ms"),
        avg("total_reads", "n_reads").alias("avg_reads"),
        F.col("last.logical_reads").alias("last_reads"),
        F.col("min_reads"), F.col("max_reads"))


def compare_runs(runs: DataFrame, keys: Sequence[str], config: str, baseline, other,
                 metrics: Sequence[str]) -> DataFrame:
    """Mean of each metric under a baseline and another configuration, with their difference
    and ratio, one row per (keys, metric) where both means exist.

    One aggregation computes both means of every metric (conditional averages), and the
    result is unpivoted into rows, so the run log is shuffled once.
    """
    aggs = []
    for m in metrics:
        aggs.append(F.avg(F.when(F.col(config) == F.lit(baseline), F.col(m))).alias(f"b_{m}"))
        aggs.append(F.avg(F.when(F.col(config) == F.lit(other), F.col(m))).alias(f"o_{m}"))
    wide = runs.where(F.col(config).isin(baseline, other)).groupBy(*keys).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"),
                               F.col(f"b_{m}").cast("double").alias("baseline_avg"),
                               F.col(f"o_{m}").cast("double").alias("other_avg")) for m in metrics])
    long = wide.select(*keys, F.explode(pairs).alias("p")).select(*keys, "p.*")
    return (long.where(F.col("baseline_avg").isNotNull() & F.col("other_avg").isNotNull())
            .withColumn("diff", F.col("other_avg") - F.col("baseline_avg"))
            .withColumn("ratio", F.when(F.col("baseline_avg") != 0,
                                        F.col("other_avg") / F.col("baseline_avg"))))


def compare_totals(rows: DataFrame, keys: Sequence[str], config: str, baseline, other,
                   metrics: Sequence[str]) -> DataFrame:
    """Per (keys, metric): rows, total and mean under a baseline and another configuration.

    Null values count nowhere, and a metric without a value under both configurations gives no
    row. One aggregation covers all metrics, so the rows are shuffled once.
    """
    aggs = []
    for side, level in [("baseline", baseline), ("other", other)]:
        for m in metrics:
            value = F.when(F.col(config) == F.lit(level), F.col(m))
            aggs.append(F.struct(F.count(value).alias("n"), F.sum(value).alias("total")).alias(f"{side}_{m}"))
    wide = rows.where(F.col(config).isin(baseline, other)).groupBy(*keys).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"baseline_{m}").alias("b"), F.col(f"other_{m}").alias("o"))
                      for m in metrics])
    return (wide.select(*keys, F.explode(pairs).alias("p")).where("p.b.n > 0 AND p.o.n > 0")
            .select(*keys, "p.metric", F.col("p.b.n").alias("baseline_runs"), F.col("p.o.n").alias("other_runs"),
                    F.col("p.b.total").alias("baseline_total"), F.col("p.o.total").alias("other_total"),
                    (F.col("p.b.total") / F.col("p.b.n")).alias("baseline_avg"), (F.col("p.o.total") / F.col("p.o.n")).alias("other_avg")))


def normalized_hint(hint: str = "hint"):
    """Upper-cased hint without surrounding white space; null or empty reads as 'NONE'."""
    cleaned = F.upper(F.trim(F.col(hint), F.lit(" \t\n\x0b\x0c\r")))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("NONE")).otherwise(cleaned)


STATS_COLUMNS = ["query_id", "exec_count", "total_grant_kb", "min_grant_kb", "max_grant_kb",
                 "total_used_kb", "min_used_kb", "max_used_kb", "total_elapsed_us", "last_grant_kb",
                 "last_elapsed_us", "last_ts"]


def cumulative_stats(runs: DataFrame) -> DataFrame:
    """Mergeable per-statement statistics of a set of runs (one row per exec_id).

    Besides the reported columns it keeps ``last_exec_id`` so that two partial results can be
    merged by :func:`merge_stats` with the same (ts, exec_id) tie-break.
    """
    last = F.max_by(F.struct("granted_kb", "elapsed_us", "ts", "exec_id"), F.struct("ts", "exec_id"))
    return runs.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("exec_count"),
        F.sum("granted_kb").alias("total_grant_kb"), F.min("granted_kb").alias("min_grant_kb"),
        F.max("granted_kb").alias("max_grant_kb"),
        F.sum("used_kb").alias("total_used_kb"), F.min("used_kb").alias("min_used_kb"),
        F.max("used_kb").alias("max_used_kb"),
        F.sum("elapsed_us").alias("total_elapsed_us"),
        last.alias("_last")).select(
        *STATS_COLUMNS[:9],
        F.col("_last.granted_kb").alias("last_grant_kb"),
        F.col("_last.elapsed_us").alias("last_elapsed_us"),
        F.col("_last.ts").alias("last_ts"),
        F.col("_last.exec_id").alias("last_exec_id"))


def combined_stats(parts: DataFrame) -> DataFrame:
    """One row per statement from the :func:`cumulative_stats` of any number of disjoint sets of runs."""
    sums = ["exec_count", "total_grant_kb", "total_used_kb", "total_elapsed_us"]
    last = ["last_grant_kb", "last_elapsed_us", "last_ts", "last_exec_id"]
    return parts.groupBy("query_id").agg(
        *[F.sum(c).alias(c) for c in sums],
        *[F.min(c).alias(c) for c in ["min_grant_kb", "min_used_kb"]],
        *[F.max(c).alias(c) for c in ["max_grant_kb", "max_used_kb"]],
        F.max_by(F.struct(*last), F.struct("last_ts", "last_exec_id")).alias("_last")).select("*", "_last.*").drop("_last")


def merge_stats(current: DataFrame, new: DataFrame) -> DataFrame:
    """Fold statistics of new runs into the current table: matched statements are updated,
    new ones inserted. Runs in ``new`` must not already be counted in ``current``."""
    a, b = current.alias("a"), new.alias("b")
    j = a.join(b, on="query_id", how="full_outer")

    def add(c):
        x, y = F.col(f"a.{c}"), F.col(f"b.{c}")
        return F.when(x.isNull(), y).when(y.isNull(), x).otherwise(x + y).alias(c)

    def last_of(side):
        return F.when(F.col(f"{side}.last_ts").isNotNull() | F.col(f"{side}.last_exec_id").isNotNull(),
                      F.struct(F.col(f"{side}.last_ts").alias("ts"),
                               F.col(f"{side}.last_exec_id").alias("exec_id"),
                               F.col(f"{side}.last_grant_kb").alias("granted_kb"),
                               F.col(f"{side}.last_elapsed_us").alias("elapsed_us")))

    last = F.greatest(last_of("a"), last_of("b"))
    return j.select(
        "query_id", add("exec_count"), add("total_grant_kb"),
        F.least("a.min_grant_kb", "b.min_grant_kb").alias("min_grant_kb"),
        F.greatest("a.max_grant_kb", "b.max_grant_kb").alias("max_grant_kb"),
        add("total_used_kb"),
        F.least("a.min_used_kb", "b.min_used_kb").alias("min_used_kb"),
        F.greatest("a.max_used_kb", "b.max_used_kb").alias("max_used_kb"),
        add("total_elapsed_us"),
        last.granted_kb.alias("last_grant_kb"), last.elapsed_us.alias("last_elapsed_us"),
        last.ts.alias("last_ts"), last.exec_id.alias("last_exec_id"))
