"""Predictive and clustering models over run histories, built from Spark aggregates and ML.

Per-statement history is summarised by partial aggregates (quantile sketches, means), so a hot
statement costs one sketch per task, and scoring is an equi-join of each run to its
statement's summary (broadcast by adaptive execution when the summary is small).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.session import checkpoint_root

QUANTILES = [round(i / 100, 2) for i in range(1, 100)]


def history_quantiles(train: DataFrame, key: str, value: str, accuracy: int = 1000) -> DataFrame:
    """Per ``key``: 99 approximate percentiles (1st..99th) of ``value`` over the training rows,
    and their median.

    The result is checkpointed. A join then shuffles it like any stored table, and adaptive
    execution can split the rows of a hot key, which it can't next to a running aggregate.
    """
    checkpoint_root(train.sparkSession)
    return train.groupBy(key).agg(
        F.percentile_approx(value, QUANTILES, accuracy).alias("_q"),
        F.percentile_approx(value, 0.5, accuracy).alias("_median")).checkpoint()


def share_above(quantiles: Column, threshold: Column) -> Column:
    """Fraction of the percentile points strictly above ``threshold``: an estimate of
    P(value > threshold) under the summarised distribution."""
    above = F.size(F.filter(quantiles, lambda q: q > threshold))
    return above.cast("double") / F.size(quantiles).cast("double")


def spill_probability(train: DataFrame, score: DataFrame, key: str = "query_id",
                      ideal: str = "ideal_kb", grant: str = "granted_kb") -> DataFrame:
    """P(spill) of each run in ``score``: the share of its statement's training runs whose
    needed memory exceeded this run's grant (a run spills when it needs more than it gets).

    Statements without training runs fall back to the same share over all training runs.
    """
    per_key = history_quantiles(train, key, ideal)
    # The fallback distribution is 99 numbers whatever the data size: a model parameter that
    # travels with the plan as a literal array.
    overall = train.agg(F.percentile_approx(ideal, QUANTILES, 1000)).first()[0] or []
    fallback = F.array(*[F.lit(float(v)) for v in overall]) if overall else F.array(F.lit(None).cast("double"))
    scored = score.join(per_key, on=key, how="left")
    q = F.coalesce(F.col("_q").cast("array<double>"), fallback)
    return scored.withColumn("p_spill", F.coalesce(share_above(q, F.col(grant).cast("double")), F.lit(0.5)))


def needed_memory(train: DataFrame, score: DataFrame, key: str = "query_id",
                  ideal: str = "ideal_kb", fallback: str = "granted_kb") -> DataFrame:
    """Predicted memory need of each run in ``score``: the median need of its statement's
    training runs, else the run's own grant (never below 1 KB)."""
    per_key = history_quantiles(train, key, ideal).select(key, "_median")
    pred = F.coalesce(F.col("_median").cast("double"), F.col(fallback).cast("double"))
    return score.join(per_key, on=key, how="left") \
        .withColumn("pred_kb", F.greatest(pred, F.lit(1.0)))


def run_profiles(runs: DataFrame, key: str = "query_id") -> DataFrame:
    """Per statement: run count, mean grant, elapsed time and reads, and spill share."""
    return runs.groupBy(key).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("granted_kb").alias("avg_grant_kb"),
        F.avg("elapsed_us").alias("avg_elapsed_us"),
        F.avg("logical_reads").alias("avg_reads"),
        F.avg(F.col("spilled").cast("double")).alias("spill_rate"))


def cluster_profiles(profiles: DataFrame, features: Sequence[str], k: int = 4, seed: int = 1,
                     log_scale: Sequence[str] = ()) -> DataFrame:
    """k-means clusters of the profiles on standardised features (``log_scale`` ones as
    log1p), adding ``cluster`` (0..k-1)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    prepared = profiles
    cols = []
    for f in features:
        c = F.col(f).cast("double")
        if f in log_scale:
            c = F.log1p(F.greatest(c, F.lit(0.0)))
        prepared = prepared.withColumn(f"_f_{f}", F.coalesce(c, F.lit(0.0)))
        cols.append(f"_f_{f}")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(prepared)
    return model.transform(prepared).drop("_raw", "_features", *cols)
