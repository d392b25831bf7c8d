"""Model jobs over the run log: spill prediction, memory-need prediction and workload clusters.

Training runs are those started before a cut-off date; predictions for the later runs use only
what is known before a run starts (its statement, grant, level, hint and time) plus the
statements' training history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions.scalar import ntz_literal
from gristmill.operators.models import cluster_profiles, needed_memory, run_profiles, spill_probability
from gristmill.plans.common import load, runs

TRAIN_BEFORE = dt.datetime(2026, 5, 1)


def _split(spark: SparkSession, root: str, cut: dt.datetime, *columns: str):
    """Training and later runs, one row per exec_id each.

    Copies of a run share its ts, so filtering before the de-duplication is exact, and each
    side shuffles only its own runs instead of both shuffling the whole log.
    """
    raw = load(spark, root, "exec_runs", "exec_id", *columns)
    before = F.col("ts") < ntz_literal(cut)
    return (raw.where(before).dropDuplicates(["exec_id"]),
            raw.where(~before).dropDuplicates(["exec_id"]))


def spill_classifier(spark: SparkSession, root: str, train_before: dt.datetime = TRAIN_BEFORE) -> DataFrame:
    """P(spill) for each run from the training cut-off on: the share of its statement's earlier
    runs that needed more memory than this run was granted."""
    train, test = _split(spark, root, train_before, "query_id", "ts", "granted_kb", "ideal_kb")
    scored = spill_probability(train.select("query_id", "ideal_kb"),
                               test.select("exec_id", "query_id", "granted_kb"))
    return scored.select("exec_id", "p_spill")


def ideal_grant_regression(spark: SparkSession, root: str, train_before: dt.datetime = TRAIN_BEFORE) -> DataFrame:
    """Predicted memory need of each run from the training cut-off on: its statement's median
    need over the training runs, else the run's own grant."""
    train, test = _split(spark, root, train_before, "query_id", "ts", "granted_kb", "ideal_kb")
    pred = needed_memory(train.select("query_id", "ideal_kb"),
                         test.select("exec_id", "query_id", "granted_kb"))
    return pred.select("exec_id", "pred_kb")


def workload_clusters(spark: SparkSession, root: str, k: int = 4, seed: int = 1) -> DataFrame:
    """Statements grouped into ``k`` workload clusters by run profile: mean grant, elapsed
    time and reads (log scale) and spill share, standardised, clustered with k-means."""
    r = runs(spark, root, "query_id", "granted_kb", "elapsed_us", "logical_reads", "spilled")
    profiles = run_profiles(r)
    features = ["avg_grant_kb", "avg_elapsed_us", "avg_reads", "spill_rate"]
    clustered = cluster_profiles(profiles, features, k=k, seed=seed,
                                 log_scale=["avg_grant_kb", "avg_elapsed_us", "avg_reads"])
    return clustered.select("query_id", "cluster", "runs", *features)
