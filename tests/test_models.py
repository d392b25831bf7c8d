"""Model jobs judged on held-out runs, and the approximate aggregates against exact answers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gristmill.operators.models import needed_memory, spill_probability
from gristmill.plans import models, orders, workload
from tests.oracle import duck_rows


def _auc(labels, scores) -> float:
    ranks = pd.Series(scores).rank().values
    y = np.asarray(labels, dtype=bool)
    pos, neg = y.sum(), len(y) - y.sum()
    return (ranks[y].sum() - pos * (pos + 1) / 2) / (pos * neg)


def _test_runs(root):
    _, rows = duck_rows("""SELECT DISTINCT exec_id, spilled, ideal_kb FROM exec_runs
                           WHERE ts >= TIMESTAMP '2026-05-01'""", root)
    return pd.DataFrame(rows, columns=["exec_id", "spilled", "ideal_kb"])


def test_spill_classifier_ranks_held_out_runs(spark, sf001):
    pred = models.spill_classifier(spark, sf001).toPandas()
    truth = _test_runs(sf001)
    joined = truth.merge(pred, on="exec_id", how="left")
    assert len(pred) == len(truth) and joined.p_spill.between(0, 1).all()
    assert _auc(joined.spilled, joined.p_spill) >= 0.70


def test_ideal_grant_regression_error(spark, sf001):
    pred = models.ideal_grant_regression(spark, sf001).toPandas()
    truth = _test_runs(sf001)
    joined = truth.merge(pred, on="exec_id", how="left")
    assert len(pred) == len(truth) and (joined.pred_kb > 0).all()
    assert np.median(np.abs(joined.pred_kb - joined.ideal_kb) / joined.ideal_kb) <= 0.45


def test_workload_clusters_cover_every_statement(spark, sf001):
    out = models.workload_clusters(spark, sf001, k=4).toPandas()
    n = duck_rows("SELECT COUNT(DISTINCT query_id) FROM exec_runs", sf001)[1][0][0]
    assert len(out) == n and out.query_id.is_unique and set(out.cluster) <= {0, 1, 2, 3}
    assert out.cluster.nunique() > 1


def test_approx_distinct_accounts_within_tolerance(spark, sf001):
    got = {(r.year, r.month_id): r for r in orders.approx_distinct_accounts_by_month(spark, sf001).collect()}
    _, exact = duck_rows("""
        SELECT year(order_date), month(order_date), COUNT(*),
               COUNT(DISTINCT regexp_replace(account_number, '^[ \\t]+|[ \\t]+$', '', 'g'))
        FROM order_headers GROUP BY 1, 2""", sf001)
    assert len(got) == len(exact)
    for y, m, orders_n, accounts in exact:
        r = got[(y, m)]
        assert r.orders == orders_n and abs(r.accounts - accounts) <= max(1, 0.05 * accounts)


def test_approx_distinct_statements_within_tolerance(spark, sf001):
    got = {r.run_day: r for r in workload.approx_distinct_statements_per_day(spark, sf001).collect()}
    _, exact = duck_rows("""SELECT CAST(ts AS DATE), COUNT(DISTINCT exec_id), COUNT(DISTINCT query_id)
                            FROM exec_runs GROUP BY 1""", sf001)
    assert len(got) == len(exact)
    for day, n_runs, n_stmt in exact:
        assert got[day].runs == n_runs and abs(got[day].statements - n_stmt) <= max(1, 0.05 * n_stmt)


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r.query_id: r for r in workload.approx_elapsed_quantiles(spark, sf001).collect()}
    _, rows = duck_rows("SELECT DISTINCT exec_id, query_id, elapsed_us FROM exec_runs", sf001)
    df = pd.DataFrame(rows, columns=["exec_id", "query_id", "elapsed_us"])
    for qid, grp in df.groupby("query_id"):
        values = np.sort(grp.elapsed_us.values)
        n = len(values)
        r = got[qid]
        assert r.runs == n and r.p50_us <= r.p95_us <= r.p99_us
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50_us), (0.95, r.p95_us), (0.99, r.p99_us)):
            k = math.ceil(q * n)
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            assert v in values and lo - slack <= k <= hi + slack


def test_approx_top_statements(spark, sf001):
    got = workload.approx_top_statements_by_runs(spark, sf001).collect()
    _, rows = duck_rows("SELECT query_id, COUNT(DISTINCT exec_id) FROM exec_runs GROUP BY 1", sf001)
    exact = dict(rows)
    n = sum(exact.values())
    ids = [r.query_id for r in got]
    assert len(ids) == len(set(ids)) <= 20
    assert [r.est_runs for r in got] == sorted((r.est_runs for r in got), reverse=True)
    for q, c in exact.items():
        if c > 0.02 * n:
            assert q in ids
    for r in got:
        assert abs(r.est_runs - exact[r.query_id]) <= 0.005 * n


def test_sample_size_and_year_totals_are_plausible(spark, sf001):
    from gristmill.plans import sales
    fraction = 0.01
    _, rows = duck_rows("SELECT sale_id, year(sale_date), CAST(total AS DOUBLE) FROM sale_records", sf001)
    sample = {r.sale_id for r in sales.sample_sale_records(spark, sf001, fraction=fraction).collect()}
    n = len(rows)
    mean, sd = n * fraction, math.sqrt(n * fraction * (1 - fraction))
    assert abs(len(sample) - mean) <= 3.3 * sd + 1
    years = {}
    for sale_id, year, total in rows:
        true_sum, est_sum, sq = years.get(year, (0.0, 0.0, 0.0))
        years[year] = (true_sum + total, est_sum + (total / fraction if sale_id in sample else 0.0),
                       sq + total * total)
    for true_sum, est_sum, sq in years.values():
        sd_est = math.sqrt((1 - fraction) / fraction * sq)
        assert abs(est_sum - true_sum) <= 3.3 * sd_est


def test_rows_of_a_hot_statement_are_split_when_scored(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.shuffle.partitions": "16",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = spark.range(0, 100_000, 1, 8).select(
            F.col("id").alias("exec_id"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("query_id"),
            F.lit(100).alias("granted_kb"), (F.col("id") % 200).alias("ideal_kb"))
        for scored in [spill_probability(rows.select("query_id", "ideal_kb"), rows.drop("ideal_kb")),
                       needed_memory(rows.select("query_id", "ideal_kb"), rows.drop("ideal_kb"))]:
            assert len(scored.collect()) == 100_000
            assert "skew=true" in scored._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
