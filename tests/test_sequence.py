"""Grant feedback labels: bucketed Spark plan against the sequential walk."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from gristmill.plans import workload
from gristmill.plans.common import load
from tests.brute import grant_status

SCHEMA = "exec_id long, query_id long, ts timestamp_ntz, granted_kb long, used_kb long, spilled boolean"


def _labels(df):
    return {r.exec_id: r.status for r in df.collect()}


def test_whole_log_matches_sequential_walk(spark, sf001):
    got = _labels(workload.grant_status_labels(spark, sf001))
    pdf = load(spark, sf001, "exec_runs", "exec_id", "query_id", "ts", "granted_kb", "used_kb",
               "spilled").toPandas()
    assert got == grant_status(pdf)


def test_status_summary_counts_the_labels(spark, sf001):
    summary = {r.query_id: r for r in workload.grant_status_summary(spark, sf001).collect()}
    pdf = load(spark, sf001, "exec_runs", "exec_id", "query_id", "ts", "granted_kb", "used_kb",
               "spilled").toPandas()
    labels = grant_status(pdf)
    runs = pdf.drop_duplicates("exec_id").assign(status=lambda d: d.exec_id.map(labels))
    for qid, grp in runs.groupby("query_id"):
        r = summary[qid]
        counts = grp.status.value_counts()
        assert r.runs == len(grp)
        assert r.adjusting_runs == counts.get("Yes: Adjusting", 0)
        assert r.stable_runs == counts.get("Yes: Stable", 0)
        assert r.accurate_runs == counts.get("No: Accurate Grant", 0)
        assert r.unadjusted_runs == counts.get("Unadjusted", 0)
        assert r.disabled_runs == counts.get("No: Feedback disabled", 0)
        disabled = grp[grp.status == "No: Feedback disabled"].ts
        assert (r.disabled_from is None) == disabled.empty
        if not disabled.empty:
            assert r.disabled_from == disabled.min().to_pydatetime()
