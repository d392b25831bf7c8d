"""The command-line runner: listing the jobs and running one."""

from __future__ import annotations

import os

from gristmill import __main__ as cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"daily_sales_totals", "grant_status_labels", "ingest_exec_runs", "spill_classifier"} <= names


def test_runs_a_job_to_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "daily")
    jobs = cli.jobs()
    jobs["daily_sales_totals"](spark, sf0001).write.mode("overwrite").parquet(out)
    assert spark.read.parquet(out).count() > 0
