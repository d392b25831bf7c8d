"""Jobs over how statements and connections behave in the course of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.operators.history import change_points, daily_quantiles, merged_quantiles, rank_test
from gristmill.operators.intervals import MINUTE, session_parts, sessions
from gristmill.plans.common import runs
from gristmill.session import work_path

IDLE_US = 30 * MINUTE
SESSION_COLUMNS = ["session_id", "query_id", "ts", "elapsed_us", "granted_kb", "spilled"]


def run_sessions(spark: SparkSession, root: str, idle_us: int = IDLE_US) -> DataFrame:
    """Runs of each connection grouped into sessions that idle time separates, with their cost.

    Session numbers are used again, so a run that starts more than ``idle_us`` after all earlier
    ones of its number have ended begins a new session.
    """
    return sessions(session_parts(runs(spark, root, *SESSION_COLUMNS), idle_us), idle_us)


RUN_SESSIONS_SQL = """
WITH runs AS (SELECT DISTINCT * FROM exec_runs),
timed AS (SELECT *, greatest(elapsed_us, 0) AS took, ts + to_microseconds(greatest(elapsed_us, 0)) AS ended FROM runs),
reached AS (SELECT *, max(ended) OVER (PARTITION BY session_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
                      AS latest FROM timed),
marked AS (SELECT *, max(CASE WHEN latest IS NULL OR ts > latest + INTERVAL 30 MINUTE THEN ts END)
                     OVER (PARTITION BY session_id ORDER BY ts) AS session_start FROM reached)
SELECT session_id, session_start, max(ended) AS session_end, count(*) AS runs, count(DISTINCT query_id) AS statements,
       count(*) FILTER (WHERE spilled) AS spills, CAST(sum(took) AS BIGINT) AS elapsed_us, max(granted_kb) AS max_granted_kb
FROM marked GROUP BY session_id, session_start
"""


def elapsed_quantiles_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Approximate weekly percentiles of run time per statement, from stored daily summaries.

    The summaries are written first, and the weeks are answered from them alone.
    """
    path = work_path(spark, "daily-run-times", fresh=True)
    daily_quantiles(runs(spark, root, "query_id", "ts", "elapsed_us"), "query_id", "ts", "elapsed_us").write.parquet(path)
    week = F.date_trunc("week", "day").cast("date").alias("week_start")
    found = merged_quantiles(spark.read.parquet(path), ["query_id", week], {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99})
    return found.withColumnRenamed("rows", "runs")


def level_change_significance(spark: SparkSession, root: str, baseline: int = 140, other: int = 150) -> DataFrame:
    """Per statement, whether its run times at two compatibility levels differ by more than chance."""
    found = rank_test(runs(spark, root, "query_id", "compat_level", "elapsed_us"), "query_id", "compat_level", baseline, other, "elapsed_us")
    return found.withColumnsRenamed({"baseline_rows": f"runs_{baseline}", "other_rows": f"runs_{other}", "greater_share": "slower_share"})


def run_time_change_points(spark: SparkSession, root: str) -> DataFrame:
    """The days on which a statement's run time changed lastingly, and by what factor."""
    found = change_points(runs(spark, root, "query_id", "ts", "elapsed_us"), "query_id", "ts", "elapsed_us")
    return found.withColumnsRenamed({"rows_before": "runs_before", "rows_after": "runs_after"})
