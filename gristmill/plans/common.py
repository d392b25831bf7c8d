"""Shared pieces of the named jobs: reading the tables and the de-duplicated run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gristmill.sources.tables import read_table


def load(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Table ``name`` under ``root`` with its declared schema, pruned to ``columns`` if given."""
    df = read_table(spark, root, name)
    return df.select(*columns) if columns else df


def runs(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The run log with one row per ``exec_id``.

    Rows that share an exec_id are re-sent exact copies, so keeping any one is exact. Columns
    are pruned before the de-duplicating shuffle, which then moves only what the job needs.
    """
    df = load(spark, root, "exec_runs")
    if columns:
        wanted = list(dict.fromkeys(["exec_id", *columns]))
        df = df.select(*wanted)
    return df.dropDuplicates(["exec_id"])
