"""Physical copies of a table laid out for a query: narrow (columnar) and clustered (sorted)."""

from __future__ import annotations

import uuid
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gristmill.session import work_path


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run (any Hadoop file system)."""
    fs, hadoop_path = _fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.exists(hadoop_path))


def columnar_copy(df: DataFrame, columns: Sequence[str], query: Callable[[DataFrame], DataFrame],
                  path: str | None = None) -> DataFrame:
    """Answer ``query`` from a narrow copy of ``df`` holding only ``columns``, then drop the copy.

    The copy is written once (every row, none lost or repeated), ``query`` runs over it, and its
    result is checkpointed to the shared folder before the copy is removed, so the returned
    DataFrame no longer depends on the copy (or on the original scan).
    """
    spark = df.sparkSession
    path = path or work_path(spark, "columnar_copy", fresh=True)
    df.select(*columns).write.mode("errorifexists").parquet(path)
    try:
        result = query(spark.read.parquet(path)).checkpoint(eager=True)
    finally:
        remove_own_path(spark, path)
    return result


def clustered_copy(df: DataFrame, by: str, path: str, partitions: int | None = None,
                   ties: Sequence[str] = ()) -> str:
    """Write ``df`` range-partitioned and sorted on ``by``, replacing an earlier copy at ``path``.

    Each output file covers a narrow, non-overlapping range of ``by`` and is sorted inside, so
    Parquet min/max statistics let a range filter on ``by`` skip whole files and row groups.
    Rows with equal values are spread by the columns ``ties``, so a frequent value does not fill one
    file. Without ``partitions`` the range count follows ``spark.sql.shuffle.partitions``, and
    adaptive execution merges ranges that turn out small.
    """
    order = [by, *ties]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged.sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    return path


# Catalog database that holds the bucketed copies, so they never mix with user tables.
WORK_DATABASE = "gristmill_work"


def bucketed_copy(df: DataFrame, keys: Sequence[str], query: Callable[[DataFrame], DataFrame],
                  buckets: int | None = None) -> DataFrame:
    """Answer ``query`` from a copy of ``df`` bucketed on ``keys``, then drop the copy.

    The copy is hash-partitioned on ``keys`` in the same way as a shuffle, so every aggregate,
    window or join of ``query`` keyed on ``keys`` reads its buckets in place: several branches
    of one plan share a single shuffle of the data instead of each shuffling it again. Rows are
    repartitioned on ``keys`` first, so each task writes exactly one bucket file. The result is
    checkpointed to the shared folder before the copy is removed.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {WORK_DATABASE} LOCATION '{work_path(spark, WORK_DATABASE)}'")
    table = f"{WORK_DATABASE}.bucketed_{uuid.uuid4().hex[:12]}"
    path = work_path(spark, table.replace(".", "/"))
    (df.repartition(n, *keys).write.bucketBy(n, *keys).option("path", path)
       .mode("errorifexists").saveAsTable(table))
    try:
        return query(spark.table(table)).checkpoint(eager=True)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        remove_own_path(spark, path)
