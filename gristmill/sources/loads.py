"""Restartable loads: validation with quarantine, idempotent partition writes and
incremental appends driven by an arrival mark.

Every write goes through Spark's commit protocol, so a failed job leaves nothing visible. A
batch is recorded in a small manifest (``_batches`` beside the data, ignored by Parquet
readers) only after its data committed; a rerun after a stop redoes at most the unrecorded
batch, and because its rows and keys are computed deterministically and written with dynamic
partition overwrite, redoing it replaces identical files instead of adding copies.
"""

from __future__ import annotations

import os
import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gristmill.functions.scalar import ntz_literal
from gristmill.operators.keys import identity_keys
from gristmill.sources.layout import path_exists


def validate(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reject_reason``: the name of the first rule whose condition fails, else null.

    A rule is (name, condition that valid rows satisfy); a null condition counts as failing.
    """
    reason = None
    for name, ok in rules:
        failed = F.coalesce(~ok, F.lit(True))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return df.withColumn("reject_reason", reason)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def _manifest_path(target: str) -> str:
    return os.path.join(target, "_batches")


def committed_batches(spark: SparkSession, target: str) -> DataFrame | None:
    """Batches recorded as committed for ``target`` (mark, last_key), or None before the first."""
    path = _manifest_path(target)
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def _record_batch(spark: SparkSession, target: str, mark, last_key: int | None, mark_type: str) -> None:
    _record(spark.createDataFrame([(mark, last_key)], f"mark {mark_type}, last_key bigint"), target)


def _record(batches: DataFrame, target: str) -> None:
    """Record ``batches(mark, last_key)`` as committed, all in one file."""
    batches.select("mark", "last_key").coalesce(1).write.mode("append").parquet(_manifest_path(target))


def _last_committed(spark: SparkSession, target: str):
    """The last recorded mark and key, and how many batches are recorded."""
    manifest = committed_batches(spark, target)
    if manifest is None:
        return None, 0, 0
    row = manifest.agg(F.max("mark").alias("mark"), F.max("last_key").alias("last_key"), F.count("mark").alias("n")).first()
    return row["mark"], (row["last_key"] or 0), row["n"]


def _not_loaded(source: DataFrame, target: str, mark_of: Column, mark: Column, batches: int,
                key: Sequence[str]) -> DataFrame:
    """Rows from ``mark`` on that the recorded batches don't hold.

    More rows can arrive for the last mark itself, so its stored rows are compared by ``key``.
    """
    stored = source.sparkSession.read.parquet(target).where((F.col("batch") < batches) & (mark_of >= mark))
    return source.where(mark_of >= mark).join(stored.select(*key), on=list(key), how="left_anti").select(source.columns)


def append_keyed_batches(source: DataFrame, target: str, batch_of: Column, order_by: Sequence[str],
                         key: str = "key", max_batches: int | None = None) -> int:
    """Append the source's rows in batches (one per value of ``batch_of``, oldest first),
    numbering them with gap-free keys that continue from the last committed key.

    Rows are keyed within and across batches by ``order_by`` (which must be unique), so the
    final table gives each row its 1-based rank over the whole input. Each batch has a number
    and a record of its own. Up to ``max_batches`` pending ones are written by one job, into one
    partition, so that a long backlog does not become as many small files, and recorded together.
    A batch that was loaded while it was still growing is completed by the next call, as one more
    batch. Returns how many batches were written.
    """
    spark = source.sparkSession
    mark, last_key, number = _last_committed(spark, target)
    pending = source if mark is None else _not_loaded(source, target, batch_of, F.lit(mark), number, order_by)
    pending = pending.withColumn("_batch", batch_of)
    days = pending.select("_batch").distinct().orderBy("_batch")
    if max_batches is not None:
        days = days.limit(max_batches)
    days = [row[0] for row in days.collect()]
    if not days:
        return 0
    keyed = identity_keys(pending.where(F.col("_batch") <= F.lit(days[-1])), order_by, start=last_key + 1, key=key)
    numbers = spark.createDataFrame([(day, number + i) for i, day in enumerate(days)], "_batch date, batch int")
    write_partitions(keyed.join(F.broadcast(numbers), "_batch").drop("_batch").withColumn("load", F.lit(number)), target, ["load"])
    written = spark.read.parquet(target).where(F.col("load") == number)
    _record(written.groupBy("batch").agg(F.max(batch_of).alias("mark"), F.max(key).alias("last_key")), target)
    return len(days)


def load_new_rows(source: DataFrame, target: str, mark_col: str, schema: T.StructType, key: str | None = None) -> int:
    """Append the rows that arrived since the last load, cast to ``schema``.

    These are the rows whose ``mark_col`` is after the last recorded mark, and those at the mark
    whose ``key`` (by default the first column) is not stored yet. The rows of one run land in a
    partition numbered after the recorded runs, written with dynamic overwrite, and the new mark
    is recorded only after that write commits. A run repeated after a stop therefore rewrites the
    same partition (with every row it should hold) instead of adding a second copy. Returns the
    number of rows loaded.
    """
    spark = source.sparkSession
    mark, _, number = _last_committed(spark, target)
    new = source if mark is None else _not_loaded(
        source, target, F.col(mark_col), ntz_literal(mark), number, [key or schema.names[0]])
    typed = new.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    stats = typed.agg(F.max(mark_col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return 0
    write_partitions(typed.where(F.col(mark_col) <= ntz_literal(stats["hi"])).withColumn("batch", F.lit(number)), target, ["batch"])
    _record_batch(spark, target, stats["hi"], None, "timestamp_ntz")
    return int(stats["n"])


def publish(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``target`` by ``df``, all partitions at once.

    The rows go to a folder of their own, which becomes the current one when its name is recorded.
    Readers see all of the old rows or all of the new ones, also after a stop half-way, and a reader
    that has begun with the old ones can finish: earlier folders stay.
    """
    number = _last_committed(df.sparkSession, target)[2]
    folder = f"build-{number}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by).parquet(os.path.join(target, folder))
    _record_batch(df.sparkSession, target, folder, number, "string")


def published(spark: SparkSession, target: str) -> DataFrame:
    """The rows that :func:`publish` wrote last."""
    last = committed_batches(spark, target).agg(F.max_by("mark", "last_key")).first()[0]
    return spark.read.parquet(os.path.join(target, last))
