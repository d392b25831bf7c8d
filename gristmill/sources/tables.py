"""Reading tables: plain scans, declared-schema reads and per-table storage figures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gristmill import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(root, f"{name}.parquet")


def table_scan(spark: SparkSession, source: str) -> DataFrame:
    """Every row and column of a table given by path or by catalog name.

    Nothing is read until an action runs; later ``select`` and ``where`` calls reach the Parquet
    scan as pruned columns and pushed filters.
    """
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table from ``root``; a known one (see :mod:`gristmill.schemas`) must have its declared
    columns and types."""
    declared = schemas.TABLES.get(name)
    df = spark.read.parquet(table_path(root, name))
    return df if declared is None else check_schema(df, declared)


def check_schema(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Fail on a missing or mistyped column; return the columns in declared order."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError("schema check failed: " + "; ".join(problems))
    return df.select([field.name for field in declared.fields])


def read_checked(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet with the schema stored in the files, then check it against ``declared``."""
    return check_schema(spark.read.parquet(path), declared)


def table_space(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, data files and stored bytes of a file-backed table, as one row.

    File names and sizes come from the ``_metadata`` column of the scan, so this is one pass of
    a partial aggregate: per file, then over files. No data leaves the executors.
    """
    per_file = (df.select(F.col("_metadata.file_path").alias("file_path"),
                          F.col("_metadata.file_size").alias("file_size"))
                .groupBy("file_path")
                .agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("file_size")))
    return per_file.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count("file_path").cast("bigint").alias("file_count"),
        F.coalesce(F.sum("file_size"), F.lit(0)).cast("bigint").alias("byte_count"))
