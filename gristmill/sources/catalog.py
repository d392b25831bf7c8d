"""Catalog tables: typed creation, positional inserts and constant relations."""

from __future__ import annotations

import uuid
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 replace: bool = False, partition_by: Sequence[str] = ()) -> str:
    """Create a typed Parquet table ``name`` stored at ``location`` (a shared folder).

    A dotted name creates its namespace first. With ``replace`` an existing definition is dropped
    and the new, empty table gets a folder of its own beside ``location``; old files stay.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        location = f"{location}-{uuid.uuid4().hex[:12]}"
    partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{partitioned} "
              f"LOCATION '{location}'")
    return name


def insert_select(df: DataFrame, table: str, columns: Sequence[str] | None = None,
                  overwrite: bool = False) -> None:
    """Insert a query result by position, cast to the table's declared types.

    With ``columns`` the values go to those columns and the others are null. Under ANSI mode a
    value that does not fit its declared type fails the insert instead of becoming null.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    names = list(columns) if columns else [f.name for f in target.fields]
    if len(names) != len(df.columns):
        raise ValueError(f"{len(df.columns)} values for {len(names)} columns of {table}")
    by_name = {name: F.col("`" + given.replace("`", "``") + "`") for name, given in zip(names, df.columns)}
    select = []
    for field in target.fields:
        if field.name in by_name:
            select.append(by_name[field.name].cast(field.dataType).alias(field.name))
        else:
            select.append(F.lit(None).cast(field.dataType).alias(field.name))
    df.select(*select).write.insertInto(table, overwrite=overwrite)


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A relation of constants (``SELECT`` without ``FROM``), for small lookup lists only."""
    return spark.createDataFrame(list(rows), schema)
