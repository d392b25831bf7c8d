"""Intermediate tables in the shared folder, and joins that pick their strategy by counted size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.session import work_path
from gristmill.sources.layout import remove_own_path

# A side of a join is broadcast only if it has at most this many rows (a few dozen MB).
BROADCAST_ROWS = 100_000
BROADCAST_IDS = 1_000_000       # the same for rows of an id and little else


def stored(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back.

    Later steps then start from files that outlive any executor, and nothing is computed twice.
    Set ``file_rows``, the most rows of a file, if rows are large: a file's rows are buffered by
    the hundred when written and by the thousand when read, whatever their size.
    """
    path = work_path(df.sparkSession, name, fresh=True)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the files of a table made by :func:`stored` that nothing will read again."""
    for folder in {file.rsplit("/", 1)[0] for file in df.inputFiles()}:
        remove_own_path(df.sparkSession, folder)


def sized(side: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``side`` marked for broadcast if it is small by count; otherwise Spark shuffles the join.

    ``side`` should be a stored table, since counting it reads it.
    """
    few = side.limit(rows + 1).count() <= rows
    return F.broadcast(side) if few else side


def own_prefix(df: DataFrame) -> str:
    """Underscores that no column of ``df`` starts with, for the names of columns added on the way."""
    return "_" * (1 + max((len(name) - len(name.lstrip("_")) for name in df.columns), default=0))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
