"""Relational operators over DataFrames: filters, joins, set operations, sorts and key checks.

Each takes column names as parameters and knows nothing about particular tables. They only
build logical plans; Catalyst pushes filters and column pruning down to the scan and picks the
join algorithm from size statistics, re-planned at run time by adaptive execution.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gristmill.session import checkpoint_root


def _lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        value = Decimal(str(value))
    return F.lit(value)


def filter_between(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= column <= hi``, both ends included; null never qualifies.

    Numeric bounds become exact decimal literals so a decimal column is compared exactly, and
    the predicate on a stored column is pushed to the Parquet scan (row-group skipping).
    """
    return df.where(F.col(column).between(_lit(lo), _lit(hi)))


def filter_null(df: DataFrame, column: str, is_null: bool = True) -> DataFrame:
    """``IS NULL`` or ``IS NOT NULL`` on one column."""
    return df.where(F.col(column).isNull() if is_null else F.col(column).isNotNull())


def contains_ignore_case(column: str | Column, pattern: str) -> Column:
    """Substring test without regard to case. The pattern is literal text: ``_`` and ``%`` are
    ordinary characters, unlike in ``LIKE``."""
    col = F.col(column) if isinstance(column, str) else column
    return F.instr(F.lower(col), pattern.lower()) > 0


def filter_like(df: DataFrame, column: str, include: str, exclude: str | None = None) -> DataFrame:
    """Rows whose text contains ``include`` and not ``exclude``, ignoring case. Null text is
    dropped (the test is null, not true)."""
    cond = contains_ignore_case(column, include)
    if exclude is not None:
        cond = cond & ~contains_ignore_case(column, exclude)
    return df.where(cond)


def cte_query(spark: SparkSession, sql: str, **relations: DataFrame) -> DataFrame:
    """Run a SQL text (``WITH`` clauses welcome) whose ``{name}`` placeholders are DataFrames."""
    return spark.sql(sql, **relations)


def stage_table(df: DataFrame, schema: T.StructType, persist: bool = False) -> DataFrame:
    """Hold an intermediate result with declared column types, repeats kept.

    By default the stage stays a lazy plan, so Spark can still push filters through it and
    size the following join from runtime statistics. ``persist=True`` materialises it for a
    result that several later queries read (memory first, spilling to disk).
    """
    staged = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if persist:
        from pyspark import StorageLevel
        staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    return staged


def with_staged(df: DataFrame, schema: T.StructType, query: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Answer ``query``, which reads the stage of ``df`` several times, then release the stage.

    The result is checkpointed first, so it no longer needs the stage.
    """
    checkpoint_root(df.sparkSession)
    staged = stage_table(df, schema, persist=True)
    try:
        return query(staged).checkpoint(eager=True)
    finally:
        staged.unpersist()


def inner_join_staged(headers: DataFrame, staged: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join that yields one row per staged row with a match (not a semi-join:
    a key staged three times returns its header three times). Null keys never match."""
    return staged.join(headers, on=on, how="inner")


def left_join(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left outer equi-join: every row of ``df`` is kept; unmatched rows get nulls."""
    return df.join(other, on=on, how="left")


def outer_apply(df: DataFrame, table_fn: Callable[[Callable[[str], Column]], DataFrame],
                alias: str = "outer_row") -> DataFrame:
    """Call a correlated table function for every row, keeping rows for which it is empty.

    ``table_fn(outer)`` builds the function's result, using ``outer(name)`` to refer to the
    current row's column (give the inner relation its own alias when names clash). Spark
    decorrelates the lateral subquery; with an equality correlation it becomes an ordinary left
    outer equi-join, which adaptive execution can broadcast or split for skew.
    """
    left = df.alias(alias)
    return left.lateralJoin(table_fn(lambda name: F.col(f"{alias}.{name}").outer()), how="left")


def sort_ascending(df: DataFrame, *keys: str) -> DataFrame:
    """Total ascending order on ``keys`` (a range-partitioned sort, not a per-partition one)."""
    return df.orderBy(*[F.col(k).asc() for k in keys])


def sort_by_aggregate(df: DataFrame, alias: str, *tie_break: str) -> DataFrame:
    """Descending order on an aggregate column, optionally with ascending tie-breaks."""
    return df.orderBy(F.col(alias).desc(), *[F.col(k).asc() for k in tie_break])


def sort_bounded(df: DataFrame, *order: Column) -> DataFrame:
    """Total order of a result whose row count is bounded by construction, such as one row per
    calendar day. The rows are gathered into one partition and sorted there, which skips the
    sampling pass and range shuffle of a distributed sort; the work before it stays parallel.
    Use :func:`sort_ascending` or ``orderBy`` for results that grow with the data.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def top_k(df: DataFrame, k: int, by: str, tie_break: Sequence[str], descending: bool = True) -> DataFrame:
    """The first ``k`` rows by ``by`` (largest first by default), ties broken by ``tie_break``
    ascending. Planned as ``TakeOrderedAndProject``: each task keeps only its best ``k`` rows,
    so the whole table is ranked without a full sort or a shuffle of every row."""
    first = F.col(by).desc() if descending else F.col(by).asc()
    return df.orderBy(first, *[F.col(c).asc() for c in tie_break]).limit(k)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Positional union of several relations with duplicates removed (nulls are equal)."""
    if not dfs:
        raise ValueError("union_distinct needs at least one input")
    return reduce(lambda a, b: a.union(b), dfs).distinct()


def lookup_name(df: DataFrame, objects: DataFrame, key: str, name_col: str = "name",
                alias: str = "obj_name", default: str | None = None,
                keep: Sequence[str] = ()) -> DataFrame:
    """Attach the name of ``df[key]`` from a dimension table, ``default`` (or null) if unknown."""
    dim = objects.select(F.col(key), F.col(name_col).alias(alias), *[F.col(c) for c in keep])
    out = df.join(dim, on=key, how="left")
    if default is not None:
        out = out.withColumn(alias, F.coalesce(F.col(alias), F.lit(default)))
    return out


def primary_key_check(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are null (in any part) or repeated, with their row counts.

    One partial aggregate plus a shuffle of one row per distinct key; an empty result means the
    key holds. A hot key costs one counter, not one task.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where((F.col("row_count") > 1) | any_null))


def exact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct row: rows equal in every column (nulls equal) collapse to one."""
    return df.distinct()


def dedup_on_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for inputs whose rows with equal keys are known to be exact copies."""
    return df.dropDuplicates(list(keys))
