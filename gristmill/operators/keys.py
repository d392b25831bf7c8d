"""Gap-free consecutive surrogate keys, assigned in parallel.

``row_number()`` over an unpartitioned window would push the whole table through one task, and
``monotonically_increasing_id()`` leaves gaps. Instead the rows are range-partitioned and sorted
on a unique ordering, each task numbers its own rows, and every partition adds the row count of
the partitions before it. The per-partition counts are one row per partition, so the table of
offsets has a proven small size and is broadcast.

The numbered rows are checkpointed (written once to the shared checkpoint folder) before the
counts are taken: a physical partition number is only meaningful for one materialisation, and
two separately planned passes could sample different range bounds. The checkpoint also cuts
the lineage, so a lost executor re-reads the numbered rows instead of renumbering them.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gristmill.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id: partition index above bit 33, row index below


def identity_keys(df: DataFrame, order_by: Sequence[str], start: int = 1, step: int = 1,
                  key: str = "key", partitions: int | None = None, with_total: str | None = None) -> DataFrame:
    """Add ``key`` = ``start``, ``start + step``, ... following the order of ``order_by``.

    ``order_by`` must be unique over ``df`` for the keys to be repeatable. With ``with_total``
    the row count of ``df`` is added as that column (from the same offsets table, no extra
    pass). Keys continue across appends by passing ``start`` = last key + ``step``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    ordered = ranged.sortWithinPartitions(*order_by)
    mono = F.monotonically_increasing_id()
    numbered = (ordered.withColumn("_mono", mono)
                .withColumn("_part", F.shiftright(F.col("_mono"), _LOCAL_BITS))
                .withColumn("_local", F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
                .checkpoint(eager=True))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy("_part")
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_total"))
    # One row per partition: a proven bound, so the broadcast is safe at any data size.
    keyed = numbered.join(F.broadcast(offsets), on="_part", how="inner")
    keyed = keyed.withColumn(key, F.lit(start) + (F.col("_offset") + F.col("_local")) * F.lit(step))
    if with_total:
        keyed = keyed.withColumn(with_total, F.col("_total"))
    return keyed.drop("_mono", "_part", "_local", "_offset", "_total")
