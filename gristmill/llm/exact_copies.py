"""Documents with equal contents: combined locally, then in salted digest groups, then globally."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.llm.storage import own_prefix, sized, stored

BLANKS = " \t\n\v\f\r"      # white space, which makes no difference between contents
SALTS = 16                  # parts in which the copies of one content are merged before they meet


def content() -> Column:
    """What is compared of ``text``: all of it but white space. A null text counts as empty."""
    return reduce(lambda text, blank: F.replace(text, F.lit(blank), F.lit("")), BLANKS, F.coalesce("text", F.lit("")))


def sha256(value: Column) -> Column:
    return F.unhex(F.sha2(value.cast("binary"), 256))


def exact_copies(docs: DataFrame, key: str = "doc_id", salts: int = SALTS,
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``docs`` with ``digest``, ``keep_id``, ``group_size`` and ``kept``: one row stays of each content.

    The row with the longest text stays, white space included, and of equally long ones that with
    the smallest ``key`` (an integer; a null one comes last). Rows that repeat a key share its
    fate. Texts of any length, empty ones and null ones, which count as empty, are compared whole.
    Columns of ``docs`` named as the added ones are replaced. An empty table gives an empty one.

    Each task first combines the copies it has read, so a content sends one row per task, however
    many copies there are. These rows are merged in ``salts`` parts per digest, and the winners of
    the parts with each other. The content itself is compared at every step, so texts that only
    share their ``digest`` stay apart.
    """
    docs = docs.drop("digest", "keep_id", "group_size", "kept")
    back = F.bitwise_not(F.col(key))        # turns the order of ids around
    rows = docs.select(digest(content()).alias("digest"), content().alias("content"), (F.spark_partition_id() % salts).alias("salt"),
                       F.struct(F.char_length(F.coalesce("text", F.lit(""))).alias("length"), back.alias("back")).alias("best"))
    parts = rows.groupBy("digest", "salt", "content").agg(F.max("best").alias("best"), F.count(F.lit(1)).alias("n"))
    # Dealt by digest alone, the winners need no further shuffle to find digests with several contents.
    groups = parts.repartition("digest").groupBy("digest", "content").agg(F.max("best").alias("best"), F.sum("n").alias("n"))
    copies = stored(groups.groupBy("digest").agg(F.count(F.lit(1)).alias("contents"), F.max("best").alias("best"), F.max("n").alias("n"))
                    .where("contents > 1 or n > 1"), "repeated-contents")

    _ = own_prefix(docs)
    same = F.col("digest") == F.col(f"{_}digest")
    if not copies.where("contents > 1").isEmpty():
        copies = stored(groups.where("n > 1"), "repeated-contents")
        same &= content() == F.col(f"{_}content")
    copies = copies.select([F.col(name).alias(_ + name) for name in copies.columns])
    alone = F.col(f"{_}n").isNull()
    return (docs.withColumn("digest", digest(content())).join(sized(copies), same, "left")
            .withColumn("keep_id", F.when(alone, F.col(key)).otherwise(F.bitwise_not(F.col(f"{_}best.back"))))
            .withColumn("group_size", F.coalesce(f"{_}n", F.lit(1)))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("keep_id"))).select(*docs.columns, "digest", "keep_id", "group_size", "kept"))
