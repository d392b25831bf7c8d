"""Choosing documents that resemble a target, by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from gristmill.llm.shingles import run_hashes, word_hashes
from gristmill.llm.storage import stored

BUCKETS = 10_000        # buckets into which words and word pairs are hashed
KEEP = 0.8              # share of the documents that is drawn


def _buckets(text: str | None, buckets: int) -> np.ndarray:
    words = word_hashes(text)
    return (np.concatenate([run_hashes(words, 1), run_hashes(words, 2)]) % np.uint64(buckets)).astype(np.int64)


def fit_ratio(docs: DataFrame, target: str, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket, the log of its share in the target's words and pairs against that in all texts.

    Both models count every text of ``docs``, and the target those where the boolean column
    ``target`` is true. Tasks add up their own counts, so what is gathered is one number per
    bucket. Each bucket counts once more than it occurs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, wanted = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            for text, chosen in zip(batch.column("text"), batch.column("chosen"), strict=True):
                counts = np.bincount(_buckets(text.as_py(), buckets), minlength=buckets)
                raw += counts
                if chosen.as_py():
                    wanted += counts
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "raw": raw, "wanted": wanted})

    rows = (docs.select("text", F.col(target).alias("chosen")).mapInArrow(count, "bucket long, raw long, wanted long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("wanted").alias("wanted")).collect())
    raw, wanted = np.ones(buckets), np.ones(buckets)
    for row in rows:
        raw[row.bucket] += row.raw
        wanted[row.bucket] += row.wanted
    return np.log(wanted / wanted.sum()) - np.log(raw / raw.sum())


def resample(docs: DataFrame, target: str, keep: float = KEEP, buckets: int = BUCKETS, seed: int = 1) -> DataFrame:
    """``docs`` without ``text``, with ``log_weight``, ``draw`` and ``selected``.

    A text's weight is how much likelier the target's model makes it than that of all texts.
    Adding Gumbel noise to its log and taking the greatest sums draws texts without replacement,
    in proportion to their weights. The noise depends on seed and ``doc_id`` alone, so a draw can
    be repeated. ``selected`` marks the share ``keep`` of the rows, rounded up; rows that tie with
    the last one are all selected. Null texts and texts without words weigh 1. Columns of
    ``docs`` named as the added ones are replaced.
    """
    docs = docs.drop("log_weight", "draw", "selected")
    ratio = fit_ratio(docs, target, buckets)
    others = docs.drop("text").columns
    schema = StructType([f for f in docs.schema.fields if f.name != "text"]).add("log_weight", DoubleType())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(ratio[_buckets(text.as_py(), buckets)].sum()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(weights, pa.float64())], names=[*others, "log_weight"])

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    drawn = stored(docs.mapInArrow(weigh, schema).withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))), "draws")
    last = nth_greatest(drawn, F.col("draw"), int(np.ceil(keep * drawn.count())))
    return drawn.withColumn("selected", F.col("draw") >= F.lit(last) if last is not None else F.lit(False))


def nth_greatest(rows: DataFrame, value: Column, n: int, few: int = 100_000) -> float | None:
    """The n-th greatest value, found by counting values in ever narrower ranges.

    No more than ``few`` values are ever sorted together, unless they are all equal.
    """
    values = rows.select(value.alias("v"))
    while n > 0:
        low, high, count = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
        if not count or low == high:
            return low
        if count <= few:
            return values.orderBy(F.desc("v")).offset(n - 1).limit(1).first()[0]
        step = (high - low) / 1000
        bins = values.groupBy(F.least(F.floor((F.lit(high) - F.col("v")) / step), F.lit(999)).alias("bin")).count().orderBy("bin").collect()
        for row in bins:
            if n <= row["count"]:
                values = values.where(F.least(F.floor((F.lit(high) - F.col("v")) / step), F.lit(999)) == row["bin"])
                break
            n -= row["count"]
    return None
