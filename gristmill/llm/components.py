"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.llm.storage import discard, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its smallest node.

    Alternating star contraction: each pass links a node's larger neighbours to its smallest one,
    then its smaller neighbours to the smallest of those. The passes needed grow with the
    logarithm of the graph's size. Minima are combined before they are shuffled, and the joins
    that follow can be split by key, so a node with very many edges does not fill one task.
    Each pass is written to the shared folder. Nodes without an edge to another node are absent.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        wide = (both.join(low, "a").where("b > a")
                .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        narrow = (wide.join(low, "a")
                  .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                            F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                          .alias("edge")).select("edge.*").where("a <> b").distinct())
        after = stored(narrow, "links")
        discard(links)
        links, before, state = after, state, _state(after)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the edge set, equal only if a pass has changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                           F.bit_xor(F.xxhash64("b", "a"))).first())
