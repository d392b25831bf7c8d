"""Placing rows into shards by a tree of weighted hash draws."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristmill.llm.storage import stored

# region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, regions: int = 2, racks: int = 2) -> Tree:
    """``shards`` shards of weight 1, dealt in turn to ``regions`` regions of ``racks`` racks."""
    tree: Tree = {}
    for shard in range(shards):
        region, rack = f"region{shard % regions}", f"rack{shard // regions % racks}"
        tree.setdefault(region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region of its own.

    All old regions keep their weights, so the only rows that move are those the new region
    wins, and they all land in the new shard.
    """
    return tree | {f"region-of-{shard}": {"rack0": {shard: weight}}}


def shard_tree(shards: int, first: int = 16) -> Tree:
    """The tree of ``shards`` shards of a store that began with ``first``.

    The first ones are dealt evenly to regions and racks; each later one has a region of its own.
    So there is one layout for every number of shards, and raising it only moves rows into the new shards.
    """
    return reduce(grown, range(first, shards), even_tree(min(shards, first)))


def _weight(node: float | dict) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _draw(key: Column, path: str, children: dict) -> Column:
    """The child that wins a weighted draw: the least of ``-ln(u) / weight``, u hashed per child.

    A child's draw depends on the key, the child's path and its own weight alone, so changing
    one weight moves rows only to or from that child.
    """
    tickets = []
    for name, node in children.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        tickets.append(F.struct((-F.log(uniform) / F.lit(float(_weight(node)))).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*tickets))["name"] if len(tickets) > 1 else F.lit(next(iter(children)))


def place(df: DataFrame, key: str, tree: Tree, shard: str = "shard") -> DataFrame:
    """Add the column ``shard``: the leaf reached from ``key`` through region, rack and shard.

    Only expressions are added; no row is moved. Rows with equal keys, null included, share a
    shard. Columns of ``df`` that are already called ``shard`` are replaced.
    """
    def choose(cases: list[tuple[Column, Column]]) -> Column:
        return reduce(lambda rest, case: F.when(case[0], case[1]).otherwise(rest), cases[1:], cases[0][1])

    region, rack = F.col("_region"), F.col("_rack")
    return (df.withColumn("_region", _draw(F.col(key), "", tree))
            .withColumn("_rack", choose([(region == r, _draw(F.col(key), r, racks)) for r, racks in tree.items()]))
            .withColumn(shard, choose([((region == r) & (rack == k), _draw(F.col(key), f"{r}/{k}", shards))
                                       for r, racks in tree.items() for k, shards in racks.items()]))
            .drop("_region", "_rack"))


def with_slots(df: DataFrame, shard: str = "shard") -> DataFrame:
    """Number the rows of every shard from 0 without gaps, as the column ``slot``.

    The rows are written first. Each file numbers its own rows per shard, and the counts of the
    files before it give its first slot, so no task sees a whole shard.
    """
    rows = stored(df, "placed").select("*", F.col("_metadata.file_path").alias("_file"),
                                       F.col("_metadata.row_index").alias("_row"))
    starts = (rows.groupBy(shard, "_file").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.sum("_n").over(Window.partitionBy(shard).orderBy("_file")) - F.col("_n"))
              .drop("_n"))
    own = F.row_number().over(Window.partitionBy(shard, "_file").orderBy("_row")) - 1
    return (rows.withColumn("_own", own).join(starts, [shard, "_file"])
            .withColumn("slot", F.col("_start") + F.col("_own")).drop("_file", "_row", "_own", "_start"))


def shard_documents(docs: DataFrame, tree: Tree, more: Tree | None = None) -> DataFrame:
    """Per document: ``doc_id, size, text_crc32, shard, slot`` and its shard under ``more``.

    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` the unsigned CRC-32 of these
    bytes; a null text counts as none. Repeated rows are placed together, each in its own slot.
    An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = place(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32")), "doc_id", tree)
    if more is None:
        rows = rows.withColumn("grown_shard", F.lit(None).cast("int"))
    else:
        rows = place(rows, "doc_id", more, "grown_shard")
    return with_slots(rows)
