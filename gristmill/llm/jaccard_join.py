"""Documents whose shingle sets overlap: a similarity join by T-occurrence search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.llm.components import connected_components
from gristmill.llm.shingles import shingle_set
from gristmill.llm.storage import BROADCAST_IDS, sized, stored

SHINGLE = 5             # words in a shingle
PERCENT = 80            # least intersection, in percent of the union
SCREEN = 0.3            # share of all shingles, by hash, that the first screening looks at
BLOCK = 1_000_000       # shingles that one task searches
PROBE_COST = 0.05       # weight of a long list's length against merging, in DivideSkip's choice


def similar_documents(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with ``n_shingles``, ``n_links`` and ``component_id``.

    Two documents are linked if ``100 * intersection >= percent * union`` of their shingle sets.
    ``n_links`` counts a document's links to other rows and ``component_id`` is the smallest
    ``doc_id`` that links lead to, its own included. Texts without words, null ones included, have
    no shingles and no links. Rows with equal sets are compared once, whatever their number; they
    and repeated rows are linked with each other. Ids may repeat: sets, not ids, tell documents
    apart. Columns of ``docs`` named as the added ones are replaced.

    1. Each text gives its set's size, a 64-bit key of the set, and the shingles below a fixed hash.
    2. A shingle that no other set has is a sure miss. Sets with more misses than a link allows
       are done; the rest, few in most corpora, go on with all their shingles.
    3. Shingles are ordered by the length of their inverted lists. With the longest lists left
       out, linked sets still share one of the others, so these lists group the sets that may link.
    4. Within blocks of such groups, short lists are merged and long ones probed (`block_links`).
    """
    docs = docs.drop("n_shingles", "n_links", "component_id")
    profiles = stored(_profiles(docs, shingle), "set-profiles")
    sets = stored(profiles.where("n_shingles > 0").groupBy("set_key").agg(
        F.max("n_shingles").alias("n_shingles"), F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "sets")
    allowed = F.floor(F.col("n_shingles") * (100 - percent) / 100)

    alone = (profiles.select("set_key", F.explode("screened").alias("shingle"))
             .groupBy("shingle").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last"))
             .where("set_key = last").groupBy("set_key").agg(F.count(F.lit(1)).alias("misses")))
    left = stored(sets.join(alone, "set_key", "left").where(F.coalesce("misses", F.lit(0)) <= allowed)
                  .select("set_key", F.col("first_id"), "copies"), "screened-sets")

    # One row of each remaining set is read again for all its shingles.
    ids = sized(left.select("first_id").distinct(), BROADCAST_IDS)
    full = (docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
            .mapInArrow(_set_reader(shingle), "set_key long, shingles array<long>")
            .join(left.select("set_key", "copies"), "set_key").dropDuplicates(["set_key"]))
    full = stored(full, "shingle-sets")

    groups = connected_components(_candidate_links(full, percent))
    found = stored(_searched(full, stored(groups, "candidate-groups"), percent), "set-links")
    parts = connected_components(found.select(F.col("set_key").alias("a"), F.col("other").alias("b")))
    parts = stored(parts, "set-components")
    degrees = found.groupBy("set_key").agg(F.sum("links").alias("links"))

    labelled = (sets.join(parts, F.col("set_key") == F.col("node"), "left")
                .withColumn("component", F.coalesce("component", "set_key")))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = stored(labelled.join(smallest, "component").join(degrees, "set_key", "left").select(
        "set_key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "set-labels")
    return (profiles.drop("screened").join(labelled, "set_key", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
            .select(*[c for c in docs.columns if c != "text"], "n_shingles", "n_links", "component_id"))


def _key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def _signed(values) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(part) for part in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, _signed(np.concatenate(parts) if parts else []))


def _profiles(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` without its text, with ``n_shingles, set_key, screened``."""
    limit = np.uint64(int(SCREEN * 2 ** 64))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle) for text in batch.column("text")]
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in kept], pa.array(map(len, sets), pa.int64()), _signed([_key(s) for s in sets]),
                 _lists([s[:np.searchsorted(s, limit)] for s in sets])],
                names=[*kept, "n_shingles", "set_key", "screened"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(profile, f"{kept}, n_shingles long, set_key long, screened array<long>")


def _set_reader(shingle: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([_signed([_key(s) for s in sets]), _lists(sets)], names=["set_key", "shingles"])
    return read


def _candidate_links(full: DataFrame, percent: int) -> DataFrame:
    """Edges that join all sets sharing one of the inverted lists that a linked pair must share.

    A set of n shingles misses at most ``n * (100 - percent) / 100`` of a linked one's. So of its
    shingles with the shortest lists, one more than that, at least one is in the other set, and
    the rarest such shingle is among the other's shortest lists as well. Lists of one set are the
    shortest of all; they take up places here and lead nowhere.
    """
    shingles = full.select("set_key", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    lengths = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    places = F.floor(F.col("n") * (100 - percent) / 100) + 1 - F.col("n") + F.size("lists")
    lists = (shingles.join(lengths, "shingle").groupBy("set_key")
             .agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("length", "shingle"))).alias("lists"))
             .select("set_key", F.explode(F.slice("lists", 1, F.greatest(places.cast("int"), F.lit(0)))).alias("list"))
             .select("set_key", "list.shingle"))
    lists = stored(lists, "short-lists")
    first = lists.groupBy("shingle").agg(F.min("set_key").alias("b"))
    return lists.join(first, "shingle").select(F.col("set_key").alias("a"), "b").distinct()


def _searched(full: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``(set_key, other, links)`` from searching all groups of candidate sets, block by block.

    Small groups share a block. A group beyond ``BLOCK`` shingles is cut into parts by hash, and
    each pair of its parts makes a block, so no task needs more than two parts at a time. Sets get
    their blocks by key, and only then are their shingles moved, once.
    """
    counts = full.select(F.col("set_key").alias("node"), F.size("shingles").alias("n"))
    sizes = stored(counts.join(groups, "node").groupBy("component").agg(F.sum("n").alias("size")), "group-sizes")
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bins = total // BLOCK + 1
    parts = F.floor(F.col("size") / BLOCK) + 1
    placed = (groups.join(sizes, "component").withColumn("parts", parts)
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with"))
              .withColumn("block", F.when(F.col("parts") > 1, F.xxhash64("component", "low", "high"))
                          .otherwise(F.pmod(F.xxhash64("component"), F.lit(bins)))))
    across = (F.col("low") != F.col("high")).alias("across")
    placed = sized(stored(placed.select(F.col("node").alias("set_key"), "block", "part", across), "set-blocks"))
    members = full.join(placed, "set_key").select("block", "set_key", "copies", "part", "across", "shingles")

    def search(rows: pa.Table) -> pa.Table:
        shingles = rows.column("shingles").combine_chunks()
        flat = shingles.flatten().to_numpy(zero_copy_only=False)
        counts = np.diff(shingles.offsets.to_numpy())
        keys, copies = rows.column("set_key").to_numpy(), rows.column("copies").to_numpy()
        part = np.where(rows.column("across").to_numpy(), rows.column("part").to_numpy(), -1)
        links, parent = block_links(flat, counts, copies, part, percent)
        return pa.table({"set_key": keys, "other": keys[parent], "links": links})

    return members.groupBy("block").applyInArrow(search, "set_key long, other long, links long")


def block_links(flat: np.ndarray, counts: np.ndarray, copies: np.ndarray, part: np.ndarray,
                percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within one block: per set, the rows it links to, and a set of its component.

    ``flat`` holds the shingles of all sets in turn, ``counts`` each set's number of them. Two
    sets with the same ``part`` of 0 or more are left to another block; -1 compares with all.

    Each set looks for partners no larger than itself, which must share at least T of its
    shingles. With its L longest inverted lists left out, a partner still occurs T - L times in
    the others. Those short lists are merged, and what occurs often enough is then looked up in
    the long lists by binary search, all lists of a block being one sorted array.
    """
    order = np.argsort(counts, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    sizes, weights, parts = counts[order], copies[order], part[order]
    _, lists = np.unique(flat, return_inverse=True)
    owners = np.repeat(rank, counts)
    n = len(counts)
    index = np.sort(lists * n + owners)             # list number and set, as one sorted number
    starts = np.searchsorted(index, np.arange(lists.max(initial=-1) + 2) * n)
    members = index % n
    bounds = np.concatenate([[0], np.cumsum(counts)])

    links, root = np.zeros(n, np.int64), np.arange(n)
    for q in range(n):
        row = order[q]
        own = lists[bounds[row]:bounds[row + 1]]
        least = -(-percent * sizes[q] // 100)
        lengths = starts[own + 1] - starts[own]
        own = own[np.argsort(lengths, kind="stable")]
        long = int((least - 1) / (PROBE_COST * np.log2(lengths.max() + 1) + 1))
        short, probed = own[:len(own) - long], own[len(own) - long:]
        begin, end = starts[short], starts[short + 1]
        wide = end - begin > 1
        begin, end = begin[wide], end[wide]
        if not len(begin):
            continue
        steps = np.repeat(begin - np.concatenate([[0], np.cumsum(end - begin)[:-1]]), end - begin)
        merged = members[steps + np.arange(len(steps))]
        merged = merged[(merged < q) & (sizes[merged] >= least)]
        some, shared = np.unique(merged, return_counts=True)
        enough = (shared >= least - long) & ((parts[some] < 0) | (parts[some] != parts[q]))
        some, shared = some[enough], shared[enough]
        if not len(some):
            continue
        wanted = probed[:, None] * n + some[None, :]
        at = np.minimum(np.searchsorted(index, wanted), len(index) - 1)
        shared = shared + (index[at] == wanted).sum(axis=0)
        some = some[100 * shared >= percent * (sizes[q] + sizes[some] - shared)]
        links[q] += weights[some].sum()
        links[some] += weights[q]
        for other in np.unique(root[some]):
            root[root == other] = root[q]
    return links[rank], order[root[rank]]
