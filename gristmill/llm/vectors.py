"""Near-duplicate vectors: inverted lists with product-quantised residuals, and an exact re-check."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.llm.components import connected_components
from gristmill.llm.storage import own_prefix, stored

COSINE = 0.9
SAMPLE = 20_000         # vectors that lists and codes are fitted on, at most
LIST_ROWS = 1_000       # vectors for which one more inverted list is made
MOST_LISTS = 1_024
PROBES = 12             # lists that are searched for each vector
SUBSPACES = 16          # parts of a residual, each with a code of its own
CODES = 256
BLOCK_ROWS = 4_000      # vectors of a list, and vectors looked up in it, that one task takes at a time


@dataclass(frozen=True)
class Codebook:
    """Cells of the inverted lists, their middles, and per subspace the vectors that codes stand for."""

    cells: np.ndarray       # centres x dimensions, list by list
    starts: np.ndarray      # per list, its first cell
    centres: np.ndarray     # lists x dimensions
    words: np.ndarray       # subspaces x codes x dimensions / subspaces

    def probes(self, unit: np.ndarray, count: int) -> np.ndarray:
        """Per vector, the lists with the nearest cells, nearest first."""
        far = np.minimum.reduceat((self.cells ** 2).sum(axis=1) - 2 * unit @ self.cells.T, self.starts, axis=1)
        return np.argsort(far, axis=1, kind="stable")[:, :count].astype(np.int32)

    def encode(self, residual: np.ndarray) -> np.ndarray:
        parts = residual.reshape(len(residual), len(self.words), -1)
        return np.stack([_nearest(parts[:, m], self.words[m]) for m in range(len(self.words))], axis=1).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([self.words[m][codes[:, m]] for m in range(len(self.words))], axis=1)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _merged(centres: np.ndarray, cosine: float) -> np.ndarray:
    """Per centre the number of its list: centres whose directions are linked, also by way of others, share one."""
    unit = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    linked, lists = unit @ unit.T >= cosine, np.full(len(centres), -1)
    for first in range(len(centres)):
        if lists[first] < 0:
            number, reached = lists.max() + 1, np.array([first])
            while len(reached):
                lists[reached] = number
                reached = np.flatnonzero(linked[reached].any(axis=0) & (lists < 0))
    return lists


def _units(vectors: pa.ListArray) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def fit_codebook(vectors: DataFrame, lists: int, cosine: float = COSINE, seed: int = 1) -> Codebook:
    """Fit lists and codes on the ``SAMPLE`` rows of ``vectors(key, vector)`` with the least keys."""
    rows = vectors.orderBy("key").limit(SAMPLE).toArrow()
    return _fitted(_units(rows.column("vector").combine_chunks()), lists, cosine, seed)


def _fitted(unit: np.ndarray, lists: int, cosine: float, seed: int = 1) -> Codebook:
    """At most ``lists`` lists. Centres within link distance share one, so a tight group is not split."""
    rng = np.random.default_rng(seed)
    cells = _k_means(unit, lists, rng)
    number = _merged(cells, cosine)
    cells, number = cells[np.argsort(number, kind="stable")], np.sort(number)
    home = number[_nearest(unit, cells)]
    starts = np.flatnonzero(np.diff(number, prepend=-1))
    centres = np.add.reduceat(cells, starts) / np.bincount(number)[:, None]
    residual = unit - centres[home]
    subspaces = next(m for m in range(min(SUBSPACES, unit.shape[1]), 0, -1) if unit.shape[1] % m == 0)
    parts = residual.reshape(len(unit), subspaces, -1)
    words = [_k_means(parts[:, m], CODES, rng) for m in range(subspaces)]
    return Codebook(cells, starts, centres, np.stack(words))


def similar_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", cosine: float = COSINE,
                    probes: int = PROBES) -> DataFrame:
    """``vectors`` without ``column``, with ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if the cosine of their vectors, in double precision, is at least
    ``cosine``. ``component_id`` is the smallest key that links lead to, and ``kept`` marks the
    rows that are their component's own. Equal vectors are searched once, whatever their number.
    Null, empty and zero vectors, and those with null or non-finite values, link with nothing.
    Vectors of different lengths are never linked; each length has lists and codes of its own.
    An empty table gives an empty result. Columns named as the added ones are replaced.

    Every vector is stored in the inverted list of its nearest centre, as codes of its residual,
    and looked up in ``probes`` lists. Centres within link distance of each other share a list, so
    a tight group of any size stays together. Its distances to a list's rows come from a table per
    subspace. A row's known coding error bounds how far they can be off, so the exact cosine is
    computed for all rows that can reach the limit and for few others. What is missed are pairs
    in which neither vector's probes include the other's list.
    """
    vectors = vectors.drop("n_links", "component_id", "kept")
    values, hashed = F.col(column), own_prefix(vectors) + "key"
    sound = (F.size(values) > 0) & F.forall(values, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0)
    keyed = vectors.withColumn(hashed, F.when(F.coalesce(sound, F.lit(False)), F.xxhash64(values)))
    rows = stored(keyed.where(F.col(hashed).isNotNull()).groupBy(F.col(hashed).alias("key")).agg(
        F.count(F.lit(1)).alias("copies"), F.min(key).alias("first_id"), F.first(column).alias("vector")), "vectors")
    found = rows.select("key", F.col("key").alias("other"), F.col("copies").alias("links")).where("false")
    for length, count in rows.groupBy(F.size("vector")).count().where("count > 1").orderBy("count").collect():
        alike = rows.where(F.size("vector") == length)
        lists = int(min(MOST_LISTS, max(1, count // LIST_ROWS)))
        found = found.unionByName(stored(_searched(alike, fit_codebook(alike, lists, cosine), cosine, probes), "vector-links"))

    parts = connected_components(found.select(F.col("key").alias("a"), F.col("other").alias("b")))
    degrees = found.groupBy("key").agg(F.sum("links").alias("links"))
    parts = (rows.drop("vector").join(parts, F.col("key") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "key")))
    smallest = parts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = (parts.join(smallest, "component").join(degrees, "key", "left")
              .select(F.col("key").alias(hashed), "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (keyed.drop(column).join(stored(labels, "vector-labels"), hashed, "left")
            .withColumn("n_links", F.coalesce("n_links", F.lit(0))).withColumn("component_id", F.coalesce("component_id", key))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
            .select(*[c for c in vectors.columns if c != column], "n_links", "component_id", "kept"))


def _searched(rows: DataFrame, book: Codebook, cosine: float, probes: int) -> DataFrame:
    """``(key, other, links)``: per task, rows linked to each vector, and one of its component."""
    def index(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _units(batch.column("vector"))
            near = book.probes(unit, probes)
            codes = book.encode(unit - book.centres[near[:, 0]])
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "copies": batch.column("copies"), "vector": batch.column("vector"),
                "probes": pa.array(list(near), pa.list_(pa.int32())), "codes": pa.array([c.tobytes() for c in codes], pa.binary())})

    schema = f"key long, copies long, vector {rows.schema['vector'].dataType.simpleString()}, probes array<int>, codes binary"
    indexed = stored(rows.select("key", "copies", "vector").mapInArrow(index, schema), "vector-index")
    # A list is cut into blocks, and so are the vectors looked up in it; each pair of blocks is a task.
    homes = indexed.groupBy(F.get("probes", F.lit(0)).alias("list")).agg(F.count(F.lit(1)).alias("rows"))
    seekers = indexed.select(F.explode("probes").alias("list")).groupBy("list").agg(F.count(F.lit(1)).alias("seekers"))
    cuts = F.broadcast(homes.join(seekers, "list").select(      # a row per list, so MOST_LISTS at most
        "list", F.ceil(F.col("rows") / BLOCK_ROWS).alias("row_blocks"), F.ceil(F.col("seekers") / BLOCK_ROWS).alias("seeker_blocks")))

    def block(count: str):
        return F.pmod(F.xxhash64("key"), F.col(count))

    def spread(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    stored_rows = (indexed.withColumn("list", F.get("probes", F.lit(0))).join(cuts, "list").withColumn("stored", F.lit(True))
                   .withColumn("row_block", block("row_blocks")).withColumn("seeker_block", spread("seeker_blocks")))
    sought = (indexed.withColumn("list", F.explode("probes")).join(cuts, "list").withColumn("stored", F.lit(False))
              .withColumn("seeker_block", block("seeker_blocks")).withColumn("row_block", spread("row_blocks")))

    def search(table: pa.Table) -> pa.Table:
        is_row = table.column("stored").to_numpy()
        return _linked(table.filter(pa.array(is_row)), table.filter(pa.array(~is_row)), book, cosine)

    return (stored_rows.unionByName(sought).groupBy("list", "row_block", "seeker_block")
            .applyInArrow(search, "key long, other long, links long"))


def _linked(rows: pa.Table, seekers: pa.Table, book: Codebook, cosine: float, step: int = 256) -> pa.Table:
    """Links between the rows of a list and the vectors looked up in it, each pair counted once.

    A pair can come up twice, in either one's list. Both sides know each other's probes, so the
    vector with the smaller key leaves the pair to the other if that one looks it up too.
    """
    if not len(rows) or not len(seekers):
        return pa.table({name: pa.array([], pa.int64()) for name in ("key", "other", "links")})
    row_units, units = (_units(t.column("vector").combine_chunks()) for t in (rows, seekers))
    row_keys, keys = rows.column("key").to_numpy(), seekers.column("key").to_numpy()
    row_copies, copies = rows.column("copies").to_numpy(), seekers.column("copies").to_numpy()
    row_probes, probes = (np.array(t.column("probes").to_pylist()) for t in (rows, seekers))
    codes = np.frombuffer(b"".join(rows.column("codes").to_pylist()), np.uint8).reshape(len(rows), -1)
    centre = book.centres[row_probes[0, 0]]
    slack = np.linalg.norm(row_units - centre - book.decode(codes), axis=1) + 1e-9

    row_links, links = np.zeros(len(rows), np.int64), np.zeros(len(seekers), np.int64)
    # Components among rows and seekers, as the smallest position met so far.
    root = np.arange(len(rows) + len(seekers))
    for at in range(0, len(seekers), step):
        part = units[at:at + step]
        near = np.repeat((part @ centre)[:, None], len(rows), axis=1)
        for m, words in enumerate(book.words):
            width = words.shape[1]
            near += (part[:, m * width:(m + 1) * width] @ words.T)[:, codes[:, m]]
        s, r = np.nonzero(near >= cosine - slack)
        exact = np.einsum("ij,ij->i", part[s], row_units[r])
        s, r = s[exact >= cosine] + at, r[exact >= cosine]
        also = (row_probes[r] == probes[s, 0][:, None]).any(axis=1)
        mine = (keys[s] != row_keys[r]) & (~also | (keys[s] > row_keys[r]))
        s, r = s[mine], r[mine]
        np.add.at(links, s, row_copies[r])
        np.add.at(row_links, r, copies[s])
        for seeker in np.unique(s):
            met = np.unique(root[np.append(r[s == seeker], len(rows) + seeker)])
            root[np.isin(root, met)] = met[0]
    every = np.concatenate([row_keys, keys])
    total = np.concatenate([row_links, links])
    some = total > 0
    return pa.table({"key": every[some], "other": every[root[some]], "links": total[some]})
