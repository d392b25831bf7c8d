"""Hard negatives for embeddings: rows of other labels that score close to an anchor's positives."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristmill.llm.storage import stored

SCALE = 256             # components are compared as whole multiples of 1 / SCALE
POSITIVES = 5           # per anchor
NEGATIVES = 3           # per anchor and positive
WINDOW = (50, 95)       # percent of the positive's score that a negative must reach, and may not exceed
BLOCK_VALUES = 1_000_000    # numbers in a block of vectors; a task compares two blocks
TILE = 1_024            # vectors of each block that are multiplied at a time
LEAF = 32               # matrices with a side up to this are multiplied directly
LOWEST = -(1 << 52)     # stands for pairs that don't count; scores must lie above it


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` by Strassen's recursion, with seven products of quarters instead of eight.

    Odd sides are padded with zeros. All numbers are 64-bit integers, so sums are exact.
    """
    if min(*a.shape, b.shape[1]) <= LEAF:
        return a @ b
    shape = len(a), b.shape[1]
    rows, inner, columns = len(a) + 1 >> 1, len(b) + 1 >> 1, b.shape[1] + 1 >> 1
    a = np.pad(a, ((0, 2 * rows - len(a)), (0, 2 * inner - len(b))))
    b = np.pad(b, ((0, 2 * inner - len(b)), (0, 2 * columns - b.shape[1])))
    a11, a12, a21, a22 = a[:rows, :inner], a[:rows, inner:], a[rows:, :inner], a[rows:, inner:]
    b11, b12, b21, b22 = b[:inner, :columns], b[:inner, columns:], b[inner:, :columns], b[inner:, columns:]
    p1, p2, p3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    p4, p5 = product(a22, b21 - b11), product(a11 + a12, b22)
    p6, p7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:shape[0], :shape[1]]


class Heaps:
    """The best pairs of each anchor so far: greatest score first, of equal ones the smaller id."""

    def __init__(self, anchors: int, size: int):
        self.scores = np.full((anchors, size), LOWEST)
        self.ids = np.zeros((anchors, size), np.int64)

    def merge(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a tile of scores: a row per anchor, and a column per id, the ids ascending."""
        count, size = scores.shape[1], self.scores.shape[1]
        if count > size:
            # Numbers that differ within a row, and order it by score and then by id.
            order = scores * count + np.arange(count)[::-1]
            best = np.argpartition(order, count - size, axis=1)[:, count - size:]
            scores, ids = np.take_along_axis(scores, best, 1), ids[best]
        scores = np.hstack([self.scores[anchors], scores])
        ids = np.hstack([self.ids[anchors], np.broadcast_to(ids, (len(anchors), ids.shape[-1]))])
        best = np.lexsort((ids, -scores), axis=1)[:, :size]
        self.scores[anchors], self.ids[anchors] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


class Blocks:
    """A block of anchors and one of rows, each in order of their ids."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("id")
        self.labels = np.unique(table.column("label").to_numpy(), return_inverse=True)[1]
        self.ids = table.column("id").to_numpy()
        self.vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        is_anchor = table.column("anchor").to_numpy()
        self.anchors, self.rows = np.flatnonzero(is_anchor), np.flatnonzero(~is_anchor)
        self.positives = table.column("positives").take(self.anchors)
        if self.vectors.size and self.vectors.shape[1] * float(np.abs(self.vectors).max()) ** 2 >= -LOWEST / 2:
            raise OverflowError(f"scores of vectors with components as large as {np.abs(self.vectors).max() / SCALE} may not fit")

    def scores(self, anchors: np.ndarray, rows: np.ndarray):
        """``(anchors, rows, scores)`` for tiles of the given positions."""
        for i in range(0, len(anchors), TILE):
            for j in range(0, len(rows), TILE):
                a, r = anchors[i:i + TILE], rows[j:j + TILE]
                yield a, r, product(self.vectors[a], self.vectors[r].T)


def _positives(table: pa.Table, count: int) -> pa.Table:
    """The ``count`` best rows of each anchor's own label within a pair of blocks."""
    blocks, heaps = Blocks(table), Heaps(len(table), count)
    for label in np.unique(blocks.labels[blocks.anchors]):
        same = [side[blocks.labels[side] == label] for side in (blocks.anchors, blocks.rows)]
        for a, r, scores in blocks.scores(*same):
            scores[blocks.ids[a][:, None] == blocks.ids[r]] = LOWEST
            heaps.merge(a, scores, blocks.ids[r])
    anchor, place = np.nonzero(heaps.scores > LOWEST)
    return pa.table({"anchor_id": blocks.ids[anchor], "id": heaps.ids[anchor, place], "score": heaps.scores[anchor, place]})


def _negatives(table: pa.Table, count: int, window: tuple[int, int]) -> pa.Table:
    """The ``count`` best rows of other labels in the window below each anchor's positives."""
    blocks = Blocks(table)
    known = blocks.positives.to_pylist()
    most = max(map(len, known), default=0)
    goal = np.full((len(table), most), -1)      # a window below a negative score is empty
    for at, found in zip(blocks.anchors, known, strict=True):
        goal[at, :len(found)] = [p["score"] for p in found]
    heaps = [Heaps(len(table), count) for _ in range(most)]
    for a, r, scores in blocks.scores(blocks.anchors, blocks.rows):
        scores[blocks.labels[a][:, None] == blocks.labels[r]] = LOWEST
        for place, heap in enumerate(heaps):
            low, high = (limit * goal[a, place][:, None] for limit in window)
            heap.merge(a, np.where((low <= 100 * scores) & (100 * scores <= high), scores, LOWEST), blocks.ids[r])
    parts = []
    positive = dict(zip(blocks.anchors.tolist(), known, strict=True))
    for place, heap in enumerate(heaps):
        anchor, rank = np.nonzero(heap.scores > LOWEST)
        parts.append(pa.table({
            "anchor_id": blocks.ids[anchor], "positive_id": pa.array([positive[a][place]["id"] for a in anchor.tolist()], pa.int64()),
            "positive_score": goal[anchor, place], "id": heap.ids[anchor, rank], "score": heap.scores[anchor, rank]}))
    return pa.concat_tables(parts) if parts else _SCHEMA.empty_table()


_SCHEMA = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "id", "score")])


def hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", column: str = "embedding", label: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows for which ``anchor`` holds are searched for among all rows. A score is the inner product of
    two vectors in whole multiples of ``1 / SCALE``, rounded down. An anchor's positives are the
    rows of its label with the greatest scores; its negatives for each of them are the rows of
    other labels with the greatest scores within ``window`` percent of the positive's. Of equal
    scores, the smaller ``key`` comes first.

    Rows without key or label take no part, nor do null vectors and those with null or non-finite
    components. Vectors of different lengths are not compared. Of rows that repeat a key, the one
    with the smallest label and vector counts. Other columns don't matter, whatever their names.
    Pairs without a negative give no row, so an empty table gives none. Scores beyond 2**51 are an
    error.

    Anchors and rows are cut into blocks, and a task compares one block of each, keeping only the
    best of every anchor; the best of all blocks are merged afterwards. Positives are found first,
    since they fix the windows.
    """
    values = F.col(column)
    sound = F.forall(values, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    rows = (vectors.where(sound & F.col(key).isNotNull() & F.col(label).isNotNull())
            .groupBy(F.col(key).alias("id")).agg(F.min(F.struct(
                F.col(label).alias("label"), F.transform(values, lambda v: F.floor(v.cast("double") * SCALE)).alias("vector"),
                F.coalesce(anchor, F.lit(False)).alias("anchor"))).alias("row")).select("id", "row.*"))
    rows = stored(rows, "scaled-vectors")

    found = _compared(rows.where("anchor"), rows, lambda table: _positives(table, positives), "anchor_id long, id long, score long")
    best = _first(found, positives, "anchor_id").groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    anchors = rows.where("anchor").join(stored(best, "positives"), F.col("id") == F.col("anchor_id")).drop("anchor_id")
    found = _compared(anchors, rows, lambda table: _negatives(table, negatives, window),
                      ", ".join(f"{name} long" for name in _SCHEMA.names))
    return _first(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _first(pairs: DataFrame, count: int, *group: str) -> DataFrame:
    """The ``count`` best pairs of each group; all but these are dropped before the shuffle as well."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _compared(anchors: DataFrame, rows: DataFrame, search, schema: str) -> DataFrame:
    """What ``search`` finds in every pair of a block of anchors and a block of rows."""
    def blocks(side: DataFrame) -> int:
        return 1 + (side.agg(F.sum(F.size("vector"))).first()[0] or 0) // BLOCK_VALUES

    def dealt(side: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))))

    counts = blocks(anchors), blocks(rows)
    none = F.lit(None).cast("array<struct<id:bigint,score:bigint>>")
    if "positives" not in anchors.columns:
        anchors = anchors.withColumn("positives", none)
    sides = dealt(anchors, "anchor_block", counts[0], "row_block", counts[1]).unionByName(
        dealt(rows.withColumns({"anchor": F.lit(False), "positives": none}), "row_block", counts[1], "anchor_block", counts[0]))
    return sides.groupBy(F.size("vector"), "anchor_block", "row_block").applyInArrow(search, schema)
