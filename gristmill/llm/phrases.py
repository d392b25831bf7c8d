"""Phrases whose words keep company, mined from occurrence relations that grow word by word."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristmill.llm import storage
from gristmill.llm.shingles import mixed
from gristmill.llm.storage import discard, stored

LONGEST = 4         # words in a phrase
SUPPORT = 30        # occurrences that a phrase needs
COVERED = 80        # percent of a phrase's count that a longer phrase around it needs to replace it
TOP = 2_000         # phrases per language

BLOCK_CHARS = 1_000_000     # text that is turned into occurrences at a time; a longer text is a block of its own
FILE_BLOCKS = 4             # blocks in a file, since a task buffers all those of a file
SLOTS = 27                  # a filter of frequent phrases has 2 ** SLOTS bits, 16 MB
RANGES = 11                 # counts by slot are added up in 2 ** RANGES groups
TOGETHER = 1_000_000        # occurrences that a task counts before it passes them on

BREAK = b"\n"       # stands between the pieces that phrases can't cross
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + 9 * BREAK)
# The occurrences of a block are packed: per place the number of its word, or 0 at a break, per number
# the word's 64-bit id, and the places at which phrases start, in order. Words start at every place but the
# breaks, so theirs are left out.
_OCCURRENCES = "words binary, ids binary, starts binary"
# Counts of phrases by hash, or by slot, the first 32 bits of it. They are packed per range of these.
_SLOTS = "range bigint, slots binary, n binary"
_PACKED = "range bigint, before binary, hash binary, n binary"
_WORDS = "lang string, phrase string, hash bigint, n bigint"
_COUNTS = "before bigint, hash bigint, n bigint"
_PARTS = "before bigint, last bigint, hash bigint, n bigint"
_KINDS = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}


def _blocks(batches: Iterator[pa.RecordBatch], frequent: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """For blocks of texts in one language, how often each word occurs, or the occurrences of the ``frequent`` ones."""
    def block(lang: str, texts: list[str]) -> pa.RecordBatch:
        plain = "\n".join(["", *texts]).encode().translate(_PLAIN).replace(BREAK, b" " + BREAK + b" ")
        tokens = pc.split_pattern(pa.array([plain], pa.large_binary()), pattern=b" ").values
        tokens = tokens.filter(pc.not_equal(tokens, b"")).dictionary_encode()
        words, names = tokens.indices.to_numpy(), tokens.dictionary         # a break comes first, so its number is 0
        seed = xxhash.xxh32_intdigest(lang)
        ids = np.array([xxhash.xxh3_64_intdigest(name, seed) for name in names.to_pylist()], np.uint64)
        if frequent is None:
            return _rows(_WORDS, lang=[lang] * len(ids[1:]), phrase=names[1:].cast(pa.string()), hash=ids[1:].view(np.int64), n=np.bincount(words)[1:])
        # Rare words can't be part of a frequent phrase, so they count as breaks.
        kept = _held(frequent.value, ids)
        kept[0] = False
        numbers = np.where(kept, np.cumsum(kept), 0).astype(np.int32)
        return _rows(_OCCURRENCES, words=[numbers[words].tobytes()], ids=[np.append(ids[:1], ids[kept]).tobytes()], starts=[b""])

    waiting: dict[str, list[str]] = {}
    sizes: Counter[str] = Counter()
    for batch in batches:
        for lang, text in zip(*batch.columns, strict=True):
            lang, text = lang.as_py(), text.as_py()
            waiting.setdefault(lang, []).append(text)
            sizes[lang] += len(text)
            if sizes[lang] >= BLOCK_CHARS:
                yield block(lang, waiting.pop(lang))
                del sizes[lang]
    yield from (block(lang, texts) for lang, texts in waiting.items())


def _rows(schema: str, **columns) -> pa.RecordBatch:
    fields = [field.split(" ") for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[name], _KINDS[kind]) for name, kind in fields], names=[name for name, _ in fields])


def _extended(batches: Iterator[pa.RecordBatch], size: int, likely: Broadcast | None) -> Iterator[tuple[np.ndarray, ...]]:
    """Per block its words and their ids, then start, hash of all words but the last, and hash of its phrases of ``size`` words.

    Words of a piece stand in consecutive places, and a break takes a place of its own. Phrases and
    words are both in order of their places, so joining a phrase with the word after it is a merge.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()       # the executor needs it for its counts
        for columns in zip(*(batch.column(name) for name in ("words", "ids", "starts")), strict=True):
            words, ids, starts = (np.frombuffer(packed.as_buffer(), kind) for packed, kind in zip(columns, (np.int32, np.uint64, np.int32)))
            if size == 2:
                starts = np.flatnonzero(words).astype(np.int32)
            last = np.append(words, np.int32(0))[starts + size - 1]
            starts, last = starts[last > 0], last[last > 0]
            before = reduce(lambda done, word: mixed(done) + word, (ids[words[starts + at]] for at in range(size - 1)))
            hashes = mixed(before) + ids[last]
            if likely is not None:
                kept = _held(likely.value, hashes)
                starts, before, hashes = starts[kept], before[kept], hashes[kept]
            yield words, ids, starts, before, hashes


def _together(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The arrays of consecutive ``parts`` joined, for some ``TOGETHER`` values at a time."""
    waiting, size = [], 0
    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size >= TOGETHER:
            yield tuple(map(np.concatenate, zip(*waiting)))
            waiting, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*waiting)))


def _packed(schema: str, keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """A row for each range of the sorted ``keys``, with the part of each column that belongs to it."""
    bits = keys.dtype.type(8 * keys.itemsize - RANGES)
    ranges, cuts = np.unique(keys >> bits, return_index=True)
    return _rows(schema, range=ranges.astype(np.int64), **{name: [part.tobytes() for part in np.split(values, cuts[1:])] for name, values in columns.items()})


def _slots(size: int):
    """How often phrases of ``size`` words have each slot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slots, in _together(((hashes >> np.uint64(32)).astype(np.uint32),) for *_, hashes in _extended(batches, size, None)):
            slots, n = np.unique(slots, return_counts=True)
            yield _packed(_SLOTS, slots, slots=slots, n=n.astype(np.int32))
    return run


def _often(support: int):
    """The slots of one range that have at least ``support`` phrases, as the least hash of each."""
    def run(counts: pa.Table) -> pa.Table:
        slots, n = (np.frombuffer(b"".join(counts.column(name).to_pylist()), kind) for name, kind in (("slots", np.uint32), ("n", np.int32)))
        slots, at = np.unique(slots, return_inverse=True)
        often = slots[np.bincount(at, n) >= support].astype(np.uint64) << np.uint64(32)
        return pa.table({"hash": often.view(np.int64)})
    return run


def _counted(size: int, likely: Broadcast):
    """How often the ``likely`` phrases of ``size`` words occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for before, hashes in _together(block[3:] for block in _extended(batches, size, likely)):
            hashes, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield _packed(_PACKED, hashes, before=before[first], hash=hashes, n=n.astype(np.int32))
    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed counts added up, some at a time, so a phrase can have more than one sum."""
    parts = (tuple(np.frombuffer(value.as_buffer(), kind) for value, kind in zip(row, (np.uint64, np.uint64, np.int32)))
             for batch in batches for row in zip(*(batch.column(name) for name in ("before", "hash", "n")), strict=True))
    for before, hashes, n in _together(parts):
        hashes, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        yield _rows(_COUNTS, before=before[first].view(np.int64), hash=hashes.view(np.int64), n=np.bincount(at, n).astype(np.int64))


def _grown(size: int, likely: Broadcast):
    """The occurrences of the ``likely`` phrases of ``size`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, ids, starts, *_ in _extended(batches, size, likely):
            # Words outside all frequent phrases can't be part of a longer one, so they count as breaks.
            left = np.zeros(len(words), np.int32)
            for at in range(size):
                left[starts + at] = words[starts + at]
            yield _rows(_OCCURRENCES, words=[left.tobytes()], ids=[ids.tobytes()], starts=[starts.tobytes()])
    return run


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted phrases with the id of their last word, which follows from their hash and that of the words before."""
    for batch in batches:
        before, hashes = (batch.column(name).to_numpy().view(np.uint64) for name in ("before", "hash"))
        last = (hashes - mixed(before)).view(np.int64)
        yield _rows(_PARTS, before=batch.column("before"), last=last, hash=batch.column("hash"), n=batch.column("n"))


def _filter(phrases: DataFrame) -> np.ndarray:
    """Bits that are set for the hashes of ``phrases``; its size does not depend on their number."""
    slot = F.shiftrightunsigned("hash", 64 - SLOTS)
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    bits = phrases.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    held = np.zeros(1 << SLOTS - 6, np.int64)
    held[bits.column("at").to_numpy()] = bits.column("bits").to_numpy()
    return held.view(np.uint64)


def _likely(occurrences: DataFrame, size: int, support: int) -> np.ndarray:
    """A filter of the phrases of ``size`` words whose slots occur at least ``support`` times."""
    return _filter(occurrences.mapInArrow(_slots(size), _SLOTS).groupBy("range").applyInArrow(_often(support), "hash bigint"))


def _held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(64 - SLOTS)
    return bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1) == 1


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, support: int = SUPPORT) -> tuple[DataFrame, list[DataFrame]]:
    """The number of words per language, and per length ``(lang, phrase, n)`` of the frequent phrases.

    The occurrences of each length are stored in the order of their places, block by block. They
    are extended by a merge join with the words. A phrase can only be frequent if its slot is, that
    is, if enough phrases share the first bits of its hash. So slots are counted first, in packed
    form, and only phrases of frequent slots are counted one by one and extended next. Frequent
    slots are looked up in a filter of fixed size, which can let others pass but loses none, and
    the count drops what it let pass. Phrases are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text is not null")
    counts = stored(texts.mapInArrow(lambda batches: _blocks(batches, None), _WORDS).groupBy("lang", "phrase", "hash")
                    .agg(F.sum("n").alias("n")), "words")
    totals, words = counts.groupBy("lang").agg(F.sum("n").alias("n")), counts.where(F.col("n") >= support)
    found, context = [words], docs.sparkSession.sparkContext
    frequent = context.broadcast(_filter(words))
    occurrences = storage.stored(texts.mapInArrow(lambda batches: _blocks(batches, frequent), _OCCURRENCES), "occurrences", FILE_BLOCKS)
    frequent.unpersist()
    for size in range(2, longest + 1):
        likely = context.broadcast(_likely(occurrences, size, support))
        groups = (occurrences.mapInArrow(_counted(size, likely), _PACKED).repartition("range").sortWithinPartitions("range")
                  .mapInArrow(_summed, _COUNTS).groupBy("hash", "before")
                  .agg(F.sum("n").alias("n")).where(F.col("n") >= support)
                  .select("before", "hash", "n").mapInArrow(_with_last, _PARTS))
        named = (groups.join(found[-1].select("lang", "phrase", F.col("hash").alias("before")), "before")
                 .join(words.select(F.col("phrase").alias("word"), F.col("hash").alias("last")), "last"))
        found.append(stored(named.select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "hash", "n"), "phrases"))
        if size < longest:
            grown = storage.stored(occurrences.mapInArrow(_grown(size, likely), _OCCURRENCES), "occurrences", FILE_BLOCKS)
            discard(occurrences)
            occurrences = grown
        likely.unpersist()
    discard(occurrences)
    return totals, [phrases.drop("hash") for phrases in found]


def _parts(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def _scored(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """``longer`` phrases with the cut at which their two parts attract each other least."""
    words = F.split("phrase", " ")
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "*", _parts(words, F.lit(1), F.col("k")).alias("first"), _parts(words, F.col("k") + 1, F.size(words)).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    # Decimals, since a million times a count may pass 64 bits.
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _covers(longer: DataFrame) -> DataFrame:
    """``(lang, phrase, most)``: shorter phrases within longer ones, and the greatest count of those."""
    words = F.split("phrase", " ")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda start: _parts(words, start, size))))
    return (longer.where(F.size(words) > 2).select("lang", F.explode(spans).alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.max("n").alias("most")))


def collocations(docs: DataFrame, longest: int = LONGEST, support: int = SUPPORT, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Reads ``lang`` and ``text`` only; other columns don't matter, whatever their names. Words are
    runs of characters other than blanks and breaks, A to Z in lower case. A phrase has two to
    ``longest`` words within one piece of text and occurs ``a >= support`` times, overlaps and
    repeated rows included. Its score is ``2000000 * a / (l + r)``, rounded down, where ``l`` and
    ``r`` count the two parts of the cut with the lowest score. ``n`` counts all words of the
    language. A phrase is left out if a longer one around it occurs ``covered`` percent as often.
    Equal scores are ordered by ``a``, then by phrase. A null language reads ``und``. Null and empty
    texts have no words, and an empty table gives an empty one. Texts are read whole.
    """
    totals, found = frequent_phrases(docs, longest, support)
    longer = reduce(DataFrame.unionByName, found[1:])
    best = (_scored(found[0].unionByName(longer), longer).join(_covers(longer), ["lang", "phrase"], "left")
            .where(F.col("most").isNull() | (100 * F.col("most") < covered * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
