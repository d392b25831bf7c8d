"""Finding benchmark passages in documents by a prefix-filtered join of word windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristmill.llm.storage import sized, stored

WINDOW = 10

# Words are runs of ASCII letters and digits and of characters beyond ASCII, A to Z in lower case.
ASCII = [chr(code) for code in range(128)]
CAPITALS = [c for c in ASCII if c.isupper()]
BREAKS = [c for c in ASCII if not c.isalnum()]


def _words(text: Column) -> Column:
    """The words of a text; translating it first is several times faster than matching a regex."""
    plain = F.translate(F.coalesce(text, F.lit("")), "".join(CAPITALS + BREAKS), "".join(CAPITALS).lower() + " " * len(BREAKS))
    return F.array_remove(F.split(plain, " "), "")


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``(item_id, window, length)``: every run of ``size`` words of an item, once each.

    A window is written as its words with spaces between. An item of fewer words is one window,
    an item without words none.
    """
    words = items.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    runs = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("run"))
    return runs.select("item_id", F.array_join("run", " ").alias("window"), F.size("run").alias("length")).distinct()


def window_prefixes(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``(prefix, at, window, length)``: each window with its rarest word and this word's position.

    A window has to occur whole, so one word is all the prefix it needs. Rarity is the number of
    times a word stands between spaces in all documents; any order would give the same passages,
    and this one leaves the fewest places to look at.
    """
    tokens = windows.select("window", "length").distinct().select(
        "window", "length", F.posexplode(F.split("window", " ")).alias("at", "prefix"))
    known = stored(tokens.select(F.col("prefix").alias("known")).distinct(), "item-words")
    counts = (docs.select(F.explode(F.split("text", " ")).alias("word"))
              .join(sized(known), F.col("word") == F.col("known"), "left_semi")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    rarest = Window.partitionBy("window").orderBy(F.coalesce("n", F.lit(0)), "prefix", "at")
    return (tokens.join(counts, F.col("prefix") == F.col("word"), "left")
            .withColumn("rank", F.row_number().over(rarest)).where("rank = 1").select("prefix", "at", "window", "length"))


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items``: where whole item windows occur.

    ``hits`` lists the ``(start, end)`` word positions of the occurrences, end exclusive, and
    ``items`` the ids of the items they come from, sorted as strings. Each occurrence of a
    window's rarest word names the one place where the window could stand. Places that reach
    beyond the text are dropped, and the rest are compared word by word. Null texts and texts
    without words have no hits, nor has any text if ``items`` is empty. Repeated rows each get
    their result. Columns of ``docs`` named as the added ones are replaced.
    """
    docs = docs.drop("n_words", "hits", "items")
    windows = stored(item_windows(items, size), "item-windows")
    prefixes = sized(stored(window_prefixes(docs, windows), "window-prefixes"))

    words = docs.select(F.xxhash64("text").alias("found_key"), _words(F.col("text")).alias("words"))
    # Only the words that a window could cover go along with a word; Spark cuts them out after the match.
    first = F.greatest(F.col("pos") - size + 1, F.lit(0))
    tokens = (words.select("found_key", "words", F.posexplode("words").alias("pos", "word"))
              .select("found_key", "pos", "word", first.alias("first"), F.slice("words", first + 1, 2 * size - 1).alias("near")))
    start = F.col("pos") - F.col("at")
    there = F.slice("near", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.col("length"))
    found = (tokens.join(prefixes, F.col("word") == F.col("prefix")).where((start >= 0) & (F.array_join(there, " ") == F.col("window")))
             .select("found_key", start.alias("start"), "length", "window").distinct()
             .join(windows.select("item_id", "window"), "window").groupBy("found_key").agg(
                 F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("hits"),
                 F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return (docs.withColumn("_key", F.xxhash64("text")).withColumn("n_words", F.size(_words(F.col("text"))))
            .join(sized(stored(found, "passages")), F.col("_key") == F.col("found_key"), "left")
            .select(*docs.columns, "n_words", F.coalesce("hits", F.array().cast("array<struct<start:int,end:int>>")).alias("hits"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def words_hit(hits: Column) -> Column:
    """The number of different words that lie in any of the spans ``(start, end)``, given in order."""
    return F.aggregate(
        hits, F.struct(F.lit(0).alias("n"), F.lit(0).alias("at")),
        lambda done, h: F.struct((done["n"] + F.greatest(h["end"] - F.greatest(h["start"], done["at"]), F.lit(0))).alias("n"),
                                 F.greatest(done["at"], h["end"]).alias("at")),
        lambda done: done["n"])
