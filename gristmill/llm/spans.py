"""Regular-expression matches with their positions, and texts with spans replaced, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,found:string>>"
BLOCK = 256     # items walked before what they gave is put aside


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def walk(items: Column, step: Callable[[Column, Column, Column], tuple[Column, Column]], kind: str,
         context: Callable[[Column, Column], Column] = lambda at, block: at) -> Column:
    """Go through ``items`` with a position ``at``, from 0, and join the arrays that the steps give.

    ``step(at, item, shared)`` returns the next position and an array of type ``kind``; ``shared``
    is ``context(at, block)``, made once per ``BLOCK`` items. Results are put aside block by block,
    so the time grows in proportion to the number of items and not with its square.
    """
    none = F.array().cast(kind)

    def one(done: Column, item: Column, shared: Column) -> Column:
        after, found = step(done["at"], item, shared)
        return F.struct(after.cast("int").alias("at"), F.concat(done["found"], found.cast(kind)).alias("found"))

    def block(done: Column, part: Column) -> Column:
        start = F.struct(done["at"].alias("at"), none.alias("found"))
        walked = _let(context(done["at"], part), lambda shared: F.aggregate(part, start, lambda d, item: one(d, item, shared)))
        return _let(walked, lambda w: F.struct(w["at"].alias("at"), F.concat(done["blocks"], F.array(w["found"])).alias("blocks")))

    def all_blocks(every: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("blocks"))
        parts = F.transform(F.sequence(F.lit(1), F.size(every), F.lit(BLOCK)), lambda first: F.slice(every, first, F.lit(BLOCK)))
        return F.aggregate(parts, start, block, lambda done: F.flatten(done["blocks"]))

    return F.when(F.size(items) > 0, _let(items, all_blocks)).otherwise(none)


def with_matches(df: DataFrame, text: str, pattern: str, out: str, group: int = 0) -> DataFrame:
    """Add ``out``: the leftmost non-overlapping matches of ``pattern`` in the column ``text``.

    A match is ``(start, end, found)``: positions in code points, the end exclusive, and the text
    of ``group``. The text between matches gives the positions, so one pass cuts it at the
    matches and one extracts them. A text without a match gives an empty array.
    """
    whole = f"_{out}_whole"
    df = df.withColumn(whole, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    picked = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else F.col(whole)
    before = F.slice(F.transform(F.split(text, pattern, -1), F.char_length), F.lit(1), F.size(whole))
    matches = F.arrays_zip(before.alias("before"), F.transform(whole, F.char_length).alias("length"), picked.alias("found"))

    def step(at: Column, match: Column, _: Column) -> tuple[Column, Column]:
        start = at + match["before"]
        end = start + match["length"]
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), match["found"].alias("found")))

    found = F.when(F.size(whole) > 0, walk(matches, step, SPAN)).otherwise(F.array().cast(SPAN))
    return df.withColumn(out, found).drop(whole)


def replaced(text: Column, spans: Column, name: Callable[[Column], Column]) -> Column:
    """``text`` with each of the ``spans``, sorted by start, replaced by its name.

    A span that begins within an earlier one is replaced together with that one.
    """
    def step(at: Column, span: Column, near: Column) -> tuple[Column, Column]:
        before = F.substring(near["text"], at - near["at"] + 1, F.greatest(span["start"] - at, F.lit(0)))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.array(before, name(span))).otherwise(F.array().cast("array<string>"))

    def near(at: Column, block: Column) -> Column:
        """The part of the text that a block of spans lies in, so that no step looks through all of it."""
        end = F.array_max(F.transform(block, lambda span: span["end"]))
        return F.struct(at.alias("at"), F.substring(text, at + 1, F.greatest(end - at, F.lit(0))).alias("text"))

    last = F.array_max(F.transform(spans, lambda span: span["end"]))
    cut = F.concat(F.array_join(walk(spans, step, "array<string>", near), ""), F.substring(text, last + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, cut).otherwise(text)
