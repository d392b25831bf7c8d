"""Personal data: what its format gives away, and words that reveal it by the company they keep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.llm.spans import replaced, walk, with_matches
from gristmill.llm.storage import BROADCAST_IDS, sized, stored

# Formats, in the order in which spans are listed. The look-behinds and possessive quantifiers
# leave the matches as they are and keep long runs of letters or digits from being tried again
# at every character; \G lets a match start right after the one before.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD = r"\p{L}\p{M}\p{N}"      # characters that words are made of
COVER = "\uffff"                # stands for personal data when the words around it are read
# They tell nothing about anybody, also where a small table has them beside one address only.
FUNCTION_WORDS = ("a", "and", "at", "by", "for", "in", "is", "of", "on", "or", "the", "to")
SUPPORT = 3         # documents in which a word must accompany the same data before it is judged
GENERALISE_AT = 0.7  # share of the data's information that a word may give away before it is
REMOVE_AT = 0.9      # replaced by a class of words, and before it is removed

SPAN = "array<struct<start:int,end:int,kind:string,found:string>>"


def find_formats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base``: per format, in the order of ``FORMATS``, its spans in text order.

    A match is dropped, not retried, if an address part is over 255, a card number has not 13 to
    19 digits or fails its check digit, or a phone number has not 9 to 15 digits.
    """
    found = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    for kind, pattern in FORMATS.items():
        found = with_matches(found, "_text", pattern, f"_{kind}")
    spans = [_spans(F.filter(f"_{kind}", VALID[kind]), kind) for kind in FORMATS]
    return found.withColumn("base", F.concat(*spans).cast(SPAN)).drop("_text", *[f"_{kind}" for kind in FORMATS])


def _spans(spans: Column, kind: str | None = None) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["found"].alias("found")))


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["found"], "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit counts twice, 10 or more less 9."""
    backwards = F.reverse(digits)

    def value(i: Column) -> Column:
        digit = F.substring(backwards, i + 1, F.lit(1)).cast("int") * (i % 2 + 1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _byte_parts(span: Column) -> Column:
    parts = F.split(span["found"], r"\.")
    return F.forall(parts, lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
        parts, lambda part: F.coalesce(F.substring(part, -3, 3).cast("int"), F.lit(0)) <= 255)


VALID = {
    "email": lambda s: F.lit(True),
    "ip": _byte_parts,
    "card": lambda s: F.length(_digits(s)).between(13, 19) & _luhn(_digits(s)),
    "phone": lambda s: F.length(_digits(s)).between(9, 15),
}


def _word(found: Column) -> Column:
    return F.xxhash64(F.lower(found))


def _words() -> Column:
    """The distinct words of ``text``, hashed, without those that touch a base span."""
    outside = replaced(F.coalesce("text", F.lit("")), F.array_sort("base"), lambda span: F.lit(COVER))
    words = F.filter(F.split(outside, f"[^{WORD}{COVER}]+"), lambda w: (w != "") & ~w.contains(COVER))
    return F.array_distinct(F.transform(words, _word))


def revealing_words(found: DataFrame, support: int = SUPPORT, least: float = GENERALISE_AT) -> DataFrame:
    """``(row, word, reveals)``: words of a text that give away personal data in it, and how much.

    Over all documents, ``reveals`` is the pointwise mutual information of word and data divided
    by the data's own information, ``log(N n(word, data) / (n(word) n(data))) / log(N / n(data))``:
    1 if the word never occurs without the data in the same text, 0 if it occurs as often without.
    Counts are of documents. Only words found with the data in ``support`` documents are judged.
    Of several data in a text, the one that a word reveals most counts. ``found`` needs ``text,
    row, base``.
    """
    total = float(found.count())
    data = found.select("row", F.explode(F.array_distinct(F.transform(
        "base", lambda b: F.xxhash64(b["kind"], F.lower(b["found"]))))).alias("data"))
    known = stored(data.groupBy("data").agg(F.count(F.lit(1)).alias("n_data")).where(F.col("n_data") >= support), "repeated-data")
    held = sized(stored(data.join(sized(known), "data"), "held-data"), BROADCAST_IDS)

    def most(n_data: Column) -> Column:
        """Documents that a word can be in at most to reveal ``least`` of data in ``n_data``."""
        return F.lit(total) * F.pow(n_data / F.lit(max(total, 1.0)), F.lit(least)) * (1 + 1e-9)

    limit = known.agg(F.max(most(F.col("n_data")))).first()[0] or 0.0
    words = (found.select(F.explode(_words()).alias("word"), (F.size("base") > 0).alias("beside")).groupBy("word")
             .agg(F.count(F.lit(1)).alias("n_word"), F.count_if("beside").alias("n_beside"))
             .where((F.col("n_beside") >= support) & (F.col("n_word") <= limit)
                    & ~F.col("word").isin(*[_word(F.lit(w)) for w in FUNCTION_WORDS])).drop("n_beside"))

    def met(words: DataFrame) -> DataFrame:
        return (found.where(F.size("base") > 0).select("row", F.explode(_words()).alias("word"))
                .join(sized(words, BROADCAST_IDS), "word").join(held, "row").where(F.col("n_word") <= most(F.col("n_data"))))

    own = F.log(F.lit(total) / F.col("n_data"))
    shared = F.log(F.lit(total) * F.col("both") / (F.col("n_word") * F.col("n_data")))
    pairs = (met(stored(words, "rare-words")).groupBy("data", "word", "n_data", "n_word").agg(F.count(F.lit(1)).alias("both"))
             .where(F.col("both") >= support)
             .select("data", "word", "n_word", F.when(own > 0, shared / own).otherwise(0.0).alias("reveals"))
             .where(F.col("reveals") >= least))
    pairs = stored(pairs, "revealing-words")
    judged = stored(pairs.select("word", "n_word").distinct(), "judged-words")
    return (met(judged).join(sized(pairs.drop("n_word")), ["data", "word"])
            .groupBy("row", "word").agg(F.max("reveals").alias("reveals")))


def _terms(remove_at: float) -> Column:
    """The spans of all words of ``text`` that are in ``hidden``, outside every base span."""
    def step(at: Column, piece: Column, _: Column) -> tuple[Column, Column]:
        end = at + F.char_length(piece)
        place = F.array_position("hidden.word", _word(piece)).cast("int")
        apart = ~F.exists("base", lambda b: (b["start"] < end) & (at < b["end"]))
        kind = F.when(F.get("hidden.reveals", place - 1) >= remove_at, "removed").otherwise("generalised")
        span = F.struct(at.alias("start"), end.alias("end"), kind.alias("kind"), F.lower(piece).alias("found"))
        return end, F.when((place > 0) & apart, F.array(span)).otherwise(none)

    pieces = F.split("text", f"(?<=[^{WORD}])(?=[{WORD}])|(?<=[{WORD}])(?=[^{WORD}])")
    none = F.array().cast(SPAN)
    return F.when(F.size("hidden") > 0, walk(pieces, step, SPAN)).otherwise(none)


def sanitise(docs: DataFrame, support: int = SUPPORT, generalise_at: float = GENERALISE_AT,
             remove_at: float = REMOVE_AT) -> DataFrame:
    """``docs`` with ``base``, ``terms`` and ``clean_text``.

    ``base`` holds the spans found by format. ``terms`` holds every occurrence, anywhere in the
    text, of words that reveal them (see :func:`revealing_words`), of the kind ``removed`` or
    ``generalised``. Words are runs of letters and digits of any length. In
    ``clean_text`` base spans read ``[EMAIL]``, ``[IP]``, ``[CARD]`` and ``[PHONE]``, generalised
    words ``[WORD]``, and removed words are gone. Overlapping spans are replaced together, under
    the name of the one that starts first. A text without personal data stays as it is; a null
    text stays null and has no spans. Repeated rows are evidence of their own. Columns of ``docs``
    with the names of the added ones are replaced.
    """
    docs = docs.drop("base", "terms", "clean_text")
    found = stored(find_formats(docs).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    hidden = (revealing_words(found, support, generalise_at).groupBy("row")
              .agg(F.collect_list(F.struct("word", "reveals")).alias("hidden")))
    rows = found.join(sized(stored(hidden, "revealing-terms")), "row", "left").withColumn("terms", _terms(remove_at))
    return rows.withColumn("clean_text", replaced(F.col("text"), F.array_sort(F.concat("base", "terms")), _name)).select(
        *docs.columns, "base", "terms", "clean_text")


def _name(span: Column) -> Column:
    return F.when(span["kind"] == "removed", "").when(span["kind"] == "generalised", "[WORD]").otherwise(
        F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
