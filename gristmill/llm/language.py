"""Language identification by compression: the language whose dictionary packs a text smallest."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

SAMPLE_TEXTS = 400      # labelled texts that a language's dictionary is made of, at most
SAMPLE_CHARS = 500      # characters taken from each of them
BLOCK_BYTES = 4096      # a text is packed in blocks of this size, each with the whole dictionary
LEVEL = 3               # zstandard's compression level
NARROW = 0.005          # a margin below this share of the second smallest size is rejected
UNDETERMINED = "und"
PREDICTION = StructType().add("lang_pred", StringType()).add("score", DoubleType()).add("accepted", BooleanType())

_LETTER = regex.compile(r"\p{L}")


def fit_dictionaries(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A raw-content dictionary per value of ``lang``, from ``labelled(text, lang)``, in lower case.

    Each language gives the first ``chars`` characters of the ``texts`` texts with the smallest
    hashes: a repeatable sample whose size does not depend on the table's. Rows with a null text
    or language and texts without a letter are left out. An empty table gives no dictionary.
    """
    def first(rows: DataFrame, *groups) -> DataFrame:
        order = Window.partitionBy("lang", *groups).orderBy("pick", "piece")
        return rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts)

    rows = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select("lang", F.lower(F.substring("text", 1, chars)).alias("piece"))
            .withColumn("pick", F.xxhash64("piece"))
            .distinct())
    # The first of each of 256 groups come first, so that no task ranks a whole language.
    rows = (first(first(rows, F.pmod("pick", F.lit(256))))
            .groupBy("lang").agg(F.array_join(F.sort_array(F.collect_list("piece")), "\n").alias("text")))
    return {row.lang: row.text.encode() for row in rows.collect()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], narrow: float = NARROW) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``, from the whole text.

    The score is how much smaller the best language's size is than the second's, against the
    second's: 0 is a tie. ``accepted`` is false where it is below ``narrow`` and where the text
    has no letter; such a text, a null one included, gets ``und`` and the score 0. Equal sizes
    go to the alphabetically first language. Without dictionaries every text gets ``und``.
    Columns of ``docs`` with the names of the added ones are replaced.
    """
    kept = docs.drop(*PREDICTION.names)
    schema = StructType(kept.schema.fields + PREDICTION.fields)
    names = sorted(dictionaries)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = [_packer(dictionaries[name]) for name in names]
        for batch in batches:
            found = [_best(text.as_py(), packers) for text in batch.column("text")]
            langs = [UNDETERMINED if best is None else names[best] for best, _ in found]
            scores = [score for _, score in found]
            accepted = [best is not None and score >= narrow for best, score in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                names=[*batch.schema.names, *PREDICTION.names])

    return kept.mapInArrow(predict, schema)


def _packer(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_checksum=False)


def _best(text: str | None, packers: list[zstandard.ZstdCompressor]) -> tuple[int | None, float]:
    """The number of the packer with the smallest output over all blocks, and its relative lead."""
    if not packers or not text or not _LETTER.search(text):
        return None, 0.0
    raw = text.lower().encode()
    blocks = [raw[at:at + BLOCK_BYTES] for at in range(0, len(raw), BLOCK_BYTES)]
    sizes = [sum(len(packer.compress(block)) for block in blocks) for packer in packers]
    best = min(range(len(sizes)), key=sizes.__getitem__)
    second = min((size for i, size in enumerate(sizes) if i != best), default=0)
    return best, (second - sizes[best]) / second if second else 1.0
