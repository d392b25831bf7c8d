"""Encoding texts as SentencePiece ids and decoding them again."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

SPACE = "▁"            # how pieces write a space
CACHED_WORDS = 200_000      # words whose ids a worker remembers, some 45 MB
CHUNK = 1_000_000           # characters of a text that are encoded at a time

_UNITS = regex.compile(r" +[^ ]*+")


class Encoder:
    """The ids of a text, put together from those of its words.

    No piece of the vocabulary goes on beyond the start of a word, so merges never do, and every
    word gets the ids that it has in the whole text. Spaces in a row belong to the word after
    them. A text can thus be cut before any word, and the parts encoded apart.
    """

    def __init__(self, model: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the vocabulary has pieces that go beyond a word; texts can't be cut between words")
        lone = np.array([self.model.piece_to_id(SPACE)], np.int32)
        self.known: dict[str, bytes] = {"": lone.tobytes()}      # "" is a single space at the end

    def encode(self, text: str) -> np.ndarray:
        if SPACE in text:                           # reads like a space but isn't one
            return np.array(self.model.encode(text), np.int32)
        return np.frombuffer(b"".join(map(self._encoded, _parts(text))), np.int32)

    def _encoded(self, text: str) -> bytes:
        words = text.split(" ")
        if "" in words:
            words = [unit[1:] for unit in _UNITS.findall(" " + text)]
        found = [*map(self.known.get, words)]
        gaps = [at for at, ids in enumerate(found) if ids is None]
        for at, ids in zip(gaps, self.model.encode([words[at] for at in gaps], num_threads=1), strict=True):
            found[at] = array("i", ids).tobytes()
        if len(self.known) < CACHED_WORDS:
            self.known.update((words[at], found[at]) for at in gaps)
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


@cache
def _encoder(model: str) -> Encoder:
    """One encoder for all tasks of a worker, so that they share the words it knows."""
    return Encoder(model)


def _parts(text: str) -> Iterator[str]:
    """``text`` in parts of about ``CHUNK`` characters, cut at single spaces, which are left out."""
    at = 0
    while len(text) - at > CHUNK:
        cut = regex.compile(r"(?<=[^ ]) (?=[^ ])").search(text, at + CHUNK)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.end()
    if at < len(text):
        yield text[at:]


def _opened(df: DataFrame, model: str) -> str:
    """Send the model file to all executors; the name under which they find it."""
    df.sparkSession.sparkContext.addFile(model)
    return model.rsplit("/", 1)[-1]


def encode(docs: DataFrame, model: str, decoded: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of ``text``, as the library gives them for whole texts.

    With ``decoded``, a column of that name holds the text that the ids stand for. It is decoded by
    the workers that encode, so each model and its known words are in memory once per core.
    ``model`` is the path of a SentencePiece model file. A null text has null ids, an empty one
    none. Columns of ``docs`` named as the added ones are replaced.
    """
    name, added = _opened(docs, model), [("ids", ArrayType(IntegerType()))] + [(decoded, StringType())] * (decoded is not None)
    docs = docs.drop(*[column for column, _ in added])
    schema = StructType([*docs.schema.fields])
    for column, kind in added:
        schema.add(column, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for batch in batches:
            for part in _few(batch):
                ids = [None if text is None else encoder.encode(text) for text in part.column("text").to_pylist()]
                new = [pa.array(ids, pa.list_(pa.int32()))]
                if decoded is not None:
                    new.append(pa.array([None if found is None else encoder.decode(found) for found in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=schema.names)

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, model: str, out: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its column ``ids`` stands for, null where that is null."""
    encoded, name = encoded.drop(out), _opened(encoded, model)
    schema = StructType([*encoded.schema.fields]).add(out, StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for batch in batches:
            for part in _few(batch):
                texts = [None if ids.as_py() is None else encoder.decode(ids.values.to_numpy()) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, out])

    return encoded.mapInArrow(run, schema)


def _few(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batch in parts of a few rows, which bounds what a task holds at a time."""
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))
