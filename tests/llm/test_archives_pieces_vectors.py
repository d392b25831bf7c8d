"""Web archives and piece ids by exact round trips, vectors against all pairs, and the pipeline."""

from __future__ import annotations

import gzip
import hashlib
import os
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from gristmill.llm import pieces, vectors, warc
from gristmill.llm.queries import piece_model


@pytest.mark.parametrize("chunk", [64, warc.CHUNK_BYTES])
def test_archives_round_trip(spark, scratch, chunk):
    marker = "a\r\n\r\nWARC/1.0\r\nb"
    pages = [(1, "http://a b", "é€\U0001d4b3" * 300), (2, None, marker * 9), (3, "u", None), (4, "u", "\r\n\r\n"), (5, "u", "WARC/1.0\r\nx" * 20),
             (6, "u", marker * 9), (7, "u", "short"), (8, "u", "short"), (0, "u", marker * 9), (9, "u", "x" * 99), (10, "u", "x" * 99)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives", chunk)
    found = {r.page_id: r for r in warc.read_pages(spark, f"{scratch}/archives").collect()}
    assert len(found) == len(pages) and all(r.intact for r in found.values())
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first = 0 if html == marker * 9 else page_id
        kind = ("response", None) if first == page_id else ("revisit", first)
        assert tuple(found[page_id])[1:5] == (len(payload), hashlib.sha256(payload).hexdigest(), *kind)


def test_empty_archive(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/archives")
    assert warc.read_pages(spark, f"{scratch}/archives").collect() == []


def test_pieces_are_the_library_s(spark):
    texts = [None, "", " ", "  ", "a ", " a  b ", "two words\nand a line", "x" * 3000, "▁ a▁ b", "é\U0001d4b3\u0000 ²", "long text, " * 120_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    for row in pieces.decode(pieces.encode(docs, piece_model()), piece_model()).collect():
        assert row.ids == (None if row.text is None else library.encode(row.text))
        assert row.decoded == (None if row.text is None else row.text.replace("▁", " "))


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_ROWS", 60)           # many lists, and blocks within them
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(5)
    points = np.concatenate([centre + rng.normal(size=(30, 16)) * 0.2 for centre in rng.normal(size=(40, 16))]).astype(np.float32)
    rows = [(i, [float(v) for v in point]) for i, point in enumerate(points)] + [(5000, [float(v) for v in points[3]])]
    odd = [(6000, None), (6001, []), (6002, [0.0] * 16), (6003, [float("nan")] * 16), (6004, [None] * 16), (6005, [1.0, 2.0])]
    found = {r.vec_id: r for r in vectors.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[i].n_links for i, _ in rows])
    assert (got <= linked).all() and got.sum() >= 0.9 * linked.sum() > 1000
    assert all(tuple(found[i]) == (i, 0, i, True) for i, _ in odd)
    assert vectors.similar_vectors(spark.createDataFrame(odd[:3], "vec_id long, embedding array<float>")).count() == 3


def test_each_vector_length_has_its_links(spark):
    """Two lengths, values that differ beyond single precision, and clashing column names."""
    rng = np.random.default_rng(3)
    rows = [(i, [float(v) for v in rng.normal(size=3 + i % 2)]) for i in range(300)] + [(300, [1.0, 1e-12]), (301, [1.0, 2e-12]), (302, [3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("key", F.lit("own"))
    found = {r.vec_id: r for r in vectors.similar_vectors(table).collect()}
    for i, v in rows:
        linked = sum(len(v) == len(w) and i != j and np.dot(v, w) >= 0.9 * np.linalg.norm(v) * np.linalg.norm(w) for j, w in rows)
        assert (found[i].n_links, found[i].key) == (linked, "own")
    assert found[301].component_id == 300


def test_archives_have_the_fields_that_the_format_requires(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "x" * 300), (2, "u", "x" * 300), (3, "u", "short")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives", 100)
    text = "".join(gzip.open(part, "rt", newline="").read() for part in Path(scratch, "archives").glob("*.gz"))
    records = [dict(line.split(": ", 1) for line in r.split(warc.END)[0].split("\r\n") if line) for r in text.split(warc.START)[1:]]
    assert len(records) == 5
    for record in records:
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(record)
        assert ("WARC-Profile" in record) == (record["WARC-Type"] == "revisit")
    segments = [r for r in records if "WARC-Segment-Number" in r]
    assert int(segments[-1]["WARC-Segment-Total-Length"]) == sum(int(r["Content-Length"]) for r in segments)


def test_tight_group_keeps_its_links_over_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_ROWS", 20)           # 150 lists before those of the group are merged
    rng = np.random.default_rng(8)
    points = rng.normal(size=(3000, 32))
    points[:1000] = points[0] + rng.normal(size=(1000, 32)) * 0.25
    points = points.astype(np.float32).astype(np.float64)
    table = spark.createDataFrame([(i, point.tolist()) for i, point in enumerate(points)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in vectors.similar_vectors(table).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9).sum() - len(points)
    assert linked > 500_000
    assert 0.99 * linked <= sum(r.n_links for r in found.values()) <= linked


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    left = corpus_pipeline.run(spark, sf0001).collect()
    assert all(r.same for r in left)
    assert 0.7 * docs.count() < len(left) == len({r.doc_id for r in left}) < docs.count()


def test_pipeline_without_documents(spark, sf0001, scratch):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    assert docs.count() == 0
