"""Jobs over a folder of tables, each applying one operator to a whole table.

Every job takes a session and the folder that holds one ``<table>.parquet`` per table, and returns
what its operator found, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm import (decontamination, exact_copies, jaccard_join, language, phrases, pieces, pii, quality, secrets,
                           sharding, vectors, warc)
from gristmill.llm.storage import BROADCAST_IDS, sized, stored, table
from gristmill.session import work_path

SHARDS = 16


def piece_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def quality_resampling(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled as good.

    ``doc_id, log_weight, draw, selected``. A document counts as good if a label gives it quality 1 and all
    say that it is not toxic.
    """
    labels = table(spark, root, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(
        ((F.max("quality") == 1) & (F.max("toxic") == 0)).alias("good"))
    docs = table(spark, root, "documents").select("doc_id", "text")
    joined = docs.join(sized(stored(labels, "labels"), BROADCAST_IDS), F.col("doc_id") == F.col("labelled"), "left").drop("labelled")
    return quality.resample(joined.withColumn("good", F.coalesce("good", F.lit(False))), "good").drop("good")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id, n_links``."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return jaccard_join.similar_documents(docs).select("doc_id", "n_shingles", "component_id", "n_links")


def _listed(spans: str) -> Column:
    """``kind:start:end`` of every span."""
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in documents, with a digest and a list of its spans.

    ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``. The digest covers what formats
    give away; ``spans`` also lists the words that reveal it, as ``removed`` or ``generalised``.
    """
    found = pii.sanitise(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[_count("base", kind) for kind in pii.FORMATS], _digest(_listed("base")).alias("base_sha256"),
                        F.array_join(F.concat(_listed("base"), _listed("terms")), ",").alias("spans"))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document: ``doc_id, n_pieces, ids, same``; ``same`` if they decode to the text."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return pieces.encode(docs, piece_model(), "decoded").select(
        "doc_id", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_pieces"), "ids",
        F.col("decoded").eqNullSafe(F.col("text")).alias("same"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in documents: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    hit = decontamination.words_hit(F.col("hits")).cast("long")
    return decontamination.find_passages(docs, table(spark, root, "benchmark").select("item_id", "text")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        _digest(F.col("items")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in documents: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``."""
    found = secrets.find_secrets(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[_count("secrets", rule.kind) for rule in secrets.RULES],
                        _digest(_listed("secrets")).alias("base_sha256"), F.array_join(_listed("secrets"), ",").alias("spans"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def held_out() -> Column:
    """A quarter of the documents, by id, that no language dictionary is made from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document: ``doc_id, held_out, lang_pred, score, accepted``."""
    docs = table(spark, root, "documents")
    known = language.fit_dictionaries(docs.where(~held_out()).select("text", "lang"))
    return language.identify(docs.select("doc_id", "text"), known).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def web_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as web archives and read back.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to, intact``.
    """
    path = work_path(spark, "web-archives", fresh=True)
    warc.write_archives(table(spark, root, "pages").select("page_id", "url", "html"), path)
    return warc.read_pages(spark, path)


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate vectors: ``vec_id, n_links, component_id, kept``."""
    return vectors.similar_vectors(table(spark, root, "embeddings").select("vec_id", "embedding"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in ``SHARDS`` shards by id, and where one more shard would put them.

    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.
    """
    placed = sharding.shard_documents(table(spark, root, "documents"), sharding.shard_tree(SHARDS), sharding.shard_tree(SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), "grown_shard")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are equal but for white space: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return exact_copies.exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


EXACT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, length(coalesce(text, '')) AS size,
                  regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, sha256(content) AS text_sha256
FROM d WINDOW w AS (PARTITION BY content ORDER BY size DESC, doc_id)
"""


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of two to four words that belong together, per language: ``lang, rank, phrase, a, l, r, n, score``."""
    return phrases.collocations(table(spark, root, "documents"))
