"""Turning raw documents into token ids: five stages, each written before the next one starts.

The stages drop documents without a clear language, keep one of each group of near duplicates,
drop those with benchmark passages, replace personal data, and encode what is left. A stage takes a
session, the documents that the stage before it left, and the folder with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm import decontamination, jaccard_join, language, pieces, pii
from gristmill.llm.queries import piece_model
from gristmill.llm.storage import BROADCAST_IDS, sized, stored, table


def clear_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is clear; ``lang`` is filled in where it is null."""
    dictionaries = language.fit_dictionaries(docs.select("text", "lang"))
    kept = language.identify(docs, dictionaries).where("accepted")
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and all without one.

    Ids tell documents apart. Of rows that repeat both id and text, one stays.
    """
    groups = stored(jaccard_join.similar_documents(docs.select("doc_id", "text")), "near-duplicates")
    gone = groups.where("n_shingles > 0 and doc_id <> component_id").select(F.col("doc_id").alias("gone")).distinct()
    again = groups.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("again"))
    kept = docs.join(sized(stored(gone, "dropped-ids"), BROADCAST_IDS), F.col("doc_id") == F.col("gone"), "left_anti")
    again, same = sized(stored(again, "repeated-ids"), BROADCAST_IDS), F.col("doc_id").eqNullSafe(F.col("again"))
    return kept.join(again, same, "left_anti").unionByName(kept.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any benchmark passage."""
    items = table(spark, root, "benchmark").select("item_id", "text")
    return decontamination.find_passages(docs, items).where(F.size("hits") == 0).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data and the words that reveal it replaced in their texts."""
    clean = pii.sanitise(docs)
    return clean.withColumn("text", F.col("clean_text")).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Per document ``doc_id, lang, source, ids``, and whether the ids decode to its text."""
    return pieces.encode(docs, piece_model(), "decoded").select(
        "doc_id", "lang", "source", "ids", F.col("decoded").eqNullSafe(F.col("text")).alias("same"))


STAGES = [
    ("clear_language", clear_language),
    ("one_of_each", one_of_each),
    ("without_benchmarks", without_benchmarks),
    ("without_personal_data", without_personal_data),
    ("encoded", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
