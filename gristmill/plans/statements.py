"""Jobs over statement texts and the catalog of objects that own them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions.scalar import null_default, statement_slice, text_length
from gristmill.functions.sqltext import normalized_statement
from gristmill.operators.relational import filter_like, lookup_name
from gristmill.plans.common import load


def statement_commands(spark: SparkSession, root: str) -> DataFrame:
    """Each statement cut out of its batch text by its stored byte offsets."""
    texts = load(spark, root, "statement_texts", "query_id", "text", "start_offset", "end_offset")
    return texts.select("query_id", statement_slice("text", "start_offset", "end_offset").alias("command"))


STATEMENT_COMMANDS_SQL = """
WITH t AS (SELECT query_id, text, start_offset // 2 AS s,
                  CASE WHEN end_offset = -1 THEN length(rtrim(text, ' ')) ELSE end_offset // 2 END AS e
           FROM statement_texts)
SELECT query_id, CASE WHEN text IS NOT NULL THEN substring(text, s + 1, greatest(e - s, 0)) END AS command
FROM t
"""


def statement_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Length of each statement text without trailing spaces."""
    texts = load(spark, root, "statement_texts", "query_id", "text")
    return texts.select("query_id", text_length("text").alias("text_length"))


STATEMENT_LENGTHS_SQL = """
SELECT query_id, CAST(length(rtrim(text, ' ')) AS INT) AS text_length FROM statement_texts
"""


def statement_object_names(spark: SparkSession, root: str) -> DataFrame:
    """The owning object's name and kind for each statement, 'Ad-Hoc' when it has none."""
    texts = load(spark, root, "statement_texts", "query_id", "object_id")
    objects = load(spark, root, "db_objects", "object_id", "name", "kind")
    named = lookup_name(texts, objects, "object_id", "name", "obj_name", keep=["kind"])
    return named.select("query_id", null_default("obj_name", "Ad-Hoc").alias("obj_name"),
                        F.col("kind").alias("obj_kind"))


STATEMENT_OBJECT_NAMES_SQL = """
SELECT t.query_id, COALESCE(o.name, 'Ad-Hoc') AS obj_name, o.kind AS obj_kind
FROM statement_texts t LEFT JOIN db_objects o ON o.object_id = t.object_id
"""


def statement_text_search(spark: SparkSession, root: str, include: str = "where unit_price between",
                          exclude: str = "exec_stats") -> DataFrame:
    """Statements whose text contains ``include`` and not ``exclude``, ignoring case."""
    texts = load(spark, root, "statement_texts", "query_id", "text")
    return filter_like(texts, "text", include, exclude)


STATEMENT_TEXT_SEARCH_SQL = """
SELECT query_id, text FROM statement_texts
WHERE instr(lower(text), 'where unit_price between') > 0 AND instr(lower(text), 'exec_stats') = 0
"""


def normalized_text(text: F.Column) -> F.Column:
    """``text`` with CRLF as LF, runs of spaces and tabs as one space, no blanks at line ends."""
    unix = F.regexp_replace(text, r"\r\n", "\n")
    single = F.regexp_replace(unix, r"[ \t]+", " ")
    return F.trim(F.regexp_replace(single, r" \n", "\n"))


def statement_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Statements grouped by their whitespace-normalised text.

    Texts that differ only in line endings, doubled spaces or trailing blanks are one group,
    so repeated submissions of the same statement can be counted together. Only whitespace is
    normalised: case is kept, since lower-casing would also merge string literals. Count and
    min combine on the map side, so a text shared by most statements is not one large task.
    """
    texts = load(spark, root, "statement_texts", "query_id", "text").where(F.col("text").isNotNull())
    grouped = texts.groupBy(normalized_text(F.col("text")).alias("normalized_text"))
    return grouped.agg(F.countDistinct("query_id").alias("statements"),
                       F.min("query_id").alias("first_query_id"))


STATEMENT_TEXT_GROUPS_SQL = r"""
SELECT trim(regexp_replace(regexp_replace(regexp_replace(text, '\r\n', chr(10), 'g'),
                                          '[ \t]+', ' ', 'g'), ' \n', chr(10), 'g')) AS normalized_text,
       count(DISTINCT query_id) AS statements, min(query_id) AS first_query_id
FROM statement_texts WHERE text IS NOT NULL
GROUP BY 1
"""


def statement_text_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Statements grouped by their text without differences in white space and the case of keywords and names.

    String literals keep their case, so statements that look for different values stay apart.
    """
    texts = load(spark, root, "statement_texts", "query_id", "text").where(F.col("text").isNotNull())
    return texts.groupBy(normalized_statement(F.col("text")).alias("normalized_text")).agg(
        F.count(F.lit(1)).alias("statements"), F.min("query_id").alias("first_query_id"))


STATEMENT_TEXT_NORMALIZED_SQL = r"""
WITH t AS (SELECT query_id, regexp_extract_all(text,
    '--[^\n]*|/\*(?s:.*?)(?:\*/|\z)|''(?:[^'']|'''')*''?|\[[^\]]*\]?|"[^"]*"?|[^''"\[/-]+|(?s:.)') AS tokens
           FROM statement_texts WHERE text IS NOT NULL),
cased AS (SELECT query_id, array_to_string(list_transform(tokens, lambda x: CASE WHEN x[1] = '''' THEN x ELSE lower(x) END), '') AS text FROM t)
SELECT regexp_replace(regexp_replace(regexp_replace(text, '\r\n', chr(10), 'g'), '[ \t]+', ' ', 'g'), ' (\n|\z)', '\1', 'g') AS normalized_text,
       count(*) AS statements, min(query_id) AS first_query_id
FROM cased GROUP BY 1
"""
