"""Grouping of statement texts by their whitespace-normalised form."""

from __future__ import annotations

import os
import re

from gristmill import schemas
from gristmill.plans import statements


def _normalize(text: str) -> str:
    text = text.replace("\r\n", "\n")
    text = re.sub(r"[ \t]+", " ", text)
    return text.replace(" \n", "\n").strip(" ")


def test_text_groups_match_a_plain_python_grouping(spark, scratch):
    texts = [
        (1, "select * from t where a = 1"),
        (2, "select  *\tfrom t where a = 1  "),
        (3, "SELECT * FROM t WHERE a = 1"),
        (4, "select *\r\nfrom t  \r\nwhere a = 1"),
        (5, "select *\nfrom t\nwhere a = 1"),
        (5, "select *\nfrom t\nwhere a = 1"),
        (6, None),
        (7, "  \t "),
        (8, "select 'a  b'"),
        (9, "select 'a b'"),
    ]
    rows = [(q, None, None, t, 0, -1, None) for q, t in texts]
    spark.createDataFrame(rows, schemas.STATEMENT_TEXTS).write.parquet(
        os.path.join(scratch, "statement_texts.parquet"))

    expected: dict[str, set[int]] = {}
    for q, t in texts:
        if t is not None:
            expected.setdefault(_normalize(t), set()).add(q)
    got = {r["normalized_text"]: (r["statements"], r["first_query_id"])
           for r in statements.statement_text_groups(spark, scratch).collect()}
    assert got == {k: (len(v), min(v)) for k, v in expected.items()}
    assert got["select * from t where a = 1"] == (2, 1)
    assert got["select *\nfrom t\nwhere a = 1"] == (2, 4)
    assert got[""] == (1, 7)
