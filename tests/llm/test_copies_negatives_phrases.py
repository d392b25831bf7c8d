"""Exact copies, hard negatives and phrases against brute-force versions, on rows that the tests make up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from gristmill.llm import exact_copies, negatives, phrases, queries
from tests.oracle import assert_same

DOCS = "doc_id long, text string, n string, _digest int"


def _sides() -> list[tuple]:
    rng = random.Random(5)
    texts = ["a b", "ab", " a\tb\n", "b a", None, "", " \r\n", " ", "A b", "x" * 100_000, "x" * 50_000 + " " + "x" * 50_000]
    rows = [(i, rng.choice(texts[:8]), "same", 1) for i in range(400)] + [(400 + i, text, None, None) for i, text in enumerate(texts)]
    return rows + [(None, "ab", "", 0), (None, "only here", "", 0), (3, rows[3][1], "same", 1)]


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda value: F.length(value) % 2])
def test_exact_copies(spark, digest):
    """Also with a digest that most contents share."""
    rows, groups = _sides(), {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), math.inf if doc_id is None else doc_id))
    expected = Counter()
    for doc_id, text, *_ in rows:
        group = groups[re.sub("[\x20\x09-\x0d]", "", text or "")]
        keep = None if min(group)[1] == math.inf else min(group)[1]
        expected[doc_id, keep, len(group), doc_id == keep] += 1
    found = exact_copies.exact_copies(spark.createDataFrame(rows, DOCS).repartition(5), digest=digest)
    assert found.columns == ["doc_id", "text", "n", "_digest", "digest", "keep_id", "group_size", "kept"]
    assert Counter(tuple(r)[:1] + tuple(r)[5:] for r in found.collect()) == expected


def test_exact_duplicates_match_their_sql(spark, sf0001):
    assert_same(queries.exact_duplicates(spark, sf0001), queries.EXACT_DUPLICATES_SQL, sf0001)


def test_products_are_exact():
    rng = np.random.default_rng(0)
    for m, k, n in [(1, 1, 1), (33, 65, 70), (100, 64, 257), (40, 0, 40), (0, 50, 50), (65, 33, 129)]:
        a, b = rng.integers(-1 << 20, 1 << 20, (m, k)), rng.integers(-1 << 20, 1 << 20, (k, n))
        assert (negatives.product(a, b) == a @ b).all()


def _mined(rows: list[tuple]) -> set[tuple]:
    sound = {}
    for vec_id, vector, label in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[2])):
        if all(v is not None and math.isfinite(v) for v in vector):
            sound.setdefault(vec_id, (label, [math.floor(256 * v) for v in vector]))
    out = set()
    for anchor in (i for i in sound if i % 5 == 0):
        label, vector = sound[anchor]
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, own) for i, (own, other) in sound.items()
                        if i != anchor and len(other) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, s) for s, i, own in scored if own != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (i, s) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("block", [negatives.BLOCK_VALUES, 200])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_VALUES", block)       # small blocks give many pairs of them
    rng = random.Random(2)
    middles = [[rng.gauss(0, 1) for _ in range(7)] for _ in range(3)]
    rows = [(i, [m + rng.gauss(0, .7) for m in middles[i % 3]], rng.choice("ab")) for i in range(150)]
    rows += [(200 + i, [1.0] * 7, "a" if i % 2 else "b") for i in range(40)]               # ties
    rows += [(300, None, "a"), (305, [None] * 7, "a"), (310, [math.nan] * 7, "b"), (315, [math.inf] * 7, "b"), (320, [0.0] * 7, "b"),
             (325, [1.0] * 7, None), (None, [1.0] * 7, "a"), (330, [1.0, 2.0], "a"), (331, [1.0, 2.0], "a"), (332, [1.0, 1.5], "b"), (335, [], "a"),
             (210, [1.0] * 7, "b")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").withColumn("id", F.lit("clash"))
    found = {tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()}
    assert found == _mined(rows) and len(found) > 100


def _phrases(rows: list[tuple], support: int, top: int) -> list[tuple]:
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            have = re.findall(r"[^ \t]+", piece)
            words[lang] += len(have)
            counts.update((lang, *have[i:i + k]) for k in range(1, 5) for i in range(len(have) - k + 1))
    out = []
    frequent = {p: a for p, a in counts.items() if a >= support and len(p) > 2}
    for (lang, *phrase), a in frequent.items():
        inside = any(100 * b >= 80 * a and len(q) > len(phrase) + 1 and q[0] == lang and f" {' '.join(phrase)} " in f" {' '.join(q[1:])} "
                     for q, b in frequent.items())
        if not inside:
            cuts = [(counts[lang, *phrase[:k]], counts[lang, *phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            out.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    return [(lang, rank, phrase.decode(), -a, left, right, words[lang], -score) for _, group in groupby(sorted(out), lambda r: r[0])
            for rank, (lang, score, a, phrase, left, right) in enumerate(group, 1) if rank <= top]


def test_phrases(spark):
    rng = random.Random(4)
    words = ["new", "york", "The", "of", "é", "\U0001d4b3", "ﬁ", "x-y", "state", " "]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words[:4] if rng.random() < .6 else words) + rng.choice([" ", "  ", "\t", " ", ", ", "\n"])
                                                     for _ in range(rng.randrange(60)))) for _ in range(300)]
    rows += [("en", "state of the art, New York")] * 50 + [("en", None), ("en", ""), (None, " .,; "), ("de", "one"), ("en", "of the " * 5_000)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"n": F.lit("clash"), "piece": F.lit(1)}).repartition(4)
    found = sorted(map(tuple, phrases.collocations(docs, support=9, top=40).collect()), key=lambda r: r[:2])
    assert found == _phrases(rows, 9, 40) and len(found) > 80


def test_counted_phrases_move_without_their_last_word(spark, monkeypatch, capsys):
    """It follows from the phrase's hash and that of the words before, so it need not be shuffled."""
    def seen(df, name, store=phrases.stored):
        df.explain()
        return store(df, name)

    monkeypatch.setattr(phrases, "stored", seen)
    docs = spark.createDataFrame([("en", "new york state")] * 9, "lang string, text string")
    _, found = phrases.frequent_phrases(docs, support=9)
    assert [sorted(r.phrase for r in part.collect()) for part in found] == [["new", "state", "york"], ["new york", "york state"], ["new york state"], []]
    counted = [line for line in capsys.readouterr().out.splitlines() if re.search(r"Exchange hashpartitioning\(hash#\d+L?, before#", line)]
    assert len(counted) == 3 and not any("last#" in line for line in counted)


def test_only_phrases_that_can_be_frequent_are_counted_one_by_one(spark, monkeypatch):
    """Rare pairs of frequent words are ruled out before counts are shuffled."""
    kept = []
    monkeypatch.setattr(phrases, "discard", kept.append)
    words = [f"w{i}" for i in range(40)]
    rows = [("en", f"{a} {b}") for a in words for b in words] + [("en", "new york")] * 90
    phrases.frequent_phrases(spark.createDataFrame(rows, "lang string, text string"), longest=2)
    likely = spark.sparkContext.broadcast(phrases._likely(kept[0], 2, phrases.SUPPORT))
    counted = kept[0].mapInArrow(phrases._counted(2, likely), phrases._PACKED).coalesce(1).mapInArrow(phrases._summed, phrases._COUNTS).collect()
    assert [r.n for r in counted] == [90]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert exact_copies.exact_copies(docs).collect() == []
    assert phrases.collocations(docs).collect() == []
    assert negatives.hard_negatives(vectors, F.lit(True)).collect() == []
