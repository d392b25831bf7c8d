"""Finding secrets: a trigram index narrows each rule to few texts, which its regex then checks."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as codes
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.llm.spans import with_matches
from gristmill.llm.storage import sized, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its regex, the group that holds the secret, and the least length of it."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Possessive quantifiers (++) keep the regex engine from backtracking through long runs.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]++", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}+", 0, 24),
)

# A query is a choice of trigram sets: a text can match only if it holds all of at least one set.
Query = frozenset[frozenset[str]]
MOST_STRINGS = 64   # a part of a regex that stands for more strings than this is not spelled out


def trigram_query(pattern: str) -> Query | None:
    """The trigrams, in lower case, that every match of ``pattern`` holds; None if there are none.

    The literal stretches of the regex are spelled out, alternatives and optional letters each
    giving strings of their own. Of all stretches, the one whose shortest string is longest
    decides. A stretch that can be shorter than three letters proves nothing.
    """
    stretches: list[set[str]] = [set()]
    open_strings = {""}
    for item in regex_parser.parse(pattern):
        strings = _spelled([item])
        longer = {a + b for a, b in product(open_strings, strings)} if strings else set()
        if longer and len(longer) <= MOST_STRINGS:
            open_strings = longer
        else:
            stretches.append(open_strings)
            open_strings = strings or {""}
    stretches.append(open_strings)
    best = max(stretches, key=lambda strings: min(map(len, strings), default=0))
    if min(map(len, best), default=0) < 3:
        return None
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in best}
    return frozenset(grams for grams in sets if not any(fewer < grams for fewer in sets))


def _spelled(items) -> set[str] | None:
    """All strings, in lower case, that a part of a parsed regex matches; None if not a short list."""
    strings = {""}
    for code, value in items:
        if code is codes.LITERAL:
            more = {chr(value).lower()}
        elif code is codes.SUBPATTERN:
            more = _spelled(value[-1])
        elif code is codes.BRANCH:
            parts = [_spelled(part) for part in value[1]]
            more = None if None in parts else set().union(*parts)
        elif code in (codes.MAX_REPEAT, codes.POSSESSIVE_REPEAT) and value[:2] == (0, 1):
            more = _spelled(value[2])
            more = None if more is None else more | {""}
        elif code is codes.IN and all(c is codes.LITERAL for c, _ in value):
            more = {chr(c).lower() for _, c in value}
        else:
            more = None
        if more is None or len(strings) * len(more) > MOST_STRINGS:
            return None
        strings = {a + b for a, b in product(strings, more)}
    return strings


def trigram_postings(docs: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """The inverted index ``(trigram, key)`` of the given trigrams over the lower-cased texts."""
    low = docs.select(key, F.lower(text).alias("_low")).where(F.col(key).isNotNull())
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda gram: F.contains(F.col("_low"), gram))
    return low.select(F.explode(held).alias("trigram"), key)


def candidates(postings: DataFrame, key: str, queries: dict[str, Query]) -> DataFrame:
    """``(key, kinds)``: for each key, the kinds whose trigram query its postings satisfy.

    The posting lists are intersected by grouping them on the key; a key has at most one posting
    for each trigram of the rules, and postings are combined before they are shuffled.
    """
    sides = postings.groupBy(key).agg(F.collect_set("trigram").alias("held"))
    hit = [F.when(_satisfied(F.col("held"), query), F.lit(kind)) for kind, query in queries.items()]
    kinds = F.array_compact(F.array(*hit))
    return sides.select(key, kinds.alias("kinds")).where(F.size("kinds") > 0)


def _satisfied(held: Column, query: Query) -> Column:
    choices = [F.size(F.array_except(F.array(*map(F.lit, sorted(grams))), held)) == 0 for grams in sorted(query, key=sorted)]
    return F.array_contains(F.array(*choices), True)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``secrets``: an array of ``(start, rank, end, kind, found)`` in text order.

    Positions are code points, the end exclusive; ``rank`` is the rule's place in ``rules`` and
    ``found`` the secret itself. Each rule takes its leftmost non-overlapping matches and drops
    those with a secret shorter than its least length. Rules with a trigram query are checked only
    on the texts that the index leaves; a rule without one, and every rule on rows without a key,
    scans the text. A null text has no secrets; repeated keys share their postings, which can only
    add texts to check. A column of ``docs`` named ``secrets`` is replaced.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    rows = docs.drop("secrets").withColumn("_text", F.coalesce(F.col("text"), F.lit("")))
    if queries:
        grams = sorted({gram for query in queries.values() for grams in query for gram in grams})
        hits = stored(candidates(trigram_postings(docs, key, "text", grams), key, queries), "secret-candidates")
        hits = hits.select(F.col(key).alias("_key"), F.col("kinds").alias("_kinds"))
        rows = rows.join(sized(hits), rows[key] == F.col("_key"), "left").drop("_key")
    found = []
    for rank, rule in enumerate(rules):
        scan = F.lit(True) if rule.kind not in queries else F.col(key).isNull() | F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False))
        rows = rows.withColumn("_scan", F.when(scan, F.col("_text")).otherwise(F.lit("")))
        rows = with_matches(rows, "_scan", rule.pattern, f"_{rule.kind}", rule.group)
        found.append(_ranked(F.col(f"_{rule.kind}"), rank, rule))
    secrets = F.array_sort(F.concat(*found))
    return rows.withColumn("secrets", secrets).select(*[docs[c] for c in docs.columns if c != "secrets"], "secrets")


def _ranked(spans: Column, rank: int, rule: Rule) -> Column:
    """The spans whose secret is long enough, ordered by their fields: start first, then rank."""
    return F.transform(F.filter(spans, lambda s: F.char_length(s["found"]) >= rule.least), lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
        F.lit(rule.kind).alias("kind"), s["found"].alias("found")))
