"""Reading SQL text as column expressions: literals, comments, quoted names, numbers and words.

A text is cut into its tokens from left to right by one regular expression, so a quote inside a
comment opens no literal and a comment mark inside a literal opens no comment. Anything unclosed
runs to the end. Possessive quantifiers (``++``) keep long tokens from being tried again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LITERAL = r"'(?:[^']++|'')*+'?"             # a doubled quote stands for one inside
COMMENT = r"--[^\n]*+|/\*(?s:.*?)(?:\*/|\z)"
NAME = r'\[[^\]]*+\]?|"[^"]*+"?'            # names in brackets or double quotes
NUMBER = r"[0-9]+(?:\.[0-9]+)?(?![\p{L}\p{N}_@#$])"
WORD = r"[\p{L}\p{N}_@#$]++"           # holds digits that are no numbers
SPACE = r"[ \t\n\x0B\f\r]+"


def _tokens(text: Column, *kinds: str) -> Column:
    return F.regexp_extract_all(text, F.lit("|".join([*kinds, "(?s:.)"])), F.lit(0))


def statement_template(command: Column) -> Column:
    """What statements have in common that differ in their literal values only.

    String literals, with any N before them, and numbers read ``?``. Digits in quoted names and
    next to letters, ``_``, ``@``, ``#`` or ``$`` stay. Comments count as white space. The rest is in
    lower case, with one space for each run of white space and none at the ends.
    """
    def plain(token: Column) -> Column:
        return (F.when(token.rlike(r"^(?:[Nn]?'|[0-9]+(?:\.[0-9]+)?$)"), "?")
                .when(token.startswith("--") | token.startswith("/*"), " ").otherwise(token))

    tokens = _tokens(command, COMMENT, f"[Nn]?{LITERAL}", NAME, NUMBER, WORD, r"[^\p{L}\p{N}_@#$'\"\[/-]++")
    joined = F.array_join(F.transform(tokens, plain), "")
    return F.trim(F.regexp_replace(F.lower(joined), SPACE, " "))


def normalized_statement(text: Column) -> Column:
    """``text`` without differences in the case of keywords and names, and in white space.

    All but string literals is in lower case. CRLF reads LF, a run of spaces and tabs one space, and
    spaces at the end of a line or of the text are dropped, inside literals too.
    """
    tokens = _tokens(text, COMMENT, LITERAL, NAME, r"[^'\"\[/-]++")
    cased = F.array_join(F.transform(tokens, lambda token: F.when(token.startswith("'"), token).otherwise(F.lower(token))), "")
    single = F.regexp_replace(F.regexp_replace(cased, r"\r\n", "\n"), r"[ \t]+", " ")
    return F.regexp_replace(single, r" (?=\n|\z)", "")
