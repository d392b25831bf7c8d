"""Parsing captured statistics lines (I/O, column-segment and timing output) into counters.

Pure column expressions (regular expressions run in the JVM), so parsing is a map-only stage
that scales with the number of lines and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Counter columns and the label that precedes each number in a statistics line, lower case.
COUNTER_LABELS = [
    ("scan_count", "scan count"),
    ("logical_reads", "logical reads"),
    ("physical_reads", "physical reads"),
    ("read_ahead_reads", "read-ahead reads"),
    ("lob_logical_reads", "lob logical reads"),
    ("lob_physical_reads", "lob physical reads"),
    ("lob_read_ahead_reads", "lob read-ahead reads"),
    ("segment_reads", "segment reads"),
    ("segment_skipped", "segment skipped"),
    ("cpu_ms", "cpu time ="),
    ("elapsed_ms", "elapsed time ="),
]

# One pattern finds every "label number" pair of a (lower-cased) line. The 'lob' labels come first in the
# alternation, so 'logical reads' never matches inside 'lob logical reads'; a number counts
# only when a non-digit follows it, so a line cut inside (or right after) a number gives null.
_LABELS = sorted((label for _, label in COUNTER_LABELS), key=lambda x: (not x.startswith("lob"), x))
PAIR_PATTERN = "(" + "|".join(_LABELS) + r") ?(\d+)(?=\D)"

IO_COUNTERS = [name for name, _ in COUNTER_LABELS[:7]]
SEGMENT_COUNTERS = ["segment_reads", "segment_skipped"]
TIME_COUNTERS = ["cpu_ms", "elapsed_ms"]
PARSED_COLUMNS = (["msg_id", "exec_id", "kind", "table_name"]
                  + [name for name, _ in COUNTER_LABELS])


# White space trimmed from both ends of a line: space, tab, line feed, vertical tab, form feed
# and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalized_line(line: Column) -> Column:
    """Trim surrounding white space (carriage returns included) and read runs of spaces as one."""
    trimmed = F.trim(line, F.lit(WHITE_SPACE))
    return F.regexp_replace(trimmed, r" {2,}", " ")


# A label occurs in the normalised line exactly when the raw lower-cased line holds its words
# separated by one or more spaces (normalising only trims the ends and collapses space runs).
RAW_KIND_PATTERN = "scan +count|segment +reads|cpu +time"


def line_kind(norm: Column) -> Column:
    """'io', 'segments' or 'time' by the label the line carries (any case), else null."""
    lower = F.lower(norm)
    return (F.when(F.instr(lower, "scan count") > 0, F.lit("io"))
            .when(F.instr(lower, "segment reads") > 0, F.lit("segments"))
            .when(F.instr(lower, "cpu time") > 0, F.lit("time")))


def counters(labels: Column, numbers: Column) -> list[Column]:
    """Every counter of a line from its (lower-case labels, numbers) arrays, null when its label
    or a complete number is missing."""
    out = []
    for name, label in COUNTER_LABELS:
        pos = F.array_position(labels, label)
        out.append(F.when(pos > 0, F.element_at(numbers, pos.cast("int"))).try_cast("bigint").alias(name))
    return out


def table_name(norm: Column) -> Column:
    """Text between ``Table '`` and the next quote, as is; null when absent."""
    pattern = r"Table '([^']*)'"
    return F.when(norm.rlike(pattern), F.regexp_extract(norm, pattern, 1))


def parse_stat_lines(df: DataFrame, line_col: str = "line",
                     keep: tuple[str, ...] = ("msg_id", "exec_id"), all_lines: bool = False) -> DataFrame:
    """One row per I/O, segment or timing line with its kind, table name and counters.

    Lines of other shapes (row counts, headers, warnings, lines cut before their label) give no
    row, unless ``all_lines`` keeps them with a null kind. Counters that do not belong to a
    line's kind are null.
    """
    # Each step is its own projection so the regular expressions run once per line, however
    # many output columns read their result.
    if not all_lines:
        # Select the lines on the raw text: a filter on the kind itself would be pushed below
        # the projection and normalise every line again for each of its branches.
        df = df.where(F.lower(F.col(line_col)).rlike(RAW_KIND_PATTERN))
    with_norm = df.select(*[F.col(c) for c in keep], normalized_line(F.col(line_col)).alias("_norm"))
    with_kind = with_norm.withColumn("kind", line_kind(F.col("_norm")))
    pairs = with_kind.select(
        *[F.col(c) for c in keep], "kind", table_name(F.col("_norm")).alias("table_name"),
        F.regexp_extract_all(F.lower("_norm"), F.lit(PAIR_PATTERN), 1).alias("_labels"),
        F.regexp_extract_all(F.lower("_norm"), F.lit(PAIR_PATTERN), 2).alias("_numbers"))
    return pairs.select(*[F.col(c) for c in keep], "kind", "table_name",
                        *counters(F.col("_labels"), F.col("_numbers")))


def complete_line(kind: Column | None = None) -> Column:
    """True when a parsed line carries every counter of its kind (and a table name for I/O and
    segment lines): the line was not truncated."""
    def all_set(cols):
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        return cond
    kind = F.col("kind") if kind is None else kind
    return (F.when(kind == "io", F.col("table_name").isNotNull() & all_set(IO_COUNTERS))
            .when(kind == "segments", F.col("table_name").isNotNull() & all_set(SEGMENT_COUNTERS))
            .when(kind == "time", all_set(TIME_COUNTERS))
            .otherwise(F.lit(False)))
