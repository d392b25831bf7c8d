"""Jobs over the log of recorded statement runs, their statement texts and statistics lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions.scalar import integer_divide, statement_slice, wall_micros
from gristmill.functions.statparse import parse_stat_lines
from gristmill.functions.sqltext import statement_template
from gristmill.operators.intervals import peak_by_hour
from gristmill.operators.relational import outer_apply, primary_key_check, top_k
from gristmill.operators.sequence import grant_status_labels as label_runs, last_by
from gristmill.operators.workload import (compare_runs, compare_totals, normalized_hint, query_stats_report as report,
                                          run_statistics)
from gristmill.plans.common import load, runs

# De-duplicated runs in the result SQL: copies of an exec_id are equal in every column.
_RUNS = "runs AS (SELECT DISTINCT * FROM exec_runs)"


def exec_runs_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The run log with exact re-sent copies collapsed to one row."""
    return load(spark, root, "exec_runs").distinct()


EXEC_RUNS_DEDUP_SQL = "SELECT DISTINCT * FROM exec_runs"


def primary_key_check_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run ids that are null or occur in more than one row, with their row counts."""
    return primary_key_check(load(spark, root, "exec_runs", "exec_id"), ["exec_id"])


PRIMARY_KEY_CHECK_RUNS_SQL = """
SELECT exec_id, COUNT(*) AS row_count FROM exec_runs GROUP BY exec_id
HAVING COUNT(*) > 1 OR exec_id IS NULL
"""


def grant_status_labels(spark: SparkSession, root: str, max_flips: int = 4) -> DataFrame:
    """Every run labelled with its memory-grant feedback state (see
    :func:`gristmill.operators.sequence.grant_status_labels`)."""
    raw = load(spark, root, "exec_runs", "exec_id", "query_id", "ts", "granted_kb", "used_kb", "spilled")
    return label_runs(raw, max_flips=max_flips, dedup=True)


def query_stats_report(spark: SparkSession, root: str, include: str = "where unit_price between",
                       exclude: str = "exec_stats", owner: int | None = None) -> DataFrame:
    """Run statistics of statements whose text contains ``include`` and not ``exclude``, of all
    owning objects or only of the one with the id ``owner``."""
    r = load(spark, root, "exec_runs", "exec_id", "query_id", "ts", "granted_kb", "used_kb", "ideal_kb",
             "elapsed_us", "logical_reads")
    texts = load(spark, root, "statement_texts", "query_id", "object_id", "text", "start_offset",
                 "end_offset", "created_at")
    objects = load(spark, root, "db_objects", "object_id", "name")
    return report(r, texts, objects, include, exclude, owner)


QUERY_STATS_REPORT_SQL = f"""
WITH {_RUNS},
t AS (SELECT * FROM statement_texts
      WHERE instr(lower(text), 'where unit_price between') > 0 AND instr(lower(text), 'exec_stats') = 0),
last_run AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY ts DESC, exec_id DESC) = 1),
agg AS (SELECT query_id, COUNT(*) AS n,
               SUM(granted_kb) AS sg, COUNT(granted_kb) AS cg, MIN(granted_kb) AS ming, MAX(granted_kb) AS maxg,
               SUM(used_kb) AS su, COUNT(used_kb) AS cu, MIN(used_kb) AS minu, MAX(used_kb) AS maxu,
               SUM(elapsed_us) AS se, COUNT(elapsed_us) AS ce, MIN(elapsed_us) AS mine, MAX(elapsed_us) AS maxe,
               SUM(logical_reads) AS sr, COUNT(logical_reads) AS cr, MIN(logical_reads) AS minr, MAX(logical_reads) AS maxr
        FROM runs GROUP BY query_id)
SELECT a.query_id, COALESCE(o.name, 'Ad-Hoc') AS obj_name,
       substring(t.text, t.start_offset // 2 + 1,
                 greatest((CASE WHEN t.end_offset = -1 THEN 2 * length(rtrim(t.text, ' ')) ELSE t.end_offset END
                           - t.start_offset) // 2, 0)) AS command,
       t.created_at AS created, CAST(a.n AS BIGINT) AS exec_count,
       CAST(a.sg // a.cg AS BIGINT) AS avg_grant_kb, l.granted_kb AS last_grant_kb,
       a.ming AS min_grant_kb, a.maxg AS max_grant_kb,
       CAST(a.su // a.cu AS BIGINT) AS avg_used_kb, l.used_kb AS last_used_kb,
       a.minu AS min_used_kb, a.maxu AS max_used_kb, l.ideal_kb AS ideal_kb,
       CAST((a.se // a.ce) // 1000 AS BIGINT) AS avg_time_ms, l.elapsed_us // 1000 AS last_time_ms,
       a.mine // 1000 AS min_time_ms, a.maxe // 1000 AS max_time_ms,
       CAST(a.sr // a.cr AS BIGINT) AS avg_reads, l.logical_reads AS last_reads,
       a.minr AS min_reads, a.maxr AS max_reads
FROM agg a JOIN t ON t.query_id = a.query_id JOIN last_run l ON l.query_id = a.query_id
LEFT JOIN db_objects o ON o.object_id = t.object_id
"""


def object_stats_report(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Run statistics of every object that owns statements, such as a stored procedure.

    ``name`` limits the report to one object, given as ``schema.name`` in any case. Statements
    without a known owner are left out.
    """
    objects = load(spark, root, "db_objects", "object_id", "schema_name", "name", "kind")
    if name is not None:
        objects = objects.where(F.lower(F.concat_ws(".", "schema_name", "name")) == name.lower())
    owned = load(spark, root, "statement_texts", "query_id", "object_id").join(objects.select("object_id"), "object_id", "left_semi")
    r = runs(spark, root, "query_id", "ts", "granted_kb", "used_kb", "ideal_kb", "elapsed_us", "logical_reads")
    stats = run_statistics(r.join(owned, "query_id"), "object_id", F.countDistinct("query_id").alias("statements"))

    def average(what: str, count: str) -> F.Column:
        return integer_divide(f"total_{what}", count).alias(f"avg_{what}")

    def ms(value) -> F.Column:
        return integer_divide(value, F.lit(1000))

    return stats.join(objects, "object_id").select(
        "object_id", "schema_name", "name", "kind", "statements", "exec_count",
        average("grant_kb", "n_grant"), F.col("last.granted_kb").alias("last_grant_kb"), "min_grant_kb", "max_grant_kb",
        average("used_kb", "n_used"), F.col("last.used_kb").alias("last_used_kb"), "min_used_kb", "max_used_kb",
        F.col("last.ideal_kb").alias("ideal_kb"),
        ms(integer_divide("total_elapsed_us", "exec_count")).alias("avg_time_ms"), ms("last.elapsed_us").alias("last_time_ms"),
        ms("min_elapsed_us").alias("min_time_ms"), ms("max_elapsed_us").alias("max_time_ms"),
        average("reads", "n_reads"), F.col("last.logical_reads").alias("last_reads"), "min_reads", "max_reads")


OBJECT_STATS_REPORT_SQL = f"""
WITH {_RUNS},
r AS (SELECT o.*, runs.* FROM runs JOIN statement_texts t ON t.query_id = runs.query_id
      JOIN db_objects o ON o.object_id = t.object_id),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY ts DESC, exec_id DESC) = 1),
a AS (SELECT object_id, COUNT(DISTINCT query_id) AS statements, COUNT(*) AS exec_count,
             CAST(SUM(granted_kb) // COUNT(granted_kb) AS BIGINT) AS avg_grant_kb, MIN(granted_kb) AS min_grant_kb, MAX(granted_kb) AS max_grant_kb,
             CAST(SUM(used_kb) // COUNT(used_kb) AS BIGINT) AS avg_used_kb, MIN(used_kb) AS min_used_kb, MAX(used_kb) AS max_used_kb,
             CAST((SUM(elapsed_us) // COUNT(*)) // 1000 AS BIGINT) AS avg_time_ms, MIN(elapsed_us) // 1000 AS min_time_ms,
             MAX(elapsed_us) // 1000 AS max_time_ms,
             CAST(SUM(logical_reads) // COUNT(logical_reads) AS BIGINT) AS avg_reads, MIN(logical_reads) AS min_reads, MAX(logical_reads) AS max_reads
      FROM r GROUP BY object_id)
SELECT a.object_id, l.schema_name, l.name, l.kind, statements, exec_count,
       avg_grant_kb, l.granted_kb AS last_grant_kb, min_grant_kb, max_grant_kb,
       avg_used_kb, l.used_kb AS last_used_kb, min_used_kb, max_used_kb, l.ideal_kb,
       avg_time_ms, l.elapsed_us // 1000 AS last_time_ms, min_time_ms, max_time_ms,
       avg_reads, l.logical_reads AS last_reads, min_reads, max_reads
FROM a JOIN l ON l.object_id = a.object_id
"""


def daily_totals_by_level(spark: SparkSession, root: str, baseline: int = 140, other: int = 150) -> DataFrame:
    """Per day, the total run time, CPU time and reads at two compatibility levels."""
    r = runs(spark, root, "ts", "compat_level", "elapsed_us", "cpu_us", "logical_reads").withColumn("run_day", F.to_date("ts"))
    totals = compare_totals(r, ["run_day"], "compat_level", baseline, other, ["elapsed_us", "cpu_us", "logical_reads"])
    return totals.drop("baseline_avg", "other_avg").withColumn("diff", F.col("other_total") - F.col("baseline_total")).withColumn(
        "ratio", F.when(F.col("baseline_total") != 0, F.col("other_total") / F.col("baseline_total")))


DAILY_TOTALS_BY_LEVEL_SQL = f"""
WITH {_RUNS},
m AS (UNPIVOT (SELECT CAST(ts AS DATE) AS run_day, compat_level, elapsed_us, cpu_us, logical_reads FROM runs)
      ON elapsed_us, cpu_us, logical_reads INTO NAME metric VALUE v),
a AS (SELECT run_day, metric, COUNT(v) FILTER (WHERE compat_level = 140) AS baseline_runs,
             COUNT(v) FILTER (WHERE compat_level = 150) AS other_runs,
             CAST(SUM(v) FILTER (WHERE compat_level = 140) AS BIGINT) AS baseline_total,
             CAST(SUM(v) FILTER (WHERE compat_level = 150) AS BIGINT) AS other_total
      FROM m GROUP BY run_day, metric)
SELECT *, other_total - baseline_total AS diff,
       CASE WHEN baseline_total <> 0 THEN other_total / baseline_total END AS ratio
FROM a WHERE baseline_runs > 0 AND other_runs > 0
"""


def compare_runs_by_level(spark: SparkSession, root: str, baseline: int = 140, other: int = 150) -> DataFrame:
    """Per statement and metric, the mean at the ``other`` level against the ``baseline``."""
    r = runs(spark, root, "query_id", "compat_level", "elapsed_us", "cpu_us", "logical_reads")
    out = compare_runs(r, ["query_id"], "compat_level", baseline, other,
                       ["elapsed_us", "cpu_us", "logical_reads"])
    return out.select("query_id", "metric", "baseline_avg", "other_avg", "diff", "ratio")


COMPARE_RUNS_BY_LEVEL_SQL = f"""
WITH {_RUNS},
m AS (SELECT query_id, compat_level, 'elapsed_us' AS metric, CAST(elapsed_us AS DOUBLE) AS v FROM runs
      UNION ALL SELECT query_id, compat_level, 'cpu_us', CAST(cpu_us AS DOUBLE) FROM runs
      UNION ALL SELECT query_id, compat_level, 'logical_reads', CAST(logical_reads AS DOUBLE) FROM runs),
a AS (SELECT query_id, metric, AVG(v) FILTER (WHERE compat_level = 140) AS baseline_avg,
             AVG(v) FILTER (WHERE compat_level = 150) AS other_avg FROM m GROUP BY query_id, metric)
SELECT query_id, metric, baseline_avg, other_avg, other_avg - baseline_avg AS diff,
       CASE WHEN baseline_avg <> 0 THEN other_avg / baseline_avg END AS ratio
FROM a WHERE baseline_avg IS NOT NULL AND other_avg IS NOT NULL
"""


def spill_rate_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Runs, spills and spill share per compatibility level and normalised hint."""
    r = runs(spark, root, "compat_level", "hint", "spilled")
    return (r.groupBy("compat_level", normalized_hint("hint").alias("hint"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count(F.when(F.col("spilled"), True)).alias("spills"))
            .withColumn("spill_rate", F.col("spills") / F.col("runs")))


SPILL_RATE_BY_LEVEL_SQL = f"""
WITH {_RUNS},
h AS (SELECT compat_level, upper(trim(hint, ' ' || chr(9) || chr(10) || chr(13))) AS hint, spilled FROM runs)
SELECT compat_level, CASE WHEN hint IS NULL OR hint = '' THEN 'NONE' ELSE hint END AS hint,
       COUNT(*) AS runs, COUNT(*) FILTER (WHERE spilled) AS spills,
       COUNT(*) FILTER (WHERE spilled) / COUNT(*) AS spill_rate
FROM h GROUP BY 1, 2
"""


def grant_waste_by_query(spark: SparkSession, root: str) -> DataFrame:
    """Per statement: granted and used memory, the unused share of the grant, and spills."""
    r = runs(spark, root, "query_id", "granted_kb", "used_kb", "spilled")
    granted_with_used = F.sum(F.when(F.col("used_kb").isNotNull(), F.col("granted_kb")))
    used = F.sum("used_kb")
    return (r.groupBy("query_id").agg(
                F.count(F.lit(1)).alias("runs"), F.sum("granted_kb").alias("granted_total"),
                used.alias("used_total"), granted_with_used.alias("_granted_with_used"),
                F.count(F.when(F.col("spilled"), True)).alias("spills"))
            .select("query_id", "runs", "granted_total", "used_total",
                    F.when(F.col("_granted_with_used") > 0,
                           1 - F.col("used_total") / F.col("_granted_with_used")).alias("unused_share"),
                    "spills"))


GRANT_WASTE_BY_QUERY_SQL = f"""
WITH {_RUNS}
SELECT query_id, COUNT(*) AS runs, CAST(SUM(granted_kb) AS BIGINT) AS granted_total,
       CAST(SUM(used_kb) AS BIGINT) AS used_total,
       CASE WHEN SUM(granted_kb) FILTER (WHERE used_kb IS NOT NULL) > 0
            THEN 1 - SUM(used_kb) / SUM(granted_kb) FILTER (WHERE used_kb IS NOT NULL) END AS unused_share,
       COUNT(*) FILTER (WHERE spilled) AS spills
FROM runs GROUP BY query_id
"""


def query_regressions(spark: SparkSession, root: str, factor: float = 1.5) -> DataFrame:
    """Statements whose mean elapsed time at level 150 is at least ``factor`` times that at 140."""
    r = runs(spark, root, "query_id", "compat_level", "elapsed_us")
    at = lambda level: F.col("compat_level") == F.lit(level)
    per_query = (r.where(F.col("compat_level").isin(140, 150)).groupBy("query_id").agg(
        F.count(F.when(at(140), True)).alias("runs_140"),
        F.count(F.when(at(150), True)).alias("runs_150"),
        F.avg(F.when(at(140), F.col("elapsed_us"))).alias("avg_140"),
        F.avg(F.when(at(150), F.col("elapsed_us"))).alias("avg_150")))
    regressed = (per_query.where((F.col("runs_140") > 0) & (F.col("runs_150") > 0)
                                 & (F.col("avg_150") >= F.lit(factor) * F.col("avg_140")))
                 .withColumn("ratio", F.when(F.col("avg_140") != 0, F.col("avg_150") / F.col("avg_140"))))
    texts = load(spark, root, "statement_texts", "query_id", "text")
    return (regressed.join(texts, on="query_id", how="left")
            .select("query_id", "runs_140", "runs_150", "avg_140", "avg_150", "ratio", "text")
            .orderBy(F.col("ratio").desc(), F.col("query_id").asc()))


QUERY_REGRESSIONS_SQL = f"""
WITH {_RUNS},
a AS (SELECT query_id, COUNT(*) FILTER (WHERE compat_level = 140) AS runs_140,
             COUNT(*) FILTER (WHERE compat_level = 150) AS runs_150,
             AVG(elapsed_us) FILTER (WHERE compat_level = 140) AS avg_140,
             AVG(elapsed_us) FILTER (WHERE compat_level = 150) AS avg_150
      FROM runs GROUP BY query_id)
SELECT a.query_id, a.runs_140, a.runs_150, a.avg_140, a.avg_150, a.avg_150 / a.avg_140 AS ratio, t.text
FROM a LEFT JOIN statement_texts t ON t.query_id = a.query_id
WHERE a.runs_140 > 0 AND a.runs_150 > 0 AND a.avg_150 >= 1.5 * a.avg_140
ORDER BY ratio DESC, a.query_id ASC
"""


def daily_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Runs, spills, distinct statements and elapsed milliseconds per day and level."""
    r = runs(spark, root, "query_id", "ts", "compat_level", "spilled", "elapsed_us")
    return (r.groupBy(F.to_date("ts").alias("run_day"), "compat_level").agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(F.col("spilled"), True)).alias("spills"),
        F.countDistinct("query_id").alias("statements"),
        integer_divide(F.sum("elapsed_us"), F.lit(1000)).alias("elapsed_ms")))


DAILY_RUN_COUNTS_SQL = f"""
WITH {_RUNS}
SELECT CAST(ts AS DATE) AS run_day, compat_level, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE spilled) AS spills, COUNT(DISTINCT query_id) AS statements,
       CAST(SUM(elapsed_us) // 1000 AS BIGINT) AS elapsed_ms
FROM runs GROUP BY 1, 2
"""


def late_runs(df: DataFrame, max_delay_s: int = 3600) -> DataFrame:
    """Runs collected more than ``max_delay_s`` seconds after they started, with the delay in
    whole seconds (truncated). Map-only: usable on a batch or a stream."""
    delay_us = wall_micros("collected_at") - wall_micros("ts")
    return (df.where(delay_us > F.lit(max_delay_s * 1_000_000))
            .select("exec_id", "query_id", "ts", "collected_at",
                    integer_divide(delay_us, F.lit(1_000_000)).alias("delay_s")))


def late_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs that reached the collector more than an hour after they started."""
    r = load(spark, root, "exec_runs", "exec_id", "query_id", "ts", "collected_at")
    # Filter first: only late runs reach the de-duplicating shuffle.
    return late_runs(r).dropDuplicates(["exec_id"])


LATE_RUN_REPORT_SQL = f"""
WITH {_RUNS}
SELECT exec_id, query_id, ts, collected_at,
       CAST(date_diff('microsecond', ts, collected_at) // 1000000 AS BIGINT) AS delay_s
FROM runs WHERE date_diff('microsecond', ts, collected_at) > 3600000000
"""


def daily_grant_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per statement and day: runs, grant range, mean ideal and used memory, and the last grant."""
    r = runs(spark, root, "query_id", "ts", "granted_kb", "ideal_kb", "used_kb")
    return r.groupBy("query_id", F.to_date("ts").alias("run_day")).agg(
        F.count(F.lit(1)).alias("runs"), F.min("granted_kb").alias("min_grant_kb"),
        F.max("granted_kb").alias("max_grant_kb"), F.avg("ideal_kb").alias("avg_ideal_kb"),
        F.avg("used_kb").alias("avg_used_kb"),
        last_by("granted_kb", "ts", "exec_id").alias("last_grant_kb"))


DAILY_GRANT_TREND_SQL = f"""
WITH {_RUNS},
l AS (SELECT query_id, CAST(ts AS DATE) AS run_day, granted_kb AS last_grant_kb FROM runs
      QUALIFY row_number() OVER (PARTITION BY query_id, CAST(ts AS DATE) ORDER BY ts DESC, exec_id DESC) = 1)
SELECT r.query_id, CAST(r.ts AS DATE) AS run_day, COUNT(*) AS runs, MIN(r.granted_kb) AS min_grant_kb,
       MAX(r.granted_kb) AS max_grant_kb, AVG(r.ideal_kb) AS avg_ideal_kb, AVG(r.used_kb) AS avg_used_kb,
       ANY_VALUE(l.last_grant_kb) AS last_grant_kb
FROM runs r JOIN l ON l.query_id = r.query_id AND l.run_day = CAST(r.ts AS DATE)
GROUP BY 1, 2
"""


def top_statements_by_elapsed(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` statements with the greatest total elapsed time, with run count and text.

    The top ``k`` is taken before the text lookup, so the join touches ``k`` rows.
    """
    r = runs(spark, root, "query_id", "elapsed_us")
    per_query = r.groupBy("query_id").agg(F.count(F.lit(1)).alias("runs"),
                                          F.sum("elapsed_us").alias("total_elapsed_us"))
    top = top_k(per_query, k, "total_elapsed_us", ["query_id"])
    texts = load(spark, root, "statement_texts", "query_id", "text")
    return (top.join(texts, on="query_id", how="left")
            .orderBy(F.col("total_elapsed_us").desc(), F.col("query_id").asc())
            .select("query_id", "runs", "total_elapsed_us", "text"))


TOP_STATEMENTS_BY_ELAPSED_SQL = f"""
WITH {_RUNS},
a AS (SELECT query_id, COUNT(*) AS runs, CAST(SUM(elapsed_us) AS BIGINT) AS total_elapsed_us
      FROM runs GROUP BY query_id ORDER BY total_elapsed_us DESC, query_id ASC LIMIT 20)
SELECT a.query_id, a.runs, a.total_elapsed_us, t.text
FROM a LEFT JOIN statement_texts t ON t.query_id = a.query_id
ORDER BY a.total_elapsed_us DESC, a.query_id ASC
"""


def runs_with_text(spark: SparkSession, root: str) -> DataFrame:
    """Every run with its statement text, keeping runs whose statement has no text.

    Written as an outer apply (a lateral subquery per run); Spark decorrelates it into a left
    outer join on query_id, which adaptive execution broadcasts when the text table is small and
    splits when one statement's runs skew a partition.
    """
    r = runs(spark, root, "query_id", "ts")
    texts = load(spark, root, "statement_texts", "query_id", "text", "start_offset", "end_offset")
    t = texts.alias("t")
    applied = outer_apply(r, lambda outer: t.where(F.col("t.query_id") == outer("query_id"))
                          .select("t.text", "t.start_offset", "t.end_offset"), alias="r")
    return applied.select("r.exec_id", "r.query_id", "r.ts", "text", "start_offset", "end_offset")


RUNS_WITH_TEXT_SQL = f"""
WITH {_RUNS}
SELECT r.exec_id, r.query_id, r.ts, t.text, t.start_offset, t.end_offset
FROM runs r LEFT JOIN statement_texts t ON t.query_id = r.query_id
"""


def known_query_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct statement ids from the run log and the text table, with where each was seen."""
    from_runs = load(spark, root, "exec_runs", "query_id").select(
        "query_id", F.lit(True).alias("in_runs"), F.lit(False).alias("in_texts"))
    from_texts = load(spark, root, "statement_texts", "query_id").select(
        "query_id", F.lit(False).alias("in_runs"), F.lit(True).alias("in_texts"))
    return (from_runs.unionByName(from_texts).groupBy("query_id")
            .agg(F.bool_or("in_runs").alias("in_runs"), F.bool_or("in_texts").alias("in_texts")))


KNOWN_QUERY_IDS_SQL = """
WITH ids AS (SELECT query_id FROM exec_runs UNION SELECT query_id FROM statement_texts)
SELECT i.query_id,
       EXISTS (SELECT 1 FROM exec_runs r WHERE r.query_id IS NOT DISTINCT FROM i.query_id) AS in_runs,
       EXISTS (SELECT 1 FROM statement_texts t WHERE t.query_id IS NOT DISTINCT FROM i.query_id) AS in_texts
FROM ids i
"""


def io_stats_extract(spark: SparkSession, root: str) -> DataFrame:
    """Statistics message lines parsed into typed I/O, segment and timing counters."""
    return parse_stat_lines(load(spark, root, "stat_messages", "msg_id", "exec_id", "line"))


# Result SQL for the line parser. DuckDB's regular expressions have no look-around, so
# "logical reads" outside "lob logical reads" is found by the character before it, and a
# complete number by the non-digit after it.
def _duck_counter(label: str, lob_guard: bool = False) -> str:
    prefix = "(^|[^b] )" if lob_guard else "()"
    return (f"TRY_CAST(NULLIF(regexp_extract(n, '(?i){prefix}{label} ?([0-9]+)[^0-9]', 2), '') AS BIGINT)")


IO_STATS_EXTRACT_SQL = f"""
WITH l AS (SELECT msg_id, exec_id,
                  regexp_replace(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), ' {{2,}}', ' ', 'g') AS n
           FROM stat_messages),
k AS (SELECT *, CASE WHEN instr(lower(n), 'scan count') > 0 THEN 'io'
                     WHEN instr(lower(n), 'segment reads') > 0 THEN 'segments'
                     WHEN instr(lower(n), 'cpu time') > 0 THEN 'time' END AS kind FROM l)
SELECT msg_id, exec_id, kind,
       CASE WHEN regexp_matches(n, 'Table ''[^'']*''') THEN regexp_extract(n, 'Table ''([^'']*)''', 1) END AS table_name,
       {_duck_counter('Scan count')} AS scan_count,
       {_duck_counter('logical reads', True)} AS logical_reads,
       {_duck_counter('physical reads', True)} AS physical_reads,
       {_duck_counter('read-ahead reads', True)} AS read_ahead_reads,
       {_duck_counter('lob logical reads')} AS lob_logical_reads,
       {_duck_counter('lob physical reads')} AS lob_physical_reads,
       {_duck_counter('lob read-ahead reads')} AS lob_read_ahead_reads,
       {_duck_counter('Segment reads')} AS segment_reads,
       {_duck_counter('segment skipped')} AS segment_skipped,
       {_duck_counter('CPU time =')} AS cpu_ms,
       {_duck_counter('elapsed time =')} AS elapsed_ms
FROM k WHERE kind IS NOT NULL
"""


def run_io_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per run: tables read, reads and times summed over its statistics lines, next to the
    logical reads the run log recorded."""
    parsed = io_stats_extract(spark, root).where(F.col("exec_id").isNotNull())
    io = F.col("kind") == "io"
    tm = F.col("kind") == "time"
    per_run = parsed.groupBy("exec_id").agg(
        F.countDistinct(F.when(io, F.col("table_name"))).alias("tables"),
        F.sum(F.when(io, F.col("logical_reads"))).alias("logical_reads"),
        F.sum(F.when(io, F.col("physical_reads"))).alias("physical_reads"),
        F.sum(F.when(tm, F.col("cpu_ms"))).alias("cpu_ms"),
        F.sum(F.when(tm, F.col("elapsed_ms"))).alias("elapsed_ms"))
    logged = load(spark, root, "exec_runs", "exec_id", "logical_reads") \
        .withColumnRenamed("logical_reads", "logged_reads").dropDuplicates(["exec_id"])
    return per_run.join(logged, on="exec_id", how="left").select(
        "exec_id", "tables", "logical_reads", "physical_reads", "cpu_ms", "elapsed_ms", "logged_reads")


RUN_IO_TOTALS_SQL = f"""
WITH p AS ({IO_STATS_EXTRACT_SQL}),
a AS (SELECT exec_id, COUNT(DISTINCT table_name) FILTER (WHERE kind = 'io') AS tables,
             CAST(SUM(logical_reads) FILTER (WHERE kind = 'io') AS BIGINT) AS logical_reads,
             CAST(SUM(physical_reads) FILTER (WHERE kind = 'io') AS BIGINT) AS physical_reads,
             CAST(SUM(cpu_ms) FILTER (WHERE kind = 'time') AS BIGINT) AS cpu_ms,
             CAST(SUM(elapsed_ms) FILTER (WHERE kind = 'time') AS BIGINT) AS elapsed_ms
      FROM p WHERE exec_id IS NOT NULL GROUP BY exec_id),
r AS (SELECT DISTINCT exec_id, logical_reads FROM exec_runs)
SELECT a.exec_id, a.tables, a.logical_reads, a.physical_reads, a.cpu_ms, a.elapsed_ms,
       r.logical_reads AS logged_reads
FROM a LEFT JOIN r ON r.exec_id = a.exec_id
"""


TABLE_COUNTERS = ["scan_count", "logical_reads", "physical_reads", "read_ahead_reads", "lob_logical_reads",
                  "lob_physical_reads", "lob_read_ahead_reads"]


def table_reads_by_level(spark: SparkSession, root: str, baseline: int = 140, other: int = 150) -> DataFrame:
    """Per table and counter of the statistics lines, the mean of a run at two compatibility levels."""
    lines = io_stats_extract(spark, root).where("kind = 'io' AND table_name IS NOT NULL")
    per_run = lines.groupBy("exec_id", "table_name").agg(*[F.sum(c).alias(c) for c in TABLE_COUNTERS])
    leveled = per_run.join(runs(spark, root, "compat_level"), "exec_id")
    out = compare_totals(leveled, ["table_name"], "compat_level", baseline, other, TABLE_COUNTERS)
    return out.drop("baseline_total", "other_total").withColumn("diff", F.col("other_avg") - F.col("baseline_avg")).withColumn(
        "ratio", F.when(F.col("baseline_avg") != 0, F.col("other_avg") / F.col("baseline_avg")))


TABLE_READS_BY_LEVEL_SQL = f"""
WITH p AS ({IO_STATS_EXTRACT_SQL}),
s AS (SELECT exec_id, table_name, {", ".join(f"SUM({c}) AS {c}" for c in TABLE_COUNTERS)}
      FROM p WHERE kind = 'io' AND table_name IS NOT NULL GROUP BY exec_id, table_name),
m AS (UNPIVOT s ON {", ".join(TABLE_COUNTERS)} INTO NAME metric VALUE v),
a AS (SELECT table_name, metric, COUNT(v) FILTER (WHERE compat_level = 140) AS baseline_runs,
             COUNT(v) FILTER (WHERE compat_level = 150) AS other_runs,
             AVG(v) FILTER (WHERE compat_level = 140) AS baseline_avg, AVG(v) FILTER (WHERE compat_level = 150) AS other_avg
      FROM m JOIN (SELECT DISTINCT exec_id, compat_level FROM exec_runs) r ON r.exec_id = m.exec_id
      GROUP BY table_name, metric)
SELECT *, other_avg - baseline_avg AS diff, CASE WHEN baseline_avg <> 0 THEN other_avg / baseline_avg END AS ratio
FROM a WHERE baseline_runs > 0 AND other_runs > 0
"""


def approx_elapsed_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Per statement: exact run count and approximate 50th, 95th and 99th percentile of elapsed
    time. Each task keeps a bounded quantile summary per statement (rank error about
    runs / ``accuracy``, 0.1% by default), merged after the shuffle; a larger ``accuracy``
    costs proportionally more memory per statement and task."""
    r = runs(spark, root, "query_id", "elapsed_us")
    q = F.percentile_approx("elapsed_us", [0.5, 0.95, 0.99], accuracy)
    return (r.groupBy("query_id").agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
            .select("query_id", "runs", F.col("q")[0].cast("bigint").alias("p50_us"),
                    F.col("q")[1].cast("bigint").alias("p95_us"),
                    F.col("q")[2].cast("bigint").alias("p99_us")))


def approx_distinct_statements_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per day: exact distinct runs and an estimate of distinct statements (HyperLogLog++).

    Copies of a run are dropped first. Counting distinct runs beside the estimate instead would
    send a sketch through the shuffle for every run.
    """
    r = runs(spark, root, "query_id", "ts")
    return r.groupBy(F.to_date("ts").alias("run_day")).agg(
        F.count("exec_id").alias("runs"),
        F.approx_count_distinct("query_id", rsd).alias("statements"))


def approx_top_statements_by_runs(spark: SparkSession, root: str, k: int = 20,
                                  counters: int = 10_000) -> DataFrame:
    """The ``k`` most frequent statements by estimated run count, largest first. Each task keeps a
    sketch of at most ``counters`` statements; more of them make the estimates closer."""
    r = runs(spark, root, "query_id")
    top = r.agg(F.expr(f"approx_top_k(query_id, {int(k)}, {int(counters)})").alias("top"))
    est = top.select(F.inline("top")).select(F.col("item").alias("query_id"), F.col("count").alias("est_runs"))
    return top_k(est, k, "est_runs", ["query_id"])


def grant_status_summary(spark: SparkSession, root: str, max_flips: int = 4) -> DataFrame:
    """Per statement: runs in each grant feedback state and when feedback was first disabled,
    to see at a glance which statements settle, keep adjusting or lose feedback."""
    from gristmill.operators import sequence as seq
    labels = grant_status_labels(spark, root, max_flips)
    state = F.col("status")

    def runs_in(label):
        return F.count(F.when(state == label, True))

    return labels.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("runs"),
        runs_in(seq.ADJUSTING).alias("adjusting_runs"),
        runs_in(seq.STABLE).alias("stable_runs"),
        runs_in(seq.ACCURATE).alias("accurate_runs"),
        runs_in(seq.UNADJUSTED).alias("unadjusted_runs"),
        runs_in(seq.FEEDBACK_DISABLED).alias("disabled_runs"),
        F.min(F.when(state == seq.FEEDBACK_DISABLED, F.col("ts"))).alias("disabled_from"))


def peak_grant_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per clock hour, the most memory granted to runs at the same moment, and the most runs at one."""
    held = runs(spark, root, "ts", "elapsed_us", "granted_kb")
    return peak_by_hour(held, "ts", "elapsed_us", "granted_kb").select(
        "hour_start", F.col("peak").alias("peak_kb"), "peak_at", F.col("most").alias("peak_runs"))


PEAK_GRANT_BY_HOUR_SQL = f"""
WITH {_RUNS},
held AS (SELECT ts, ts + to_microseconds(elapsed_us) AS ended, granted_kb FROM runs WHERE elapsed_us > 0 AND granted_kb > 0),
changes AS (
    SELECT ts AS instant, granted_kb AS kb, 1 AS n FROM held
    UNION ALL SELECT ended, -granted_kb, -1 FROM held
    UNION ALL SELECT unnest(generate_series(date_trunc('hour', ts) + INTERVAL 1 HOUR, ended - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)), 0, 0
              FROM held),
instants AS (SELECT instant, sum(kb) AS kb, sum(n) AS n FROM changes GROUP BY instant),
loads AS (SELECT instant, sum(kb) OVER (ORDER BY instant) AS kb, sum(n) OVER (ORDER BY instant) AS n FROM instants)
SELECT date_trunc('hour', instant) AS hour_start, CAST(max(kb) AS BIGINT) AS peak_kb, first(instant ORDER BY kb DESC, instant) AS peak_at,
       CAST(max(n) AS BIGINT) AS peak_runs
FROM loads GROUP BY 1 HAVING max(n) > 0
"""


def statement_family_costs(spark: SparkSession, root: str) -> DataFrame:
    """Run cost of statements that differ only in their literal values, as one row per template.

    Runs without a text share a row with a null template. Runs are summed per statement before the
    texts are joined, so a statement with very many runs is one row by then.
    """
    costs = ["elapsed_us", "cpu_us", "logical_reads"]
    per_statement = runs(spark, root, "query_id", "spilled", *costs).groupBy("query_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("spilled").alias("spills"), *[F.sum(c).alias(c) for c in costs])
    texts = load(spark, root, "statement_texts", "query_id", "text", "start_offset", "end_offset").select(
        "query_id", statement_template(statement_slice("text", "start_offset", "end_offset")).alias("template"))
    return per_statement.join(texts, "query_id", "left").groupBy("template").agg(
        F.min("query_id").alias("first_query_id"), F.count(F.lit(1)).alias("statements"),
        *[F.sum(c).alias(c) for c in ("runs", "spills", *costs)])
