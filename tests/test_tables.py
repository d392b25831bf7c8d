"""Write jobs: keys, incremental loads, quarantines, merges and layouts, including restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gristmill import schemas
from gristmill.operators.keys import identity_keys
from gristmill.plans import orders, sales, tables, workload
from gristmill.sources import loads
from gristmill.sources.layout import path_exists
from tests.oracle import assert_same, duck_rows


def test_identity_keys_are_gap_free_rank(spark):
    rows = [(i, f"k{i % 7}") for i in range(1, 2001)] + [(5000, None), (-3, "x")]
    df = spark.createDataFrame(rows, "id long, tag string").repartition(5)
    keyed = identity_keys(df, ["id"], start=11, key="k", partitions=4).collect()
    by_id = sorted(keyed, key=lambda r: r.id)
    assert [r.k for r in by_id] == list(range(11, 11 + len(rows)))


def test_identity_keys_append_is_rank_and_survives_restart(spark, sf001, scratch, monkeypatch):
    target = os.path.join(scratch, "keyed")
    real_record = loads._record
    calls = {"n": 0}

    def flaky_record(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped after the data was written")
        return real_record(*args, **kwargs)

    monkeypatch.setattr(loads, "_record", flaky_record)
    with pytest.raises(RuntimeError):
        tables.identity_keys_append(spark, sf001, target=target, max_batches=400)
    monkeypatch.setattr(loads, "_record", real_record)
    out = tables.identity_keys_append(spark, sf001, target=target, max_batches=400)
    assert_same(out, """
        SELECT row_number() OVER (ORDER BY loaded_at, sale_id) AS sale_key, sale_id, sale_date, total,
               freight, loaded_at FROM sale_records""", sf001)


def test_incremental_load_in_two_runs_with_a_stop(spark, sf001, scratch, monkeypatch):
    target = os.path.join(scratch, "book")
    src = spark.read.schema(schemas.SALE_RECORDS).parquet(os.path.join(sf001, "sale_records.parquet"))
    cut = dt.datetime(2025, 1, 1)
    loads.load_new_rows(src.where(F.col("loaded_at") < F.lit(cut)), target, "loaded_at", schemas.SALE_RECORDS)
    monkeypatch.setattr(loads, "_record_batch", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stop")))
    with pytest.raises(RuntimeError):
        loads.load_new_rows(src, target, "loaded_at", schemas.SALE_RECORDS)
    monkeypatch.undo()
    loads.load_new_rows(src, target, "loaded_at", schemas.SALE_RECORDS)
    assert loads.load_new_rows(src, target, "loaded_at", schemas.SALE_RECORDS) == 0
    out = spark.read.parquet(target).select(*schemas.SALE_RECORDS.fieldNames())
    assert_same(out, "SELECT * FROM sale_records", sf001)


def test_typed_load_quarantines_with_first_failing_rule(spark, scratch):
    # Made-up order lines for the test, with one fault of each kind and a repeated bad row.
    d = dt.datetime(2026, 1, 1)
    m = lambda x: Decimal(x)
    rows = [
        (1, 10, 1, 7, 2, m("5.0000"), m("0.1000"), m("9.0000"), None, d),
        (2, 10, 2, 7, 0, m("5.0000"), m("0.0000"), m("0.0000"), "t", d),
        (3, None, 3, 7, -1, m("-5.0000"), m("0.0000"), m("1.0000"), None, d),
        (4, 11, 1, 7, 1, m("5.0000"), m("1.0000"), m("1.0000"), None, d),
        (4, 11, 1, 7, 1, m("5.0000"), m("1.0000"), m("1.0000"), None, d),
        (5, 11, 2, 7, 1, m("-0.0001"), m("0.0000"), None, None, d),
    ]
    root = os.path.join(scratch, "in")
    spark.createDataFrame(rows, schemas.ORDER_DETAILS).write.parquet(os.path.join(root, "order_details.parquet"))
    target = os.path.join(scratch, "out")
    valid = tables.typed_load_order_details(spark, root, target=target)
    assert [r.detail_id for r in valid.collect()] == [1]
    q = {(r.detail_id, r.reject_reason) for r in spark.read.parquet(os.path.join(target, "quarantine")).collect()}
    assert q == {(2, "qty_not_positive"), (3, "order_id_null"), (4, "discount_out_of_range"),
                 (5, "unit_price_negative")}
    assert spark.read.parquet(os.path.join(target, "quarantine")).count() == 5


def test_typed_load_rejects_a_mistyped_column(spark, scratch):
    root = os.path.join(scratch, "bad")
    spark.range(3).withColumnRenamed("id", "detail_id").withColumn("order_id", F.lit("x")) \
        .write.parquet(os.path.join(root, "order_details.parquet"))
    with pytest.raises(ValueError, match="schema check failed"):
        tables.typed_load_order_details(spark, root, target=os.path.join(scratch, "o"))


def test_ingest_exec_runs_is_clean_and_rerunnable(spark, sf001, scratch):
    target = os.path.join(scratch, "runs")
    tables.ingest_exec_runs(spark, sf001, target=target)
    out = tables.ingest_exec_runs(spark, sf001, target=target)
    assert_same(out, """
        SELECT DISTINCT *, CAST(ts AS DATE) AS run_day FROM exec_runs
        WHERE exec_id IS NOT NULL AND query_id IS NOT NULL AND ts IS NOT NULL AND granted_kb >= 0
          AND ideal_kb >= 0 AND (used_kb IS NULL OR (used_kb >= 0 AND used_kb <= granted_kb))""", sf001)


def test_ingest_stat_messages_keeps_complete_lines(spark, sf001, scratch):
    target = os.path.join(scratch, "msgs")
    out = tables.ingest_stat_messages(spark, sf001, target=target)
    complete = """
        SELECT * FROM ({}) p WHERE (kind = 'io' AND table_name IS NOT NULL AND scan_count IS NOT NULL
          AND logical_reads IS NOT NULL AND physical_reads IS NOT NULL AND read_ahead_reads IS NOT NULL
          AND lob_logical_reads IS NOT NULL AND lob_physical_reads IS NOT NULL AND lob_read_ahead_reads IS NOT NULL)
          OR (kind = 'segments' AND table_name IS NOT NULL AND segment_reads IS NOT NULL AND segment_skipped IS NOT NULL)
          OR (kind = 'time' AND cpu_ms IS NOT NULL AND elapsed_ms IS NOT NULL)""".format(workload.IO_STATS_EXTRACT_SQL)
    assert_same(out, complete, sf001)
    summary = {r.outcome: r["count"] for r in spark.read.parquet(os.path.join(target, "_summary")).collect()}
    total = duck_rows("SELECT COUNT(*) FROM stat_messages", sf001)[1][0][0]
    assert sum(summary.values()) == total and summary["quarantined"] > 0


STATS_SQL = """
WITH runs AS (SELECT DISTINCT * FROM exec_runs),
l AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY ts DESC, exec_id DESC) = 1)
SELECT r.query_id, COUNT(*) AS exec_count, CAST(SUM(r.granted_kb) AS BIGINT) AS total_grant_kb,
       MIN(r.granted_kb) AS min_grant_kb, MAX(r.granted_kb) AS max_grant_kb,
       CAST(SUM(r.used_kb) AS BIGINT) AS total_used_kb, MIN(r.used_kb) AS min_used_kb, MAX(r.used_kb) AS max_used_kb,
       CAST(SUM(r.elapsed_us) AS BIGINT) AS total_elapsed_us, ANY_VALUE(l.granted_kb) AS last_grant_kb,
       ANY_VALUE(l.elapsed_us) AS last_elapsed_us, ANY_VALUE(l.ts) AS last_ts
FROM runs r JOIN l ON l.query_id = r.query_id GROUP BY r.query_id
"""


def test_query_stats_upsert_matches_full_recompute_and_is_idempotent(spark, sf001, scratch):
    target = os.path.join(scratch, "stats")
    out = tables.query_stats_upsert(spark, sf001, target=target, days_per_merge=40)
    assert_same(out, STATS_SQL, sf001)
    raw = spark.read.parquet(os.path.join(sf001, "exec_runs.parquet"))
    first_day = raw.agg(F.min(F.to_date("collected_at"))).first()[0]
    tables.merge_run_batches(spark, raw, target, F.to_date("collected_at"), [first_day])
    assert_same(tables.read_merged_stats(spark, target), STATS_SQL, sf001)


def test_amplified_orders_properties(spark, sf001):
    out = tables.amplified_orders_build(spark, sf001, copies=30, seed=7)
    rows = out.collect()
    n = spark.read.parquet(os.path.join(sf001, "order_headers.parquet")).count()
    assert len(rows) == 30 * n
    assert sorted(r.big_id for r in rows) == list(range(1, 30 * n + 1))
    base = {r.order_id: r for r in orders.orders_with_rates(spark, sf001).collect()}
    joined = sorted(base.values(), key=lambda r: r.order_id)
    for copy in (1, 17, 30):
        part = [r for r in rows if (copy - 1) * n < r.big_id <= copy * n]
        part.sort(key=lambda r: r.big_id)
        ratios = set()
        for src, r in zip(joined, part):
            assert (r.rate_id, r.average_rate) == (src.rate_id, src.average_rate)
            if src.sub_total:
                ratios.add(round(float(r.sub_total / src.sub_total), 3))
        assert len(ratios) <= 3 and all(1 <= x <= 2 for x in ratios)
    again = tables.amplified_orders_build(spark, sf001, copies=30, seed=7)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in rows)


def test_clustered_copy_answers_the_band(spark, sf001):
    assert_same(tables.clustered_copy_price_band(spark, sf001), orders.PRICE_BAND_LINES_SQL, sf001)


def test_columnar_copy_is_dropped(spark, sf001, scratch):
    from gristmill.sources.layout import columnar_copy
    path = os.path.join(scratch, "narrow")
    src = spark.read.parquet(os.path.join(sf001, "sale_records.parquet"))
    out = columnar_copy(src, ["sale_date", "total"], lambda c: c.groupBy().count(), path=path)
    assert out.first()[0] == src.count()
    assert not path_exists(spark, path)


def test_table_space_counts_rows(spark, sf001):
    report = {r.table_name: r for r in tables.table_space_report(spark, sf001).collect()}
    for name in ("exec_runs", "order_details", "db_objects"):
        n = duck_rows(f"SELECT COUNT(*) FROM {name}", sf001)[1][0][0]
        assert report[name].row_count == n and report[name].file_count >= 1 and report[name].byte_count > 0


def test_sample_is_repeatable_whatever_the_partitioning(spark, sf001):
    a = {r.sale_id for r in sales.sample_sale_records(spark, sf001, seed=5).collect()}
    b = {r.sale_id for r in sales.sample_sale_records(spark, sf001, seed=5).repartition(7).collect()}
    c = {r.sale_id for r in sales.sample_sale_records(spark, sf001, seed=6).collect()}
    assert a == b and a != c


def _sales(spark, rows):
    return spark.createDataFrame(rows, "sale_id long, loaded string").select(
        "sale_id", F.lit(None).cast("date").alias("sale_date"), F.lit(1).cast("decimal(12,2)").alias("total"),
        F.lit(0).cast("decimal(12,2)").alias("freight"), F.col("loaded").cast("timestamp_ntz").alias("loaded_at"))


def test_loads_complete_an_open_day_and_a_tied_mark(spark, scratch):
    noon = [(1, "2026-01-01 08:00:00"), (2, "2026-01-02 09:00:00"), (3, "2026-01-02 12:00:00")]
    later = noon + [(4, "2026-01-02 12:00:00"), (5, "2026-01-02 18:00:00"), (6, "2026-01-03 07:00:00")]
    keyed, book = f"{scratch}/keyed", f"{scratch}/book"
    for rows in (noon, later, later):
        loads.append_keyed_batches(_sales(spark, rows), keyed, F.to_date("loaded_at"), ["loaded_at", "sale_id"])
        loads.load_new_rows(_sales(spark, rows), book, "loaded_at", schemas.SALE_RECORDS)
    assert sorted((r.key, r.sale_id) for r in spark.read.parquet(keyed).collect()) == [(i, i) for i in range(1, 7)]
    assert sorted(r.sale_id for r in spark.read.parquet(book).collect()) == [1, 2, 3, 4, 5, 6]


def test_replaced_table_is_empty(spark, scratch):
    from gristmill.sources.catalog import create_table, insert_select
    rows = spark.range(3).toDF("x")
    for _ in range(2):
        create_table(spark, "replaced_numbers", rows.schema, f"{scratch}/numbers", replace=True)
        assert spark.table("replaced_numbers").count() == 0
        insert_select(rows, "replaced_numbers")
    assert spark.table("replaced_numbers").count() == 3
    spark.sql("DROP TABLE replaced_numbers")


def test_renamed_column_is_an_error(spark, scratch, sf0001):
    from gristmill.sources.tables import read_table
    read_table(spark, sf0001, "sale_records").withColumnRenamed("freight", "carriage").write.parquet(f"{scratch}/sale_records.parquet")
    with pytest.raises(ValueError, match="missing column freight"):
        read_table(spark, scratch, "sale_records")


def test_each_day_is_a_batch_and_a_growing_day_is_completed(spark, sf001, scratch):
    """The first load stops at noon of a day, the second brings the rest of it."""
    sales_book = spark.read.schema(schemas.SALE_RECORDS).parquet(os.path.join(sf001, "sale_records.parquet"))
    noon = F.lit("2023-03-01 12:00:00").cast("timestamp_ntz")
    some = sales_book.where(F.col("loaded_at") < F.lit("2023-03-10").cast("timestamp_ntz"))
    target, day = os.path.join(scratch, "keyed"), F.to_date("loaded_at")
    for part in (some.where(F.col("loaded_at") < noon), some, some):
        loads.append_keyed_batches(part, target, day, ["loaded_at", "sale_id"])
    rows = spark.read.parquet(target)
    expected = [(i, r.sale_id) for i, r in enumerate(some.orderBy("loaded_at", "sale_id").collect(), 1)]
    assert [(r.key, r.sale_id) for r in rows.orderBy("key").collect()] == expected
    assert rows.groupBy("batch").agg(F.countDistinct(day).alias("days")).where("days > 1").isEmpty()
    assert loads.committed_batches(spark, target).count() == rows.select("batch").distinct().count() > 10


def test_runs_that_arrive_after_their_day_was_merged(spark, sf0001, scratch):
    """The statistics are merged at noon and again in the evening."""
    log = spark.read.schema(schemas.EXEC_RUNS).parquet(os.path.join(sf0001, "exec_runs.parquet"))
    middle = log.agg(F.expr("percentile_approx(collected_at, 0.5)")).first()[0]
    target = os.path.join(scratch, "stats")
    for name, part in (("noon", log.where(F.col("collected_at") <= F.lit(str(middle)).cast("timestamp_ntz"))), ("evening", log)):
        part.write.parquet(f"{scratch}/{name}/exec_runs.parquet")
        out = tables.query_stats_upsert(spark, f"{scratch}/{name}", target=target)
        assert_same(out, STATS_SQL, f"{scratch}/{name}")


def test_insert_into_listed_columns(spark, scratch):
    from gristmill.sources.catalog import create_table, insert_select
    schema = spark.createDataFrame([], "a int, b string, c decimal(5,2)").schema
    create_table(spark, "listed_columns", schema, f"{scratch}/listed", replace=True)
    insert_select(spark.range(2).selectExpr("id + 0.5", "id"), "listed_columns", ["c", "a"])
    assert sorted(map(tuple, spark.table("listed_columns").collect())) == [(0, None, Decimal("0.50")), (1, None, Decimal("1.50"))]
    with pytest.raises(ValueError, match="2 values for 1 columns"):
        insert_select(spark.range(2).selectExpr("id", "id"), "listed_columns", ["a"])
    spark.sql("DROP TABLE listed_columns")
