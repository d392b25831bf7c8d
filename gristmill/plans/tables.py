"""Jobs that write tables: layouts, typed loads with quarantine, keyed and incremental appends,
statistics merges and storage reports.

Each writes under the shared folder named by ``spark.checkpoint.dir`` and returns the written
result read back, so what a caller sees is what was committed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill import schemas
from gristmill.functions.scalar import to_base_currency
from gristmill.functions.statparse import PARSED_COLUMNS, complete_line, parse_stat_lines
from gristmill.operators.generate import amplify_table
from gristmill.operators.keys import identity_keys
from gristmill.operators.relational import filter_between
from gristmill.operators.workload import STATS_COLUMNS, cumulative_stats, merge_stats
from gristmill.plans.common import load
from gristmill.session import work_path
from gristmill.sources.catalog import create_table, insert_select
from gristmill.sources.layout import clustered_copy
from gristmill.sources.loads import (append_keyed_batches, committed_batches, load_new_rows, publish, published, validate,
                                     write_partitions)
from gristmill.sources.tables import read_checked, table_path, table_space

OWN_TABLES = ["order_headers", "order_details", "currency_rates", "sale_records", "exec_runs",
              "statement_texts", "db_objects", "stat_messages"]


def table_space_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, data files and bytes stored for each table."""
    parts = [table_space(spark.read.parquet(table_path(root, name)), name) for name in OWN_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def clustered_copy_price_band(spark: SparkSession, root: str, lo=100, hi=110) -> DataFrame:
    """Write the order lines range-partitioned and sorted on unit price, then answer the price
    band from that copy; the filter on the sorted column skips every file and row group whose
    price range misses the band."""
    path = work_path(spark, "order_details_by_unit_price", fresh=True)
    clustered_copy(load(spark, root, "order_details"), "unit_price", path, ties=["detail_id"])
    return filter_between(spark.read.schema(schemas.ORDER_DETAILS).parquet(path), "unit_price", lo, hi)


ORDER_BIG = "order_big"
ORDER_BIG_SCHEMA = "big_id bigint, rate_id bigint, average_rate decimal(19,4), sub_total decimal(19,4)"


def amplified_orders_build(spark: SparkSession, root: str, copies: int = 30, seed: int = 42,
                           table: str = ORDER_BIG) -> DataFrame:
    """Headers left-joined to rates, copied ``copies`` times with sub-totals scaled by one
    random factor per copy, written (replacing any earlier build) as ``table`` with keys
    1..copies x N, copy c holding keys (c-1)N+1..cN."""
    headers = load(spark, root, "order_headers", "order_id", "rate_id", "sub_total")
    rates = load(spark, root, "currency_rates", "rate_id", "average_rate")
    joined = headers.join(rates, on="rate_id", how="left")
    numbered = identity_keys(joined, ["order_id"], key="row_no", with_total="n_rows")
    copied = amplify_table(numbered, copies, "sub_total", seed)
    rows = copied.select(((F.col("copy") - 1) * F.col("n_rows") + F.col("row_no")).alias("big_id"),
                         "rate_id", "average_rate", "sub_total")
    schema = spark.createDataFrame([], ORDER_BIG_SCHEMA).schema
    create_table(spark, table, schema, work_path(spark, table), replace=True)
    insert_select(rows, table, overwrite=True)
    return spark.table(table)


def identity_keys_append(spark: SparkSession, root: str, target: str | None = None,
                         max_batches: int | None = 366) -> DataFrame:
    """Append the sales in arrival batches (one per calendar day of loaded_at, oldest first)
    with gap-free keys ranked by (loaded_at, sale_id) that continue across appends and resume
    after a stop; returns the keyed table. Each append job takes up to ``max_batches`` daily
    batches (None: all pending ones)."""
    target = target or work_path(spark, "sales_keyed", fresh=True)
    sales = load(spark, root, "sale_records")
    while append_keyed_batches(sales, target, F.to_date("loaded_at"), ["loaded_at", "sale_id"],
                               key="sale_key", max_batches=max_batches):
        if max_batches is None:
            break
    return spark.read.parquet(target).select("sale_key", "sale_id", "sale_date", "total", "freight",
                                             "loaded_at")


def sale_book_incremental_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the sales that arrived after the last loaded mark into the sales table, cast to the
    declared types; safe to rerun after a stop. Returns the loaded table."""
    target = target or work_path(spark, "sale_book", fresh=True)
    load_new_rows(load(spark, root, "sale_records"), target, "loaded_at", schemas.SALE_RECORDS)
    return spark.read.parquet(target).select(*schemas.SALE_RECORDS.fieldNames())


def detail_rules():
    """Validity rules of an order line, in column order: (name, condition valid rows meet)."""
    return [
        ("detail_id_null", F.col("detail_id").isNotNull()),
        ("order_id_null", F.col("order_id").isNotNull()),
        ("line_no_null", F.col("line_no").isNotNull()),
        ("product_id_null", F.col("product_id").isNotNull()),
        ("qty_null", F.col("qty").isNotNull()),
        ("qty_not_positive", F.col("qty") > 0),
        ("unit_price_null", F.col("unit_price").isNotNull()),
        ("unit_price_negative", F.col("unit_price") >= 0),
        ("discount_null", F.col("unit_price_discount").isNotNull()),
        ("discount_out_of_range", (F.col("unit_price_discount") >= 0) & (F.col("unit_price_discount") < 1)),
        ("line_total_null", F.col("line_total").isNotNull()),
    ]


def typed_load_order_details(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load order lines against their declared schema: valid rows to the table, every other
    row (once per occurrence) to a quarantine with the first rule it fails."""
    target = target or work_path(spark, "order_details_typed", fresh=True)
    source = read_checked(spark, table_path(root, "order_details"), schemas.ORDER_DETAILS)
    checked = validate(source, detail_rules())
    checked.where(F.col("reject_reason").isNull()).drop("reject_reason") \
        .write.mode("overwrite").parquet(os.path.join(target, "valid"))
    checked.where(F.col("reject_reason").isNotNull()) \
        .write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
    return spark.read.parquet(os.path.join(target, "valid"))


def run_rules():
    """Validity rules of a recorded run: (name, condition valid rows meet)."""
    return [
        ("exec_id_null", F.col("exec_id").isNotNull()),
        ("query_id_null", F.col("query_id").isNotNull()),
        ("ts_null", F.col("ts").isNotNull()),
        ("granted_kb_invalid", F.col("granted_kb").isNotNull() & (F.col("granted_kb") >= 0)),
        ("ideal_kb_invalid", F.col("ideal_kb").isNotNull() & (F.col("ideal_kb") >= 0)),
        ("used_kb_invalid", F.col("used_kb").isNull()
         | ((F.col("used_kb") >= 0) & (F.col("used_kb") <= F.col("granted_kb")))),
    ]


def ingest_exec_runs(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate the raw run log, quarantine bad rows with a reason, drop re-sent copies and
    write the clean table partitioned by run day (a rerun replaces the days it writes).

    Copies collapse in an aggregate that combines them on the map side (a run re-sent many
    times costs one row per task in the shuffle); a range shuffle on (run_day, exec_id) then
    gives each task a contiguous span of days, so the files per day stay few while a busy day
    is still split over many tasks.
    """
    target = target or work_path(spark, "exec_runs_clean", fresh=True)
    source = read_checked(spark, table_path(root, "exec_runs"), schemas.EXEC_RUNS)
    checked = validate(source, run_rules())
    checked.where(F.col("reject_reason").isNotNull()) \
        .write.mode("overwrite").parquet(os.path.join(target, "_quarantine"))
    clean = (checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
             .withColumn("run_day", F.to_date("ts"))
             .dropDuplicates()
             .repartitionByRange("run_day", "exec_id"))
    write_partitions(clean, os.path.join(target, "runs"), ["run_day"])
    return spark.read.parquet(os.path.join(target, "runs"))


def ingest_stat_messages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Parse statistics lines into a typed table; lines of a counter shape with a counter
    missing go to a quarantine (msg_id, line); other lines are only counted, per outcome, in a
    small summary table."""
    target = target or work_path(spark, "stat_messages_parsed", fresh=True)
    lines = load(spark, root, "stat_messages", "msg_id", "exec_id", "line")
    tagged = parse_stat_lines(lines, keep=("msg_id", "exec_id", "line"), all_lines=True) \
        .withColumn("outcome", F.when(F.col("kind").isNull(), "other")
                    .when(complete_line(), "parsed").otherwise("quarantined"))
    tagged.where(F.col("outcome") == "parsed").select(*PARSED_COLUMNS) \
        .write.mode("overwrite").parquet(os.path.join(target, "parsed"))
    tagged.where(F.col("outcome") == "quarantined").select("msg_id", "line") \
        .write.mode("overwrite").parquet(os.path.join(target, "_quarantine"))
    tagged.groupBy("outcome").count().coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(target, "_summary"))
    return spark.read.parquet(os.path.join(target, "parsed"))


def merge_run_batches(spark: SparkSession, runs: DataFrame, target: str, batch_of, batches) -> None:
    """Merge the runs of the given batches into the cumulative statistics at ``target``.

    The batches' runs not yet counted (their exec_id is in no committed merge) are staged
    once, de-duplicated, as the partition of the new statistics version in the staged-runs
    table, and the new version is computed from them. A copy arriving in a later batch, or a
    batch merged twice, therefore changes nothing, while runs that have arrived since their batch
    was merged are added. The batches are recorded only after both writes committed; a rerun
    after a stop rewrites the same partition and version.
    """
    manifest = committed_batches(spark, target)
    version = 0 if manifest is None else manifest.agg(F.max("last_key")).first()[0]
    staged_path = os.path.join(target, "staged_runs")
    batch_runs = runs.where(batch_of.isin(list(batches)))
    if version:
        seen = spark.read.parquet(staged_path).where(F.col("version") <= version).select("exec_id")
        batch_runs = batch_runs.join(seen, on="exec_id", how="left_anti")
        if batch_runs.isEmpty():
            return
    new_version = version + 1
    write_partitions(batch_runs.dropDuplicates(["exec_id"]).withColumn("version", F.lit(new_version)),
                     staged_path, ["version"])
    new_runs = spark.read.parquet(staged_path).where(F.col("version") == new_version)
    new_stats = cumulative_stats(new_runs)
    if version:
        current = spark.read.parquet(os.path.join(target, "stats", f"v={version}"))
        new_stats = merge_stats(current, new_stats)
    new_stats.write.mode("overwrite").parquet(os.path.join(target, "stats", f"v={new_version}"))
    spark.createDataFrame([(b, new_version) for b in sorted(batches)], "mark date, last_key bigint").coalesce(1) \
        .write.mode("append").parquet(os.path.join(target, "_batches"))


def read_merged_stats(spark: SparkSession, target: str) -> DataFrame:
    manifest = committed_batches(spark, target)
    version = manifest.agg(F.max("last_key")).first()[0]
    return spark.read.parquet(os.path.join(target, "stats", f"v={version}")).select(*STATS_COLUMNS)


def query_stats_upsert(spark: SparkSession, root: str, target: str | None = None,
                       days_per_merge: int = 61) -> DataFrame:
    """Split the run log into daily batches by collection date and merge them, in date order,
    into the cumulative per-statement statistics table (``days_per_merge`` daily batches per
    merge pass); returns the table after the last merge. A later call goes on from the last merged
    day, which may have grown since."""
    target = target or work_path(spark, "query_stats", fresh=True)
    raw = load(spark, root, "exec_runs", "exec_id", "query_id", "ts", "collected_at", "granted_kb",
               "used_kb", "elapsed_us")
    batch_of = F.to_date("collected_at")
    merged = committed_batches(spark, target)
    new = raw if merged is None else raw.where(batch_of >= F.lit(merged.agg(F.max("mark")).first()[0]))
    days = [r[0] for r in new.select(batch_of.alias("d")).distinct().orderBy("d").collect()]
    for i in range(0, len(days), days_per_merge):
        merge_run_batches(spark, raw, target, batch_of, days[i:i + days_per_merge])
    return read_merged_stats(spark, target)


LINE_FACTS = ["detail_id", "order_id", "line_no", "product_id", "qty", "unit_price", "line_total", "order_day", "customer_id",
              "territory_id", "rate_id", "currency", "line_total_base"]


def build_order_lines(spark: SparkSession, root: str, target: str) -> None:
    """Build the order-line table at ``target``: one row per line with its order, customer and currency.

    Lines without an order are set aside in the orphan table. Both tables are partitions of one
    write, so they are computed once and replaced together. Re-sent copies of a line are combined
    before the shuffle.
    """
    lines = load(spark, root, "order_details").dropDuplicates(["detail_id"])
    headers = load(spark, root, "order_headers", "order_id", "order_date", "customer_id", "territory_id", "rate_id")
    rates = load(spark, root, "currency_rates", "rate_id", "to_code", "average_rate")
    orders = headers.join(rates, "rate_id", "left").withColumn("has_order", F.lit(True))
    publish(lines.join(orders, "order_id", "left").select(
        *lines.columns, F.to_date("order_date").alias("order_day"), "customer_id", "territory_id", "rate_id",
        F.col("to_code").alias("currency"), to_base_currency("line_total", "average_rate").alias("line_total_base"),
        F.when(F.col("has_order"), "lines").otherwise("orphans").alias("part")), target, ["part"])


def order_lines(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """The order-line table and the orphan table of the same build."""
    rows = published(spark, target)
    return rows.where("part = 'lines'").select(*LINE_FACTS), rows.where("part = 'orphans'").select(*schemas.ORDER_DETAILS.fieldNames())


def order_line_facts_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the order-line table that sales reports read, and return it."""
    target = target or work_path(spark, "order_line_facts", fresh=True)
    build_order_lines(spark, root, target)
    return order_lines(spark, target)[0]


ORDER_LINE_FACTS_SQL = """
SELECT d.detail_id, d.order_id, d.line_no, d.product_id, d.qty, d.unit_price, d.line_total, CAST(h.order_date AS DATE) AS order_day,
       h.customer_id, h.territory_id, h.rate_id, r.to_code AS currency,
       CASE WHEN r.average_rate IS NULL THEN d.line_total ELSE CAST(CAST(
           (CAST(d.line_total * 10000 AS HUGEINT) * 10000) // CAST(r.average_rate * 10000 AS HUGEINT)
           AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(19,4)) END AS line_total_base
FROM (SELECT DISTINCT * FROM order_details) d JOIN order_headers h ON h.order_id = d.order_id
LEFT JOIN currency_rates r ON r.rate_id = h.rate_id
"""
