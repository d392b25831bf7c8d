"""Declared schemas of the tables the jobs read.

Amounts are exact decimals and timestamps are wall time without zone. Reading with a declared
schema makes a renamed or retyped column fail loudly instead of flowing through as nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_TS, _D, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()
MONEY = T.DecimalType(19, 4)
AMOUNT = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_HEADERS = _struct(
    ("order_id", _L), ("revision", _I), ("order_date", _TS), ("due_date", _TS), ("ship_date", _TS),
    ("status", _I), ("online_flag", _B), ("po_number", _S), ("account_number", _S),
    ("customer_id", _L), ("territory_id", _I), ("rate_id", _L), ("sub_total", MONEY),
    ("tax_amt", MONEY), ("freight", MONEY), ("comment", _S), ("modified_at", _TS))

ORDER_DETAILS = _struct(
    ("detail_id", _L), ("order_id", _L), ("line_no", _I), ("product_id", _L), ("qty", _I),
    ("unit_price", MONEY), ("unit_price_discount", MONEY), ("line_total", MONEY),
    ("carrier_tracking", _S), ("modified_at", _TS))

CURRENCY_RATES = _struct(
    ("rate_id", _L), ("rate_date", _D), ("from_code", _S), ("to_code", _S),
    ("average_rate", MONEY), ("end_of_day_rate", MONEY), ("modified_at", _TS))

SALE_RECORDS = _struct(
    ("sale_id", _L), ("sale_date", _D), ("total", AMOUNT), ("freight", AMOUNT), ("loaded_at", _TS))

EXEC_RUNS = _struct(
    ("exec_id", _L), ("query_id", _L), ("session_id", _I), ("ts", _TS), ("collected_at", _TS),
    ("compat_level", _I), ("hint", _S), ("granted_kb", _L), ("ideal_kb", _L), ("used_kb", _L),
    ("spilled", _B), ("elapsed_us", _L), ("cpu_us", _L), ("logical_reads", _L),
    ("physical_reads", _L))

STATEMENT_TEXTS = _struct(
    ("query_id", _L), ("sql_handle", _S), ("object_id", _L), ("text", _S), ("start_offset", _I),
    ("end_offset", _I), ("created_at", _TS))

DB_OBJECTS = _struct(
    ("object_id", _L), ("schema_name", _S), ("name", _S), ("kind", _S), ("created_at", _TS))

STAT_MESSAGES = _struct(
    ("msg_id", _L), ("exec_id", _L), ("line_no", _I), ("logged_at", _TS), ("line", _S))

# Parsed statistics lines (one row per I/O, segment or timing line).
IO_STATS = _struct(
    ("msg_id", _L), ("exec_id", _L), ("kind", _S), ("table_name", _S), ("scan_count", _L),
    ("logical_reads", _L), ("physical_reads", _L), ("read_ahead_reads", _L),
    ("lob_logical_reads", _L), ("lob_physical_reads", _L), ("lob_read_ahead_reads", _L),
    ("segment_reads", _L), ("segment_skipped", _L), ("cpu_ms", _L), ("elapsed_ms", _L))

TABLES = {
    "order_headers": ORDER_HEADERS,
    "order_details": ORDER_DETAILS,
    "currency_rates": CURRENCY_RATES,
    "sale_records": SALE_RECORDS,
    "exec_runs": EXEC_RUNS,
    "statement_texts": STATEMENT_TEXTS,
    "db_objects": DB_OBJECTS,
    "stat_messages": STAT_MESSAGES,
}
