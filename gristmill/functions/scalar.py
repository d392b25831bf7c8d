"""Column builders for the scalar rules the jobs share.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and
never call back into Python.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_when(branches: Iterable[tuple[Column, object]], default=None) -> Column:
    """Searched CASE: the value of the first branch whose condition holds, else ``default``.

    Values are Columns or constants (a string is a constant here, not a column name).
    """
    def value_of(v):
        return v if isinstance(v, Column) else F.lit(v)

    out = None
    for cond, value in branches:
        out = F.when(cond, value_of(value)) if out is None else out.when(cond, value_of(value))
    if out is None:
        raise ValueError("case_when needs at least one branch")
    return out if default is None else out.otherwise(value_of(default))


def null_default(value: ColumnOrName, default) -> Column:
    """Replace a null with ``default`` (a column or a constant)."""
    default = _col(default) if isinstance(default, Column) else F.lit(default)
    return F.coalesce(_col(value), default)


def convert_type(value: ColumnOrName, dtype: T.DataType | str) -> Column:
    """Explicit conversion; under ANSI mode a value that does not fit raises instead of nulling."""
    return _col(value).cast(dtype)


def integer_divide(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Division truncated toward zero, as a bigint (7 div 2 = 3, -7 div 2 = -3)."""
    return F.call_function("div", _col(a), _col(b))


def money_divide(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """``amount / rate`` cut (not rounded) to four decimals, as ``decimal(19,4)``.

    The quotient is exact: what ``rate`` leaves of the scaled amount is taken off first. 2/3 gives
    0.6666 and -2/3 gives -0.6666. Under ANSI mode a zero rate and a quotient beyond the type
    raise: they are data errors, not missing values.
    """
    scaled = _col(amount).cast(T.DecimalType(19, 4)) * F.lit(10000)
    # A zero rate leaves nothing here and raises in the division.
    whole = (scaled - F.coalesce(F.try_mod(scaled, _col(rate)), F.lit(0))) / _col(rate)
    return (whole.cast(T.DecimalType(28, 0)) * F.lit(Decimal("0.0001"))).cast(T.DecimalType(19, 4))


def wall_micros(value: ColumnOrName) -> Column:
    """Microseconds from 1970 to a timestamp without zone, the same in every session time zone."""
    value = _col(value)
    seconds = F.hour(value) * 3600 + F.minute(value) * 60 + F.date_part(F.lit("SECOND"), value)
    return F.unix_date(F.to_date(value)).cast("bigint") * 86_400_000_000 + (seconds * 1_000_000).cast("bigint")


def from_wall_micros(micros: ColumnOrName) -> Column:
    """The timestamp without zone that lies so many microseconds after 1970, the reverse of :func:`wall_micros`."""
    seconds = (_col(micros).cast(T.DecimalType(20, 0)) / 1_000_000).cast(T.DecimalType(18, 6))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def to_base_currency(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """The amount itself when the rate is null, else :func:`money_divide`."""
    return F.when(_col(rate).isNull(), _col(amount).cast(T.DecimalType(19, 4))).otherwise(
        money_divide(amount, rate))


def datediff_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Midnights crossed from ``start`` to ``end``: 23:59 to 00:01 the next day is 1."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def inclusive_day_count(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar days from ``start`` to ``end`` counting both ends: 2018-01-01 to 2018-12-31 is 365."""
    return (datediff_days(start, end) + F.lit(1)).cast("int")


def text_length(text: ColumnOrName) -> Column:
    """Characters (code points) after dropping trailing U+0020 spaces only; tabs and CR count."""
    return F.length(F.rtrim(_col(text))).cast("int")


def statement_slice(text: ColumnOrName, start_offset: ColumnOrName, end_offset: ColumnOrName) -> Column:
    """Cut a statement out of its batch by byte offsets that count two bytes per character.

    Starts at character ``start_offset div 2`` (0-based) and ends before ``end_offset div 2``,
    or at the length without trailing spaces when ``end_offset`` is -1. Empty when the end is
    not after the start; null when the text is null.
    """
    text = _col(text)
    start = integer_divide(start_offset, F.lit(2))
    end = F.when(_col(end_offset) == -1, text_length(text).cast("bigint")).otherwise(
        integer_divide(end_offset, F.lit(2)))
    length = F.greatest(end - start, F.lit(0))
    return F.when(text.isNotNull(), F.substring(text, (start + 1).cast("int"), length.cast("int")))


def statement_command(text: ColumnOrName, start_offset: ColumnOrName, end_offset: ColumnOrName) -> Column:
    """Statement text as a statistics report cuts it: ``(end - start) div 2`` characters from
    character ``start div 2``, with an end of -1 read as twice the trimmed length."""
    text = _col(text)
    start = integer_divide(start_offset, F.lit(2))
    end = F.when(_col(end_offset) == -1, text_length(text).cast("bigint") * 2).otherwise(
        _col(end_offset).cast("bigint"))
    length = F.greatest(integer_divide(end - _col(start_offset), F.lit(2)), F.lit(0))
    return F.when(text.isNotNull(), F.substring(text, (start + 1).cast("int"), length.cast("int")))


def random_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """A repeatable draw in [0, 1) from a hash of ``seed`` and ``keys``.

    Unlike ``rand()`` it depends only on the row's keys, never on partitioning or task retry,
    so a lost executor recomputes exactly the same values.
    """
    hashed = F.xxhash64(F.lit(seed), *[_col(k) for k in keys])
    return hashed.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def days_before(ts: ColumnOrName, days: ColumnOrName) -> Column:
    """``ts`` minus a fractional number of days, to the microsecond."""
    seconds = (_col(days) * F.lit(86400)).cast(T.DecimalType(18, 6))
    return _col(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal. Built from text, so neither the Python process's zone nor
    the session zone can shift it, as they can for a literal made from a datetime object."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def trim_blanks(text: ColumnOrName) -> Column:
    """Drop leading and trailing spaces and tabs, keeping inner characters and case."""
    return F.trim(_col(text), F.lit(" \t"))
