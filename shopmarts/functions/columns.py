"""Column expressions shared by the plans.

All are built-in Spark expressions, so they stay inside whole-stage code
generation, and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A raw double rounded to cents as an exact decimal(18,2)."""
    return col_of(c).cast(MONEY)


def to_int_sql(name: str) -> str:
    """SQL for a whole-number column as int; a value out of the int range raises
    (whatever the session's ANSI setting) rather than wrapping or becoming null."""
    c = f"`{name}`"
    return (f"CASE WHEN {c} IS NULL OR {c} BETWEEN -2147483648 AND 2147483647 THEN CAST({c} AS INT) "
            f"ELSE CAST(raise_error(concat('value out of int range: ', CAST({c} AS STRING))) AS INT) END")


def to_int(name: str) -> Column:
    """Column form of :func:`to_int_sql`."""
    return F.expr(to_int_sql(name))


def short_id(c: str | Column) -> Column:
    """An id as bytes, equal exactly where the texts are equal.

    Ids of 32 lower-case hex digits take 16 bytes, half of their text, which halves what a
    shuffle by id moves. Any other text keeps its bytes, one byte longer if it has 16 or more,
    so that it never looks like such an id. :func:`full_id` gives the text back.
    """
    text = col_of(c)
    number, plain = F.unhex(text), text.cast("binary")
    return F.when((F.octet_length(text) == 32) & (F.lower(F.hex(number)) == text), number).otherwise(
        F.when(F.octet_length(text) < 16, plain).otherwise(F.concat(plain, F.lit(b"\0"))))


def full_id(c: str | Column) -> Column:
    """The text of a :func:`short_id`."""
    key = col_of(c)
    size = F.octet_length(key)
    return F.when(size == 16, F.lower(F.hex(key))).when(size < 16, key.cast("string")).otherwise(
        F.substring(key, F.lit(1), size - 1).cast("string"))


def with_short_ids(df: DataFrame, *columns: str) -> DataFrame:
    """The table with those of the given columns that hold text as :func:`short_id`."""
    kinds = dict(df.dtypes)
    return df.withColumns({c: short_id(c) for c in columns if kinds[c] == "string"})


def month_start(ts: str | Column) -> Column:
    """First instant of the calendar month of a zone-less time (null stays null)."""
    return F.trunc(col_of(ts), "month").cast("timestamp_ntz")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed days from ``start`` to ``end`` as a double (negative if end is earlier)."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)).cast("double") / 86_400_000_000.0


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when den is zero or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def percentage(num: str | Column, den: str | Column) -> Column:
    """num / den * 100 as a double; null when den is zero or null."""
    return F.try_divide(col_of(num).cast("double") * 100.0, col_of(den).cast("double"))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a bigint (0 over no rows)."""
    return F.count(F.when(cond, F.lit(1)))


def row_json(cols: list[str]) -> Column:
    """The given columns as one JSON object, null fields written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def ntz_literal(value) -> Column:
    """A Python datetime as a zone-less timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
