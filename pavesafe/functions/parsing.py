"""Parsing of landed text into typed columns.

Landed feeds carry numbers and times as text.  Spark's casts accept more than
the feeds' formats (leading spaces, a trailing ``d``, a bare year), so every
parse first checks the text against the accepted form and only then casts.
Text that does not parse becomes null; the row is kept for the validity rules
to judge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# decimal text: optional sign, digits with an optional point, optional exponent
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# integer text: optional sign, digits only
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# report time: yyyy-MM-dd HH:mm:ss with an optional fraction, or a date alone
REPORT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?\z"
# request time: ISO yyyy-MM-ddTHH:mm:ss with an optional fraction, or a date alone
ISO_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c: str | Column) -> Column:
    """Decimal text to double; ``NaN`` and the four infinity spellings map to
    their IEEE values, anything else (empty text included) to null."""
    c = _col(c)
    return (
        F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
        .when(c == F.lit("NaN"), F.lit(float("nan")))
        .when(c.isin("Inf", "Infinity"), F.lit(float("inf")))
        .when(c.isin("-Inf", "-Infinity"), F.lit(float("-inf")))
    )


def parse_int(c: str | Column) -> Column:
    """Integer text to int; ``3.0``, empty text or out-of-range digits give null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def parse_report_time(c: str | Column) -> Column:
    """Report time text to a zone-less timestamp (a date alone is midnight)."""
    c = _col(c)
    return F.when(c.rlike(REPORT_TIME_TEXT), c.try_cast("timestamp_ntz"))


def parse_iso_time(c: str | Column) -> Column:
    """ISO request time text to a zone-less timestamp (a date alone is midnight)."""
    c = _col(c)
    return F.when(c.rlike(ISO_TIME_TEXT), c.try_cast("timestamp_ntz"))


def parse_iso_time_utc(c: str | Column) -> Column:
    """ISO request time text read as UTC, giving an instant that does not
    depend on the session time zone."""
    c = _col(c)
    with_time = F.when(c.contains("T"), c).otherwise(F.concat(c, F.lit("T00:00:00")))
    return F.when(c.rlike(ISO_TIME_TEXT), F.concat(with_time, F.lit("+00:00")).try_cast("timestamp"))


def seconds_text(ts: str | Column) -> Column:
    """Zone-less timestamp as ``yyyy-MM-dd HH:mm:ss``; the fraction is dropped.
    A cast to text, unlike ``date_format``, does not pass through the session zone."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def empty_as_null(c: str | Column) -> Column:
    """Text with empty strings turned into nulls."""
    c = _col(c)
    return F.when(c != F.lit(""), c)
