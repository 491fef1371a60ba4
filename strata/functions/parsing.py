"""Typing rules for landing text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NAN_TEXT = r"^(?i)[+-]?nan$"
POS_INF_TEXT = r"^(?i)\+?infinity$"
NEG_INF_TEXT = r"^(?i)-infinity$"
# A calendar date at the start of a timestamp text, followed by nothing, a space or 'T'.
LEADING_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:$|[ T])"
# Date, ' ' or 'T', then a clock time.
LEADING_DATE_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})"
PLAIN_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# The ingest date folder of a landing file: .../customer/<yyyy-MM-dd>/...
INGEST_FOLDER = r"customer/([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


WHITESPACE = " \t\n\r\f\u000b"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(c, F.lit(WHITESPACE))


def lenient_double(c: Column) -> Column:
    """Decimal text (trimmed) to double; NaN/Infinity in any case; anything else NULL."""
    t = strip_space(c)
    return (
        F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))
        .when(t.rlike(NAN_TEXT), F.lit(float("nan")))
        .when(t.rlike(POS_INF_TEXT), F.lit(float("inf")))
        .when(t.rlike(NEG_INF_TEXT), F.lit(float("-inf")))
    )


def strict_double(c: Column, name: str) -> Column:
    """Like :func:`lenient_double` but stops the job at the first unreadable text."""
    parsed = lenient_double(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read {name} as a number: "), c)),
    ).otherwise(parsed)


def leading_date(c: Column) -> Column:
    """The valid yyyy-MM-dd written at the start of a (trimmed) timestamp text, no zone shift.  There is no year 0000."""
    t = strip_space(c)
    head = F.substring(t, 1, 10)
    ok = head.rlike(ISO_DATE) & ~head.startswith("0000") & F.substring(t, 11, 1).isin("", " ", "T")
    return F.when(ok, head.try_cast("date"))


def strict_leading_date(c: Column, name: str) -> Column:
    """Like :func:`leading_date` but stops the job at the first unreadable text."""
    parsed = leading_date(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read a date from {name}: "), c)),
    ).otherwise(parsed)


def written_hour(c: Column) -> Column:
    """Hour of day as written after a valid date and a valid HH:mm:ss; NULL otherwise."""
    m = F.regexp_extract(c, LEADING_DATE_TIME, 0)
    date_ok = F.regexp_extract(c, LEADING_DATE_TIME, 1).try_cast("date").isNotNull()
    hh = F.regexp_extract(c, LEADING_DATE_TIME, 2).try_cast("int")
    mm = F.regexp_extract(c, LEADING_DATE_TIME, 3).try_cast("int")
    ss = F.regexp_extract(c, LEADING_DATE_TIME, 4).try_cast("int")
    ok = (m != "") & date_ok & hh.between(0, 23) & mm.between(0, 59) & ss.between(0, 59)
    return F.when(ok, hh)


def plain_local_time(c: Column) -> Column:
    """Exactly 'yyyy-MM-dd HH:mm:ss' with a valid date and time, as a zone-less timestamp."""
    return F.when(c.rlike(PLAIN_DATE_TIME), c.try_cast("timestamp_ntz"))


def ingest_date(file_name: Column) -> Column:
    """The landing folder date that follows 'customer/' in a file name."""
    text = F.regexp_extract(file_name, INGEST_FOLDER, 1)
    return F.when(text != "", text.try_cast("date"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def epoch_seconds(ts: Column) -> Column:
    """An instant as fractional epoch seconds."""
    return F.unix_micros(ts) / 1_000_000.0
