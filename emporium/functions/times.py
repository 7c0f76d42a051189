"""Strict ISO-8601 parsing and identifier checks as Column expressions.

Spark's string-to-timestamp cast is lenient: it accepts ``2025`` or
``12:30:00`` (the latter on today's date).  A regular-expression guard first
requires the full shape ``yyyy-MM-dd``, ``T`` or a space, ``hh:mm:ss``, an
optional fraction of up to six digits and an optional ``Z`` or ``+hh:mm`` /
``-hh:mm`` offset; only then is the text cast.  Text without an offset is
read in the session zone, which the jobs pin to UTC.  Impossible dates such as
February 30 fail the cast and give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
UUID_TEXT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def parse_instant(text: Column) -> Column:
    """UTC instant named by ISO-8601 text; NULL when the text is not one."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Calendar date of ``yyyy-MM-dd`` text; NULL otherwise."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def blank_to_null(text: Column) -> Column:
    """NULL for the empty string, the text otherwise."""
    return F.when(text != "", text)


def is_uuid(text: Column) -> Column:
    """True for hyphenated UUID text in either case; false for NULL."""
    return F.coalesce(text.rlike(UUID_TEXT), F.lit(False))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Elapsed seconds (fractional, microsecond exact) from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
