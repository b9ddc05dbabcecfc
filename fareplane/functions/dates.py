"""Lenient date parsing for landed text.

Landed files mix ISO dates, ISO date-times with offsets, compact ``YYYYMMDD``
and US ``MM/DD/YYYY``.  A date-time always yields the date as written: the
offset is ignored, so ``2026-03-01T23:30:00-05:00`` is March 1 and never
shifts to March 2 through a time-zone conversion.  Impossible dates such as
``2026-02-30`` are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareplane.functions.text import as_col, strip_space

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
COMPACT_DATE = r"^\d{8}$"
COMPACT_DATE_TIME = r"^\d{8}T\d{2}(:?\d{2}(:?\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_PREFIX = r"^\d{4}-\d{2}-\d{2}"


def _iso(text: Column) -> Column:
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def lenient_date(c: Column | str, stripped: bool = False) -> Column:
    """ISO date, ISO date-time (written date), YYYYMMDD or MM/DD/YYYY; else null.

    Pass ``stripped=True`` when the text was already stripped of whitespace.
    """
    s = as_col(c) if stripped else strip_space(as_col(c))
    return (
        F.when(s.rlike(ISO_DATE) | s.rlike(ISO_DATE_TIME), _iso(s))
        .when(s.rlike(COMPACT_DATE), F.try_to_date(s, "yyyyMMdd"))
        .when(s.rlike(US_DATE), F.try_to_date(s, "M/d/yyyy"))
    )


def iso_date(c: Column | str) -> Column:
    """Only a plain ``YYYY-MM-DD`` date; anything else is null."""
    s = as_col(c)
    return F.when(s.rlike(ISO_DATE), _iso(s))


def written_date(c: Column | str) -> Column:
    """The collector's reading of a departure: the calendar date as written.

    An ISO date or date-time (extended or compact form) gives its own date,
    ignoring any offset; otherwise the first ten characters when they form a
    valid ``YYYY-MM-DD``; otherwise null.
    """
    s = strip_space(as_col(c))
    return (
        F.when(s.rlike(COMPACT_DATE) | s.rlike(COMPACT_DATE_TIME),
               F.try_to_date(F.substring(s, 1, 8), "yyyyMMdd"))
        .when(s.rlike(ISO_PREFIX), _iso(s))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(ts)) / 86400).cast("int"))


def whole_seconds(ts: Column | str) -> Column:
    """An instant cut to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(as_col(ts)))


def iso_instant(c: Column | str) -> Column:
    """ISO-8601 timestamp text (``Z`` or an offset, or none for UTC) as an instant."""
    s = strip_space(as_col(c))
    return F.coalesce(
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X")),
        F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit("yyyy-MM-dd['T'][' ']HH:mm:ss[.SSSSSS]X")),
    )
