"""Date parsing and day arithmetic as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats accepted for the text of a version link on a listing page
# (English month names; the text is trimmed first).
LINK_DATE_FORMATS = ("d MMMM yyyy", "d MMM yyyy", "MMMM d, yyyy", "yyyy-MM-dd", "yyyyMMdd")

COMPACT_DATE = "yyyyMMdd"


def compact_date(col: Column | str) -> Column:
    """Parse an exact ``yyyyMMdd`` text; NULL when it is not a valid date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, COMPACT_DATE))


def version_name_date(name: Column | str) -> Column:
    """Publication date in an archive name: ``yyyyMMdd`` plus optional ``-<digits>`` suffixes, then ``.zip``."""
    c = F.col(name) if isinstance(name, str) else name
    stem = F.regexp_replace(c, r"\.zip$", "")
    return F.when(stem.rlike(r"^[0-9]{8}(-[0-9]+)*$"), compact_date(F.substring(stem, 1, 8)))


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space of every kind (``trim`` only removes blanks)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def link_date(text: Column | str, formats=LINK_DATE_FORMATS) -> Column:
    """First of ``formats`` that parses the text stripped of surrounding white space; NULL when none does."""
    c = strip_space(text)
    parsed = [F.try_to_date(c, fmt) for fmt in formats if fmt != COMPACT_DATE]
    if COMPACT_DATE in formats:
        parsed.append(compact_date(c))
    return F.coalesce(*parsed)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` as an integer."""
    return F.datediff(later, earlier)


def month_start(col: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(col, "MM")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_midnight_seconds(day: Column | str) -> Column:
    """Epoch seconds of 00:00 UTC on ``day``."""
    return F.unix_date(day).cast("long") * F.lit(86400)
