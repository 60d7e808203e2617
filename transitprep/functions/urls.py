"""URL and path pieces as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_segment(path: Column | str) -> Column:
    """Text after the last ``/`` (a file name or the last URL path segment)."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def second_last_segment(path: Column | str) -> Column:
    """The folder holding a file, or the agency slug of a listing path ``/p/{company}/{id}``."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(F.substring_index(c, "/", -2), "/", 1)


def without_query(url: Column | str) -> Column:
    """URL without its ``?query`` part."""
    return F.substring_index(F.col(url) if isinstance(url, str) else url, "?", 1)


def url_host(url: Column | str) -> Column:
    """Host part of a URL, NULL when it does not parse."""
    return F.try_parse_url(F.col(url) if isinstance(url, str) else url, F.lit("HOST"))
