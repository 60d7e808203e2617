"""Schedule (GTFS) archives: scanning stored zip files and unpacking CSV members.

Python runs only where Spark has no built-in: opening a zip and splitting its
CSV text.  One pass over the archives emits, per archive, a status row, a row
per requested member and one row per data line of those members.  Every later
step (date parsing, aggregation, validation) is a Spark expression.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitprep.functions.urls import last_segment, second_last_segment

# Ship this module's functions to executors by value so tasks do not need the
# package installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNPACKED_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("gtfs_file", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("size", T.LongType()),
])

# kind values
ARCHIVE, MEMBER, ROW = "archive", "member", "row"


def scan_feed_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ``*.zip`` files below ``folder`` as (path, modification_time, length, content).

    Zero-byte files are skipped by the binary file source; find failed downloads
    by anti-joining a download manifest to this scan.
    """
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.zip")
            .option("recursiveFileLookup", "true")
            .load(folder))


def with_archive_keys(archives: DataFrame) -> DataFrame:
    """Add ``series_id`` (the folder) and ``gtfs_file`` (the file name) from ``path``."""
    return (archives
            .withColumn("series_id", second_last_segment("path"))
            .withColumn("gtfs_file", last_segment("path")))


# A field in quotes, with white space around them, or else the text up to the next comma or line end.
_FIELD = re.compile(r'[^\S\r\n]*"((?:[^"]|"")*+)"[^\S\r\n]*(?=[,\r\n]|\Z)|([^,\r\n]*)')


def csv_records(text: str):
    """Fields of each non-blank line of a CSV text.

    A quote opens only at the start of a field and only if another one closes
    the field; any other quote is part of the text.  Quoted fields may hold
    commas, line ends and doubled quotes.  White space around fields is dropped.
    """
    if '"' not in text:
        for line in text.replace("\r\n", "\n").replace("\r", "\n").split("\n"):
            if line and not line.isspace():
                yield [field.strip() for field in line.split(",")]
        return
    fields, at, start = [], 0, 0
    while at <= len(text):
        match = _FIELD.match(text, at)
        quoted, plain = match.groups()
        fields.append(plain.strip() if quoted is None else quoted.replace('""', '"'))
        at = match.end()
        if text.startswith(",", at):
            at += 1
            continue
        if text[start:at].strip():
            yield fields
        at += 2 if text.startswith("\r\n", at) else 1
        fields, start = [], at


def csv_lines(data: bytes):
    """Yield (line_no, header, fields) for each non-blank data line of a GTFS text member."""
    records = csv_records(data.decode("utf-8-sig", errors="replace"))
    header = [name.lstrip("\ufeff") for name in next(records, [])]
    for line_no, fields in enumerate(records, 1):
        yield line_no, header, fields


def _unpack_one(series_id, gtfs_file, content, members):
    out = []
    if content is None or len(content) == 0:
        out.append((series_id, gtfs_file, None, ARCHIVE, "empty", None, None, 0))
        return out
    try:
        zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
        names = set(zf.namelist())
    except Exception:
        out.append((series_id, gtfs_file, None, ARCHIVE, "unreadable", None, None, len(content)))
        return out
    out.append((series_id, gtfs_file, None, ARCHIVE, "ok", None, None, len(content)))
    for member, columns in members:
        if member not in names:
            continue
        try:
            data = zf.read(member)
        except Exception:
            out.append((series_id, gtfs_file, member, MEMBER, "unreadable", None, None, None))
            continue
        out.append((series_id, gtfs_file, member, MEMBER, "present", None, None, None))
        for line_no, header, fields in csv_lines(data):
            pos = {name: i for i, name in enumerate(header)}
            picked = [fields[pos[c]] if c in pos and pos[c] < len(fields) else None for c in columns]
            out.append((series_id, gtfs_file, member, ROW, None, line_no, picked, None))
    return out


def _unpacker(members):
    cols = [f.name for f in UNPACKED_SCHEMA.fields]

    def run(batches):
        for pdf in batches:
            rows = []
            for sid, name, content in zip(pdf["series_id"], pdf["gtfs_file"], pdf["content"]):
                rows.extend(_unpack_one(sid, name, content, members))
            yield pd.DataFrame.from_records(rows, columns=cols) if rows else pd.DataFrame(
                {c: pd.Series(dtype="object") for c in cols})

    return run


def unpack_members(archives: DataFrame, members: dict[str, list[str]]) -> DataFrame:
    """Open every archive once and emit status rows and CSV data rows of the named members.

    ``archives`` needs ``series_id``, ``gtfs_file`` and ``content``.  ``members``
    maps a member file name to the header names to pick; ``fields`` of a data
    row holds those values in that order (NULL when the header lacks one).
    """
    spec = tuple((m, tuple(cols)) for m, cols in members.items())
    return (archives.select("series_id", "gtfs_file", "content")
            .mapInPandas(_unpacker(spec), UNPACKED_SCHEMA))


def member_table(unpacked: DataFrame, member: str, columns: list[str]) -> DataFrame:
    """Data rows of one member as (series_id, gtfs_file, line_no, *columns) strings."""
    return (unpacked.where((F.col("kind") == ROW) & (F.col("member") == member))
            .select("series_id", "gtfs_file", "line_no",
                    *[F.col("fields")[i].alias(c) for i, c in enumerate(columns)]))
