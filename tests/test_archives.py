"""Archive unpacking, catalogue and quarantine on archives built in the test."""

import datetime as dt
import io
import os
import zipfile

import pytest

from transitprep.operators import feeds as ops
from transitprep.plans.feeds import catalog_folder
from transitprep.sources.archives import (csv_lines, csv_records, member_table, scan_feed_archive_files, unpack_members,
                                          with_archive_keys)


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


CAL_HEADER = b"service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date"

# Archives below are made up for the test: each exercises one quirk of stored GTFS files.
GOOD = make_zip({
    "calendar.txt": b"\xef\xbb\xbf" + CAL_HEADER + b"\r\nWK,1,1,1,1,1,0,0,20230105,20230630\r\n\r\n",
    "calendar_dates.txt": b"service_id, date, exception_type\nWK, 20230101 ,1\nWK,20230710,1\n\n",
    "routes.txt": b'route_id,route_short_name,route_long_name,route_type\n 7 ,7,"Main St, North",3\n',
})
DATES_ONLY = make_zip({"calendar_dates.txt": b"service_id,date,exception_type\nX,20230301,1\nX,20230302,2\n"})
NO_SERVICE = make_zip({"agency.txt": b"agency_id\nA\n"})
HEADER_ONLY = make_zip({"calendar.txt": CAL_HEADER + b"\n"})
BAD_DATE = make_zip({"calendar.txt": CAL_HEADER + b"\nWK,1,1,1,1,1,0,0,20230230,20230630\n"})
TRUNCATED = GOOD[: len(GOOD) // 2]

ARCHIVES = [
    ("s1", "20230101.zip", GOOD),
    ("s1", "20230101-1-1.zip", DATES_ONLY),
    ("s1", "current.zip", DATES_ONLY),
    ("s2", "20230102.zip", NO_SERVICE),
    ("s2", "20230103.zip", HEADER_ONLY),
    ("s2", "20230104.zip", BAD_DATE),
    ("s2", "20230105.zip", b""),
    ("s2", "20230106.zip", b"this is not a zip file"),
    ("s2", "20230107.zip", TRUNCATED),
]


@pytest.fixture(scope="module")
def archives(spark):
    return spark.createDataFrame(ARCHIVES, "series_id string, gtfs_file string, content binary")


def test_catalog_and_rejects_partition_the_archives(archives):
    summary = ops.archive_service_summary(unpack_members(archives, ops.SERVICE_MEMBERS))
    cat = {(r.series_id, r.gtfs_file): (r.gtfs_file_date, r.begin_date, r.end_date)
           for r in ops.catalog_from_summary(summary).collect()}
    assert cat == {
        ("s1", "20230101.zip"): (dt.date(2023, 1, 1), dt.date(2023, 1, 1), dt.date(2023, 7, 10)),
        ("s1", "20230101-1-1.zip"): (dt.date(2023, 1, 1), dt.date(2023, 3, 1), dt.date(2023, 3, 2)),
        ("s1", "current.zip"): (None, dt.date(2023, 3, 1), dt.date(2023, 3, 2)),
    }
    rejects = {(r.series_id, r.gtfs_file): (r.reason, r.length) for r in ops.rejects_from_summary(summary).collect()}
    assert rejects == {
        ("s2", "20230102.zip"): ("no_service", len(NO_SERVICE)),
        ("s2", "20230103.zip"): ("no_service", len(HEADER_ONLY)),
        ("s2", "20230104.zip"): ("bad_date", len(BAD_DATE)),
        ("s2", "20230105.zip"): ("empty", 0),
        ("s2", "20230106.zip"): ("unreadable", 22),
        ("s2", "20230107.zip"): ("unreadable", len(TRUNCATED)),
    }


def test_csv_rules(archives):
    cols = ["route_id", "route_short_name", "route_long_name", "route_type"]
    routes = member_table(unpack_members(archives, {"routes.txt": cols}), "routes.txt", cols).collect()
    assert [(r.route_id, r.route_long_name, r.route_type) for r in routes] == [("7", "Main St, North", "3")]
    cols = ["service_id", "date", "exception_type"]
    rows = member_table(unpack_members(archives.limit(1), {"calendar_dates.txt": cols}), "calendar_dates.txt", cols)
    assert sorted((r.service_id, r.date) for r in rows.collect()) == [("WK", "20230101"), ("WK", "20230710")]


@pytest.mark.parametrize("text, expected", [
    ('a, "b, c" ,d', [["a", "b, c", "d"]]),
    ('"x""y",  z ,""', [['x"y', "z", ""]]),
    ('" keep inner ",2', [[" keep inner ", "2"]]),
    ('1,5" gun\n2,b\n3,c', [["1", '5" gun'], ["2", "b"], ["3", "c"]]),
    ('1,"never closed\n2,"b"\n', [["1", '"never closed'], ["2", "b"]]),
    ('1,"two\r\nlines"\r\n\r\n  \r\n2,"b"', [["1", "two\r\nlines"], ["2", "b"]]),
    ('"a"b,c\r""\r', [['"a"b', "c"], [""]]),
    ("", []), ('"', [['"']]), (",\n", [["", ""]]),
])
def test_quoted_csv_fields(text, expected):
    assert list(csv_records(text)) == expected


def test_csv_lines_skip_byte_order_mark_and_blank_lines():
    rows = list(csv_lines(b'\xef\xbb\xbfid, name\r\n1, "Main St, North"\r\n\r\n 2 ,Elm\r\n'))
    assert [(n, h, f) for n, h, f in rows] == [(1, ["id", "name"], ["1", "Main St, North"]),
                                              (2, ["id", "name"], ["2", "Elm"])]


def test_scan_archive_folder(spark, scratch):
    # Made-up archive store: two agencies, one failed (zero-byte) download.
    for agency, name, data in (("x", "20230101.zip", GOOD), ("y", "current.zip", DATES_ONLY), ("y", "20230105.zip", b"")):
        os.makedirs(f"{scratch}/gtfs/{agency}", exist_ok=True)
        with open(f"{scratch}/gtfs/{agency}/{name}", "wb") as fh:
            fh.write(data)
    with open(f"{scratch}/gtfs/x/notes.txt", "w") as fh:
        fh.write("not an archive")
    scanned = with_archive_keys(scan_feed_archive_files(spark, f"{scratch}/gtfs"))
    keys = sorted((r.series_id, r.gtfs_file, r.length) for r in scanned.select("series_id", "gtfs_file", "length").collect())
    assert keys == [("x", "20230101.zip", len(GOOD)), ("y", "current.zip", len(DATES_ONLY))]
    cat = ops.catalog_from_summary(ops.archive_service_summary(unpack_members(scanned, ops.SERVICE_MEMBERS)))
    assert sorted((r.series_id, r.gtfs_file) for r in cat.collect()) == [("x", "20230101.zip"), ("y", "current.zip")]


def test_catalogue_of_a_folder_finds_failed_downloads(spark, scratch):
    for agency, name, data in (("x", "20230101.zip", GOOD), ("x", "20230102.zip", b""), ("x", "20230103.zip", TRUNCATED), ("y", "current.zip", DATES_ONLY)):
        os.makedirs(f"{scratch}/gtfs/{agency}", exist_ok=True)
        with open(f"{scratch}/gtfs/{agency}/{name}", "wb") as fh:
            fh.write(data)
    listed = [("x", "20230101.zip"), ("x", "20230102.zip"), ("x", "20230103.zip"), ("z", "20230101.zip")]
    manifest = spark.createDataFrame(listed, "series_id string, gtfs_file string")
    catalog, rejects = catalog_folder(spark, f"{scratch}/gtfs", manifest, f"{scratch}/out")
    assert sorted((r.series_id, r.gtfs_file) for r in catalog.collect()) == [("x", "20230101.zip"), ("y", "current.zip")]
    assert sorted(map(tuple, rejects.collect())) == [
        ("x", "20230102.zip", "missing_or_empty", 0), ("x", "20230103.zip", "unreadable", len(TRUNCATED)), ("z", "20230101.zip", "missing_or_empty", 0)]
