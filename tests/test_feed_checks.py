"""Checks of archive contents, on archives made up for the test and against a plain-Python restatement."""

import csv
import datetime as dt
import io
import zipfile
from collections import Counter

from test_archives import CAL_HEADER, make_zip

from transitprep.operators.feed_checks import CHECKED_MEMBERS, content_problems
from transitprep.plans.feeds import validate_feed_contents
from transitprep.sources.archives import unpack_members
from transitprep.tables import load

OK_ROUTES, OK_AGENCY = b"route_id,route_type\n1,3\n2,3\n", b"agency_id\nA\n"
WEEK = b"1,1,1,1,1,0,0"


def problems(spark, members):
    archives = spark.createDataFrame([("s", "a.zip", make_zip(members))], "series_id string, gtfs_file string, content binary")
    return {(r.member, r.problem): r.lines for r in content_problems(unpack_members(archives, CHECKED_MEMBERS)).collect()}


def test_every_kind_of_problem(spark):
    calendar = CAL_HEADER + b"\n" + b"\n".join([
        b"WK," + WEEK + b",20230101,20230630", b"WK," + WEEK + b",20230701,20230630", b"wk," + WEEK + b",20230101,20230101",
        b"," + WEEK + b",20230101,20230230", b" ," + WEEK + b",20230101,20230202", b"SU,2,0,0,0,0,0,1,20230101,20230102", b"MO,1,1"])
    exceptions = b"service_id,date,exception_type\nWK,20230101,1\nWK,20230101,2\nWK,20230102,3\nWK,,1\nWK,20231301,1\nWK,20231301,1\n"
    assert problems(spark, {"agency.txt": OK_AGENCY, "routes.txt": b'route_id\n1\n"1"\n2\n""\n', "calendar.txt": calendar,
                            "calendar_dates.txt": exceptions}) == {
        ("routes.txt", "repeated_key"): 2, ("routes.txt", "empty_key"): 1,
        ("calendar.txt", "repeated_key"): 2, ("calendar.txt", "empty_key"): 2, ("calendar.txt", "bad_value"): 3, ("calendar.txt", "reversed_dates"): 1,
        ("calendar_dates.txt", "repeated_key"): 4, ("calendar_dates.txt", "empty_key"): 1, ("calendar_dates.txt", "bad_value"): 4}


def test_missing_members_are_reported_once(spark):
    assert problems(spark, {"stops.txt": b"stop_id\n"}) == {
        ("agency.txt", "missing_member"): 0, ("routes.txt", "missing_member"): 0, ("calendar.txt", "missing_member"): 0}
    assert problems(spark, {"agency.txt": b"", "routes.txt": OK_ROUTES, "calendar_dates.txt": b"service_id,date,exception_type\n"}) == {}
    broken = [("s", "b.zip", b"no zip"), ("s", "c.zip", b""), ("s", "d.zip", None)]
    archives = spark.createDataFrame(broken, "series_id string, gtfs_file string, content binary")
    assert content_problems(unpack_members(archives, CHECKED_MEMBERS)).count() == 0


def is_date(text):
    try:
        return len(text) == 8 and text.isdigit() and bool(dt.datetime.strptime(text, "%Y%m%d"))
    except ValueError:
        return False


def plain_problems(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return {}
    found, names = Counter(), archive.namelist()
    for member in ("agency.txt", "routes.txt"):
        if member not in names:
            found[member, "missing_member"] = 0
    if not {"calendar.txt", "calendar_dates.txt"} & set(names):
        found["calendar.txt", "missing_member"] = 0
    for member, keys in (("routes.txt", ["route_id"]), ("calendar.txt", ["service_id"]), ("calendar_dates.txt", ["service_id", "date"])):
        if member not in names:
            continue
        rows = [r for r in csv.reader(io.StringIO(archive.read(member).decode("utf-8-sig")), skipinitialspace=True) if any(c.strip() for c in r)]
        lines = [{h.strip(): v.strip() for h, v in zip(rows[0], r)} for r in rows[1:]]
        keyed = Counter(tuple(line[k] for k in keys) for line in lines)
        for line in lines:
            key = tuple(line[k] for k in keys)
            found[member, "empty_key"] += "" in key
            found[member, "repeated_key"] += "" not in key and keyed[key] > 1
            if member == "calendar.txt":
                start, end = line["start_date"], line["end_date"]
                flags = [line[d] in ("0", "1") for d in CHECKED_MEMBERS[member][3:]]
                found[member, "bad_value"] += not (is_date(start) and is_date(end) and all(flags))
                found[member, "reversed_dates"] += is_date(start) and is_date(end) and end < start
            if member == "calendar_dates.txt":
                found[member, "bad_value"] += not is_date(line["date"]) or line["exception_type"] not in ("1", "2")
    return {k: n for k, n in found.items() if n or k[1] == "missing_member"}


def test_stored_archives_against_plain_python(spark, data_root):
    folder = f"{data_root}/sf0.01"
    expected = {(*r.path.split("/")[-2:], *k): n for r in load(spark, folder, "feed_archives").select("path", "content").collect()
                for k, n in plain_problems(r.content).items()}
    assert {tuple(r)[:4]: r.lines for r in validate_feed_contents(spark, folder).collect()} == expected and expected
