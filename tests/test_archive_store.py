"""Taking in fetched archives: which payload is stored, and how timelines change.  Archives and fetches are made up."""

import datetime as dt

import pytest
from test_archives import make_zip

from transitprep.operators import archive_store as ops
from transitprep.operators import feeds as feed_ops
from transitprep.plans import archive_store, links
from transitprep.sources.archives import unpack_members
from transitprep.tables import load


def version(first, last):
    return make_zip({"calendar_dates.txt": f"service_id,date,exception_type\nA,{first},1\nA,{last},1\n".encode()})


OLD, NEW, NEWER = version(20230101, 20230601), version(20230101, 20230701), version(20230101, 20230801)
PAGE = b"<html>please wait</html>"
MANIFEST = "series_id string, gtfs_file string, link_date date, url string, download_url string"
DOWNLOADS = "download_id long, download_url string, fetched_at timestamp, http_status int, content binary"


def fetched(spark, *attempts):
    rows = [(i, url, dt.datetime(2024, 1, 1 + day), status, content) for i, (url, day, status, content) in enumerate(attempts)]
    return spark.createDataFrame(rows, DOWNLOADS)


def manifest(spark, *names):
    return spark.createDataFrame([("s", f"{n}.zip", dt.date(2023, 1, 1), n, f"{n}/download") for n in names], MANIFEST)


def test_one_payload_for_each_entry(spark):
    downloads = fetched(
        spark, ("a/download", 3, 500, PAGE), ("a/download", 1, 200, OLD), ("a/download", 2, 200, NEW),
        ("b/download", 1, 200, NEW), ("b/download", 2, 200, NEW[:60]), ("b/download", 3, 200, b""), ("b/download", 4, 200, None),
        ("c/download", 1, 503, None), ("c/download", 2, 404, PAGE), ("d/download", 1, 200, b""), ("d/download", 2, 200, PAGE),
        ("unlisted/download", 1, 200, OLD))
    chosen = ops.choose_payloads(manifest(spark, "a", "b", "c", "d", "never-fetched"), downloads).collect()
    assert {r.gtfs_file: bytes(r.content) for r in chosen} == {"a.zip": NEW, "b.zip": NEW, "d.zip": PAGE} and len(chosen) == 3


def test_storing_again_replaces_only_the_same_names(spark, scratch):
    def store(*attempts):
        stored = ops.store_archives(ops.choose_payloads(manifest(spark, "a", "b", "7"), fetched(spark, *attempts)), scratch)
        return {(r.series_id, r.gtfs_file): (bytes(r.content), r.length) for r in stored.collect()}

    first = store(("a/download", 1, 200, OLD), ("b/download", 1, 200, OLD))
    assert first == {("s", "a.zip"): (OLD, len(OLD)), ("s", "b.zip"): (OLD, len(OLD))}
    later = [("b/download", 2, 200, NEWER), ("7/download", 2, 200, NEW)]
    assert store(*later) == store(*later) == {**first, ("s", "b.zip"): (NEWER, len(NEWER)), ("s", "7.zip"): (NEW, len(NEW))}


def test_stored_archives_take_the_place_of_scanned_ones(spark, scratch):
    scanned = spark.createDataFrame([("s", "a.zip", OLD), ("s", "x.zip", OLD), ("t", "a.zip", OLD)], "series_id string, gtfs_file string, content binary")
    stored = ops.store_archives(ops.choose_payloads(manifest(spark, "a", "b"), fetched(spark, ("a/download", 1, 200, PAGE), ("b/download", 1, 200, NEW))), scratch)
    merged = ops.laid_over(scanned, stored)
    assert {(r.series_id, r.gtfs_file): bytes(r.content) for r in merged.collect()} == {
        ("s", "a.zip"): PAGE, ("s", "x.zip"): OLD, ("t", "a.zip"): OLD, ("s", "b.zip"): NEW}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def restated(spark, folder, companies, start, end):
    """Timelines over all archives after plain-Python replacement."""
    archives = {(r.path.split("/")[-2], r.path.split("/")[-1]): bytes(r.content) for r in load(spark, folder, "feed_archives").collect()}
    tries = sorted((r for r in load(spark, folder, "archive_downloads").collect() if r.http_status == 200 and r.content is not None),
                   key=lambda r: (r.content.startswith(b"PK\3\4") and b"PK\5\6" in r.content, r.fetched_at))
    latest = {r.download_url: bytes(r.content) for r in tries}
    new = {(r.series_id, r.gtfs_file): latest[r.download_url] for r in links.manifest(spark, folder, companies, start, end).collect()
           if r.download_url in latest}
    rows = [(*name, content) for name, content in {**archives, **new}.items()]
    merged = spark.createDataFrame(rows, "series_id string, gtfs_file string, content binary")
    catalog = feed_ops.catalog_from_summary(feed_ops.archive_service_summary(unpack_members(merged, feed_ops.SERVICE_MEMBERS)))
    timeline = feed_ops.oldest_first_resolved(feed_ops.oldest_first_raw(catalog)).collect()
    return {(*r, (r.series_id, r.gtfs_file) in new) for r in timeline}


@pytest.mark.parametrize("start, end", [("2023-10-01", "2024-09-30"), (None, "2023-06-30"), ("2024-01-01", None)])
def test_refreshed_timelines_by_dates(spark, folder, start, end):
    got = set(map(tuple, archive_store.refresh_feed_timelines(spark, folder, start=start, end=end).collect()))
    assert got == restated(spark, folder, None, start, end)
    assert {row[-1] for row in got} == {True, False}


def test_a_second_refresh_changes_nothing(spark, folder, scratch):
    company = "tallowmere-mta"
    run = lambda: set(map(tuple, archive_store.refresh_feed_timelines(spark, folder, [company], None, None, store=scratch).collect()))
    stored = lambda: {(r.series_id, r.gtfs_file, bytes(r.content)) for r in ops.read_archives(spark, scratch).collect()}
    first, kept = run(), stored()
    assert run() == first and stored() == kept and {s for s, _, _ in kept} == {company}
    assert first == restated(spark, folder, [company], None, None)


def test_unknown_companies_are_named(spark, folder):
    with pytest.raises(ValueError, match="no-such-agency"):
        archive_store.refresh_feed_timelines(spark, folder, ["no-such-agency"])


def test_store_job_keeps_names_and_bytes(spark, folder):
    stored = archive_store.store_feed_archives(spark, folder)
    assert stored.join(links.manifest(spark, folder), ops.NAME, "left_anti").isEmpty() and not stored.isEmpty()
    assert stored.where("length(content) != length").isEmpty()
