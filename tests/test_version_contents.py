"""Differences between archives and the merged schedule, on archives made up for the test and on stored ones."""

import datetime as dt

from test_archives import CAL_HEADER, make_zip

from transitprep.operators import version_contents as ops
from transitprep.plans import archive_store, feeds, ridership

SPRING = {"agency.txt": b"agency_id\nA\n", "routes.txt": b"route_id,route_long_name\n1,One\n2,Two\n,none\n",
          "calendar.txt": CAL_HEADER + b"\nWK,1,1,1,1,1,0,0,20240101,20240112\n"}


def changes(spark, old, new):
    rows = [("s", "a.zip", 7, old, new)]
    pairs = spark.createDataFrame(rows, "series_id string, gtfs_file string, download_id long, stored binary, downloaded binary")
    return [tuple(r)[2:] for r in ops.content_changes(pairs).collect()]


def test_changes_between_two_archives(spark):
    old, day = make_zip(SPRING), dt.date(2024, 1, 1)
    same_days = "\n".join(["service_id,date,exception_type", *(f"WK,202401{d:02},1" for d in (12, 11, 10, 9, 8, 5, 4, 3, 2, 1, 1))]).encode()
    assert changes(spark, old, old) == []
    assert changes(spark, old, make_zip({**SPRING, "calendar.txt": b"", "calendar_dates.txt": same_days})) == []
    assert changes(spark, old, b"damaged") == []
    longer = {**SPRING, "calendar.txt": SPRING["calendar.txt"].replace(b"20240112", b"20240116"), "calendar_dates.txt": b"service_id,date,exception_type\nWK,20240103,2\n"}
    longer["routes.txt"] = b"route_id\n2\n3\n 4 \n"
    assert changes(spark, old, make_zip(longer)) == [(7, day.replace(day=12), day.replace(day=16), 2, 1, 2, 1)]


def test_reposted_versions_of_stored_downloads(spark, data_root):
    got = archive_store.reposted_feed_versions(spark, f"{data_root}/sf0.01").collect()
    assert got and all(r.days_added + r.days_removed + r.routes_added + r.routes_removed > 0 for r in got)
    assert len({(r.series_id, r.gtfs_file, r.download_id) for r in got}) == len(got)


def test_merged_schedule(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    services = archive_store.merge_feed_versions(spark, folder, scratch).collect()
    assert len({(r.series_id, r.date, r.service_id) for r in services}) == len(services) > 100
    # Where ridership was recorded, the version in force is the one that labels it, if it plans any service.
    versions = {(r.series_id, r.date): r.gtfs_file for r in services}
    for r in ridership.observed_vs_planned_service(spark, folder).collect():
        assert versions.get((r.agency, r.transit_date)) == (r.gtfs_file if r.in_force_plans else None)
    # Read like stored archives, the merged ones are sound and run the same services on the same days.
    assert feeds.validate_feed_contents(spark, scratch).isEmpty()
    merged = {(r.series_id, r.service_id, r.date) for r in feeds.unpack_calendar_dates(spark, scratch).collect()}
    assert merged == {(r.series_id, r.merged_id, r.date) for r in services}
    last_day = {}
    for r in services:
        last_day[r.series_id, r.gtfs_file] = max(r.date, last_day.get((r.series_id, r.gtfs_file), r.date))
    newest = {}
    for r in feeds.unpack_routes(spark, folder).collect():
        if (r.series_id, r.gtfs_file) in last_day and r.route_id:
            newest.setdefault((r.series_id, r.route_id), []).append((last_day[r.series_id, r.gtfs_file], r.route_long_name or ""))
    routes = feeds.unpack_routes(spark, scratch).collect()
    assert {(r.series_id, r.route_id): r.route_long_name for r in routes} == {k: max(v)[1] for k, v in newest.items()} and len(routes) == len(newest)
