"""Anchor extraction, version links and archive naming on a page built in the test."""

import datetime as dt

import pytest

from transitprep.operators import links as ops
from transitprep.plans import links as jobs
from transitprep.sources.html import extract_anchors

# A made-up listing page: one version container with every kind of anchor, then a second container.
PAGE = (
    '<html><body><nav><a href="/x">1 October 2023</a></nav>'
    '<div class="container"><div class="main row"><table><tr><td>'
    '<a href="/p/x/1/20231001">1 October 2023</a>'
    '<a href="/p/x/1/latest">31 October 2023</a>'
    '<a href="/p/x/1/20230930">30 September 2023</a>'
    '<a class="btn" href="/p/x/1/20231002">2 October 2023</a>'
    '<a href="/p/x/1?p=2">2</a>'
    '<a href="/p/x/1?group=7">3 October 2023</a>'
    '<a href="/about">About</a>'
    '<a href="#">4 October 2023</a>'
    '<a name="top">5 October 2023</a>'
    '<a href="/p/x/1/20231006">Oct 6, 2023 &amp; more</a>'
    '<a class href="/p/x/1/20231005">5 October 2023</a>'
    '</td></tr></table><div><a href="/p/x/1/20231007"> 2023-10-07 </a></div></div>'
    '<div class="row"><a href="/p/x/1/20231008">8 October 2023</a></div></div></body></html>'
)
SECOND = '<div class="row"><a href="/p/x/1/20231009">October 9, 2023</a><a href="/p/x/1?p=3">3</a></div>'
BASE = "https://feeds.example"


def test_anchor_positions_and_text(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<div class='col'></div>")], "page_id long, html string")
    rows = extract_anchors(pages).collect()
    anchors = [(r.pos, r.href, r["class"], r.text) for r in rows if r.page_id == 1]
    assert len(anchors) == 12
    assert anchors[3] == (3, "/p/x/1/20231002", "btn", "2 October 2023")
    assert anchors[8] == (8, None, None, "5 October 2023")
    assert anchors[9][3] == "Oct 6, 2023 & more"
    assert anchors[10] == (10, "/p/x/1/20231005", "", "5 October 2023")
    assert anchors[11] == (11, "/p/x/1/20231007", None, " 2023-10-07 ")
    assert [(r.has_container, r.pos) for r in rows if r.page_id == 2] == [(False, None)]


def test_collect_and_name_links(spark):
    pages = spark.createDataFrame(
        [(1, f"{BASE}/p/x/1", PAGE), (2, f"{BASE}/p/x/1?p=2", SECOND)], "page_id long, url string, html string")
    sources = spark.createDataFrame([("x", BASE, "/p/x/1")], "company string, base_url string, listing_path string")
    links = ops.page_links(extract_anchors(pages), pages)
    got = {(r.link_date, r.url) for r in ops.collect_links(sources, links, "2023-10-01", "2023-10-31").collect()}

    def day(n):
        return dt.date(2023, 10, n)

    assert got == {(day(1), f"{BASE}/p/x/1/20231001"), (day(31), f"{BASE}/p/x/1/latest"), (day(4), f"{BASE}#"),
                   (day(7), f"{BASE}/p/x/1/20231007"), (day(9), f"{BASE}/p/x/1/20231009")}
    named = {(r.name, r.url) for r in ops.name_links(ops.collect_links(sources, links, "2023-10-01"), sources).collect()}
    assert ("20231031", f"{BASE}/p/x/1/latest") in named
    assert all("#" not in u for _, u in named)


def test_keep_existing_suffixes(spark):
    named = spark.createDataFrame(
        [("x", "20231001", dt.date(2023, 10, 1), f"{BASE}/a", f"{BASE}/a/download"),
         ("x", "20231001", dt.date(2023, 10, 1), f"{BASE}/b", f"{BASE}/b/download"),
         ("x", "20231001", dt.date(2023, 10, 2), f"{BASE}/c", f"{BASE}/c/download"),
         ("y", "20231001", dt.date(2023, 10, 1), f"{BASE}/d", f"{BASE}/d/download")],
        "series_id string, name string, link_date date, url string, download_url string")
    none = spark.createDataFrame([], "series_id string, gtfs_file string")
    got = sorted((r.series_id, r.url, r.gtfs_file) for r in ops.manifest_keep_existing(named, none).collect())
    assert got == [("x", f"{BASE}/a", "20231001.zip"), ("x", f"{BASE}/b", "20231001-1.zip"),
                   ("x", f"{BASE}/c", "20231001-1-1.zip"), ("y", f"{BASE}/d", "20231001.zip")]
    stored = spark.createDataFrame([("x", "20231001-1.zip"), ("y", "20231001.zip")], "series_id string, gtfs_file string")
    got = sorted((r.series_id, r.url, r.gtfs_file) for r in ops.manifest_keep_existing(named, stored).collect())
    assert got == [("x", f"{BASE}/a", "20231001.zip"), ("x", f"{BASE}/b", "20231001-1-1.zip"),
                   ("x", f"{BASE}/c", "20231001-1-1-1.zip"), ("y", f"{BASE}/d", "20231001-1.zip")]
    overwrite = {(r.series_id, r.gtfs_file): r.url for r in ops.manifest_overwrite(named).collect()}
    assert overwrite == {("x", "20231001.zip"): f"{BASE}/c", ("y", "20231001.zip"): f"{BASE}/d"}


def test_unknown_company_is_a_clear_error(spark, data_root):
    with pytest.raises(ValueError, match="no-such-agency"):
        jobs.manifest(spark, f"{data_root}/sf0.001", companies=["tallowmere-mta", "no-such-agency"])
    one = jobs.manifest(spark, f"{data_root}/sf0.001", companies=["tallowmere-mta"])
    assert {r.series_id for r in one.collect()} <= {"tallowmere-mta"}
