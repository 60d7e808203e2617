"""Version links, manifests and the crawl on the stored listing pages against a plain-Python restatement."""

import calendar
import collections
import datetime as dt
import re
from html.parser import HTMLParser

import duckdb
import pytest

from transitprep.plans import links as jobs

FULL = {m.lower(): i for i, m in enumerate(calendar.month_name) if m}
ABBR = {m.lower(): i for i, m in enumerate(calendar.month_abbr) if m}


def parse_link_date(text):
    t = text.strip()
    for pattern, names in ((r"(\d{1,2}) ([A-Za-z]+) (\d{4})", FULL), (r"(\d{1,2}) ([A-Za-z]+) (\d{4})", ABBR)):
        m = re.fullmatch(pattern, t)
        if m and m.group(2).lower() in names:
            try:
                return dt.date(int(m.group(3)), names[m.group(2).lower()], int(m.group(1)))
            except ValueError:
                pass
    m = re.fullmatch(r"([A-Za-z]+) (\d{1,2}), (\d{4})", t)
    if m and m.group(1).lower() in FULL:
        try:
            return dt.date(int(m.group(3)), FULL[m.group(1).lower()], int(m.group(2)))
        except ValueError:
            pass
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{8}", "%Y%m%d")):
        if re.fullmatch(pattern, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                pass
    return None


class RowAnchors(HTMLParser):
    """Unclassed anchors with an href inside the first div whose class list holds 'row'."""

    def __init__(self):
        super().__init__()
        self.stack, self.inside, self.done, self.links, self.current = [], False, False, [], None

    def handle_starttag(self, tag, attrs):
        a = dict(reversed(attrs))
        if self.done:
            return
        if tag == "div":
            if not self.inside and "row" in (a.get("class") or "").split() and "class" in a:
                self.inside, self.stack = True, []
            if self.inside:
                self.stack.append("div")
        elif tag == "a" and self.inside:
            self.current = [a, ""] if "class" not in a and a.get("href") is not None else None

    def handle_endtag(self, tag):
        if self.inside and tag == "div":
            self.stack.pop()
            if not self.stack:
                self.inside, self.done = False, True
        if tag == "a" and self.current is not None:
            self.links.append((self.current[0]["href"], self.current[1]))
            self.current = None

    def handle_data(self, data):
        if self.current is not None:
            self.current[1] += data


def links_of(html):
    p = RowAnchors()
    p.feed(html)
    return p.links


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def site(request, data_root):
    folder = f"{data_root}/{request.param}"
    sources = duckdb.sql(f"SELECT company, base_url, listing_path FROM '{folder}/feed_sources.parquet'").fetchall()
    pages = duckdb.sql(f"""SELECT url, html FROM '{folder}/listing_pages.parquet'
                           WHERE http_status = 200 AND html IS NOT NULL
                           QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
                        """).fetchall()
    archives = duckdb.sql(f"SELECT path FROM '{folder}/feed_archives.parquet'").fetchall()
    return folder, sources, dict(pages), [p for (p,) in archives]


def brute_links(sources, pages, start=dt.date(2023, 10, 1)):
    out = set()
    for company, base, path in sources:
        series = path.split("/")[-2]
        seed = base + path
        visit = {seed} | {base + h for h, _ in links_of(pages.get(seed, "")) if "p=" in h}
        for url in visit:
            for href, text in links_of(pages.get(url, "")):
                d = parse_link_date(text)
                if "p=" not in href and d is not None and d >= start:
                    out.add((series, d, base + href))
    return out


def names(links, sources):
    hosts = {p.split("/")[-2]: re.sub(r"^https?://", "", b).split("/")[0] for _, b, p in sources}
    out = []
    for series, d, url in links:
        seg = url.split("/")[-1]
        if hosts[series] in seg:
            continue
        if re.fullmatch(r"\d{8}", seg) and parse_link_date(seg):
            name = seg
        elif seg == "latest":
            name = d.strftime("%Y%m%d")
        else:
            name = seg
        out.append((series, name, d, url))
    return out


def test_collect_links(spark, site):
    folder, sources, pages, _ = site
    got = {tuple(r) for r in jobs.collect_feed_links(spark, folder).collect()}
    assert got == brute_links(sources, pages)


def test_manifests(spark, site):
    folder, sources, pages, archives = site
    named = names(brute_links(sources, pages), sources)
    best = {}
    for series, name, d, url in named:
        key = (series, name + ".zip")
        if key not in best or (d, url) > best[key][:2]:
            best[key] = (d, url)
    got = {(r.series_id, r.gtfs_file): (r.link_date, r.url) for r in jobs.manifest(spark, folder).collect()}
    assert got == best
    existing = {(p.split("/")[-2], p.split("/")[-1]) for p in archives}
    taken, want = set(existing), set()
    for series, name, d, url in sorted(named, key=lambda x: (x[2], x[3])):
        k = 0
        while (series, name + "-1" * k + ".zip") in taken:
            k += 1
        taken.add((series, name + "-1" * k + ".zip"))
        want.add((series, name + "-1" * k + ".zip", d, url))
    got = {(r.series_id, r.gtfs_file, r.link_date, r.url)
           for r in jobs.build_download_manifest_keep_existing(spark, folder).collect()}
    assert got == want


def test_crawl_closure(spark, site):
    folder, sources, pages, _ = site
    want = {}
    for company, base, path in sources:
        series = path.split("/")[-2]
        frontier, hops = [base + path], 0
        want[(series, base + path)] = 0
        while frontier:
            hops += 1
            nxt = []
            for url in frontier:
                for href, _ in links_of(pages.get(url, "")):
                    target = base + href
                    if "p=" in href and (series, target) not in want:
                        want[(series, target)] = hops
                        nxt.append(target)
            frontier = nxt
    got = {(r.series_id, r.url): r.hops for r in jobs.crawl_listing_closure(spark, folder).collect()}
    assert got == want


def test_reconciliation_and_fetch_quality(spark, site, data_root):
    folder, sources, pages, archives = site
    lengths = {(p.split("/")[-2], p.split("/")[-1]): n for p, n in duckdb.sql(
        f"SELECT path, length FROM '{folder}/feed_archives.parquet'").fetchall()}
    manifest = {(r.series_id, r.gtfs_file): r.link_date for r in jobs.manifest(spark, folder).collect()}
    series = {s for s, _ in manifest}
    want = {}
    for key, d in manifest.items():
        n = lengths.get(key)
        want[key] = ("missing" if n is None else "empty" if n == 0 else "stored", d, n)
    for key, n in lengths.items():
        if key[0] in series and key not in manifest:
            want[key] = ("unlisted" if n else "empty", None, n)
    got = {(r.series_id, r.gtfs_file): (r.status, r.link_date, r.length)
           for r in jobs.manifest_vs_store(spark, folder).collect()}
    assert got == want
    pending = {k for k in manifest if not lengths.get(k)}
    assert {(r.series_id, r.gtfs_file) for r in jobs.pending_downloads(spark, folder).collect()} == pending

    fetches = duckdb.sql(f"SELECT url, http_status, html FROM '{folder}/listing_pages.parquet'").fetchall()
    stats = {}
    for url, status, html in fetches:
        s = url.split("?")[0].split("/")[-2]
        st = stats.setdefault(s, {"fetches": 0, "failed": 0, "urls": collections.Counter(), "no_container": 0})
        st["fetches"] += 1
        st["urls"][url] += 1
        ok = status == 200 and html is not None
        st["failed"] += not ok
        if ok:
            p = RowAnchors()
            p.feed(html)
            st["no_container"] += not (p.inside or p.done)
    want = {s: (v["fetches"], v["failed"], len(v["urls"]), sum(1 for n in v["urls"].values() if n > 1),
                v["no_container"]) for s, v in stats.items()}
    got = {r.series_id: (r.fetches, r.failed, r.urls, r.refetched, r.no_container)
           for r in jobs.listing_fetch_quality(spark, folder).collect()}
    assert got == want


class AllAnchors(HTMLParser):
    """Every anchor of the first div whose class list holds 'row': (href, class, text)."""

    def __init__(self):
        super().__init__()
        self.depth, self.state, self.out, self.cur = 0, "before", [], None

    def handle_starttag(self, tag, attrs):
        first = {}
        for k, v in attrs:
            first.setdefault(k, "" if v is None else v)
        if self.state == "before" and tag == "div" and "row" in first.get("class", "").split() \
                and "class" in first:
            self.state, self.depth = "inside", 1
        elif self.state == "inside":
            if tag == "div":
                self.depth += 1
            elif tag == "a":
                self.cur = [first.get("href"), first.get("class"), ""]
                self.out.append(self.cur)

    def handle_endtag(self, tag):
        if self.state != "inside":
            return
        if tag == "a":
            self.cur = None
        elif tag == "div":
            self.depth -= 1
            if self.depth == 0:
                self.state, self.cur = "after", None

    def handle_data(self, data):
        if self.cur is not None:
            self.cur[2] += data


def test_listing_anchors(spark, site):
    folder = site[0]
    pages = duckdb.sql(f"SELECT page_id, html FROM '{folder}/listing_pages.parquet' "
                       "WHERE http_status = 200 AND html IS NOT NULL").fetchall()
    want = set()
    for page_id, html in pages:
        p = AllAnchors()
        p.feed(html)
        want |= {(page_id, i, href, cls, text) for i, (href, cls, text) in enumerate(p.out)}
    got = {tuple(r) for r in jobs.listing_anchors(spark, folder).collect()}
    assert got == want
