"""Timeline diagnostics and version labels on the stored sf0.01 tables against plain-Python restatements."""

import collections
import datetime as dt
import io
import zipfile

import duckdb
import pytest

from transitprep.plans import feeds as jobs
from transitprep.plans import ridership as apc_jobs
from transitprep.plans import study

from feeds_restated import (brute_catalog, brute_newest, brute_newest_deduped, brute_oldest, compact_day,
                             csv_rows, day_choice)

ONE = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def ref(data_root):
    folder = f"{data_root}/sf0.01"
    stored = duckdb.sql(f"SELECT path, content FROM '{folder}/feed_archives.parquet'").fetchall()
    cat, _ = brute_catalog(stored)
    raw, resolved = brute_oldest(cat)
    return folder, cat, resolved, brute_newest(cat)


def test_gaps_and_inverted(spark, ref):
    folder, cat, resolved, _ = ref
    gaps = {(s, f): (cat[(s, f)][2] + ONE, cat[(s, f)][2] + dt.timedelta(days=g - 1), g - 1)
            for (s, f), (_, _, g) in resolved.items() if g is not None and g > 1}
    got = {(r.series_id, r.after_file): (r.hole_start, r.hole_end, r.days)
           for r in jobs.feed_coverage_gaps(spark, folder).collect()}
    assert got == gaps
    inverted = {k for k, (rb, re_, _) in resolved.items() if re_ < rb}
    assert {(r.series_id, r.gtfs_file) for r in jobs.inverted_windows(spark, folder).collect()} == inverted


def test_overlaps(spark, ref):
    folder, _, resolved, _ = ref
    rows = [(s, f, rb, re_) for (s, f), (rb, re_, _) in resolved.items() if rb <= re_]
    want = {}
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[1] < b[1]:
                lo, hi = max(a[2], b[2]), min(a[3], b[3])
                if lo <= hi:
                    want[(a[0], a[1], b[1])] = (hi - lo).days + 1
    got = {(r.series_id, r.file_a, r.file_b): r.overlap_days for r in jobs.overlapping_windows(spark, folder).collect()}
    assert got == want


def test_superseded_and_churn(spark, ref):
    folder, cat, _, _ = ref
    deduped = brute_newest_deduped(cat)
    want = {(a[0], a[1], b[1]) for a in deduped for b in deduped
            if a[0] == b[0] and a[3] >= b[3] and a[4] <= b[4] and a[2] is not None and b[2] is not None
            and a[2] < b[2]}
    got = {tuple(r) for r in jobs.superseded_versions(spark, folder).collect()}
    assert got == want
    churn = collections.defaultdict(list)
    for (s, f), (pub, b, e) in cat.items():
        churn[(s, pub.year if pub else None)].append((b, e))
    want = {k: (len(v), len(set(v)), sum((e - b).days + 1 for b, e in v) / len(v)) for k, v in churn.items()}
    got = {(r.series_id, r.year): (r.versions, r.distinct_spans, r.mean_span_days)
           for r in jobs.feed_version_churn(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and abs(got[k][2] - want[k][2]) < 1e-9


def test_disagreement_days(spark, ref):
    folder, cat, resolved, newest = ref
    old = day_choice([(s, f, rb, re_) for (s, f), (rb, re_, _) in resolved.items()])
    new = day_choice([(s, f, cat[(s, f)][1], re_) for (s, f), (re_, _) in newest.items()])
    want = {k: (old.get(k), new.get(k)) for k in set(old) | set(new) if old.get(k) != new.get(k)}
    got = {(r.series_id, r.day): (r.oldest_file, r.newest_file)
           for r in jobs.resolution_disagreement_days(spark, folder).collect()}
    assert got == want


def test_version_labels(spark, ref):
    folder, cat, resolved, newest = ref
    old = day_choice([(s, f, rb, re_) for (s, f), (rb, re_, _) in resolved.items()])
    new = day_choice([(s, f, cat[(s, f)][1], re_) for (s, f), (re_, _) in newest.items()])
    facts = [(r.agency, r.transit_date) for r in apc_jobs.clean(spark, folder).select("agency", "transit_date").collect()]

    def label(choice, a, d):
        f = choice.get((a, d))
        return (a, d, f, None if f is None else cat[(a, f)][1] <= d <= cat[(a, f)][2])

    for rule, choice in (("oldest", old), ("newest", new)):
        want = collections.Counter(label(choice, a, d) for a, d in facts)
        got = collections.Counter((r.agency, r.transit_date, r.gtfs_file, r.in_service_span) for r in
                                  apc_jobs.with_feed_version(spark, folder, rule)
                                  .select("agency", "transit_date", "gtfs_file", "in_service_span").collect())
        assert got == want


def _routes(stored):
    out = collections.defaultdict(set)
    for path, content in stored:
        if not content:
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            data = zf.read("routes.txt") if "routes.txt" in zf.namelist() else None
        except Exception:
            continue
        for row in csv_rows(data or b""):
            out[(path.split("/")[-2], path.split("/")[-1])].add(row["route_id"])
    return out


def test_route_changes_and_missing_routes(spark, ref, data_root):
    folder, cat, resolved, _ = ref
    stored = duckdb.sql(f"SELECT path, content FROM '{folder}/feed_archives.parquet'").fetchall()
    routes = _routes(stored)
    far = dt.date.max
    by_series = collections.defaultdict(list)
    for (s, f) in resolved:
        pub, b, e = cat[(s, f)]
        by_series[s].append((pub is None, pub or far, b, e, f))
    want = set()
    for s, rows in by_series.items():
        rows.sort()
        for prev, cur in zip(rows, rows[1:]):
            a, b = routes.get((s, prev[4]), set()), routes.get((s, cur[4]), set())
            want |= {(s, cur[4], r, "added") for r in b - a} | {(s, cur[4], r, "removed") for r in a - b}
    got = {tuple(r) for r in jobs.route_changes_between_versions(spark, folder).collect()}
    assert got == want

    old = day_choice([(s, f, rb, re_) for (s, f), (rb, re_, _) in resolved.items()])
    facts = apc_jobs.clean(spark, folder).select("agency", "transit_date", "route_id").collect()
    missing = collections.Counter()
    for r in facts:
        f = old.get((r.agency, r.transit_date))
        if f is not None and str(r.route_id) not in routes.get((r.agency, f), set()):
            missing[(r.agency, f, r.route_id)] += 1
    got = {(r.agency, r.gtfs_file, r.route_id): r.records
           for r in apc_jobs.ridership_routes_missing_from_feed(spark, folder).collect()}
    assert got == dict(missing)


def running_days(folder):
    """{(series, file, service): days on which it runs} of every archive that opens."""
    stored = duckdb.sql(f"SELECT path, content FROM '{folder}/feed_archives.parquet'").fetchall()
    want = {}
    for path, content in stored:
        if not content:
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            names = zf.namelist()
            cal = csv_rows(zf.read("calendar.txt")) if "calendar.txt" in names else []
            exc = csv_rows(zf.read("calendar_dates.txt")) if "calendar_dates.txt" in names else []
        except Exception:
            continue
        key = (path.split("/")[-2], path.split("/")[-1])
        active = collections.defaultdict(set)
        days = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
        for r in cal:
            lo, hi = compact_day(r.get("start_date")), compact_day(r.get("end_date"))
            if lo is None or hi is None:
                continue
            d = lo
            while d <= hi:
                if r.get(days[d.weekday()]) == "1":
                    active[r["service_id"]].add(d)
                d += ONE
        for r in exc:
            d = compact_day(r.get("date"))
            if d is not None and r.get("exception_type") == "1":
                active[r["service_id"]].add(d)
        for r in exc:
            d = compact_day(r.get("date"))
            if d is not None and r.get("exception_type") == "2":
                active[r["service_id"]].discard(d)
        want.update({(*key, sid): days for sid, days in active.items() if days})
    return want


def test_service_days_by_version(spark, ref):
    folder, _, _, _ = ref
    want = {key: (len(days), min(days), max(days)) for key, days in running_days(folder).items()}
    got = {(r.series_id, r.gtfs_file, r.service_id): (r.days, r.first_day, r.last_day)
           for r in jobs.service_days_by_version(spark, folder).collect()}
    assert got == want


def test_observed_and_planned_service(spark, ref):
    folder, cat, resolved, _ = ref
    trips = {(a, d): n for a, d, n in duckdb.sql(
        f"SELECT agency, transit_date, count(DISTINCT trip_id) FROM '{folder}/apc_events.parquet' GROUP BY ALL").fetchall()}
    observed, planning = collections.defaultdict(list), collections.defaultdict(set)
    for agency, day in trips:
        observed[agency].append(day)
    for (series, file, _), days in running_days(folder).items():
        if (series, file) in cat and series in observed:
            for day in days:
                if min(observed[series]) <= day <= max(observed[series]):
                    planning[series, day].add(file)
    in_force = day_choice([(s, f, rb, re_) for (s, f), (rb, re_, _) in resolved.items()])
    want = {}
    for key in trips.keys() | planning.keys():
        file, plans = in_force.get(key), planning.get(key, set())
        status = "both" if key in trips and plans else "observed_only" if key in trips else "planned_only"
        want[key] = (trips.get(key, 0), len(plans), file, None if file is None else file in plans, status)
    got = {(r.agency, r.transit_date): (r.trips, r.planning_versions, r.gtfs_file, r.in_force_plans, r.status)
           for r in apc_jobs.observed_vs_planned_service(spark, folder).collect()}
    assert got == want


def test_stop_boardings_by_feed_version(spark, ref):
    folder, cat, resolved, _ = ref
    old = day_choice([(s, f, rb, re_) for (s, f), (rb, re_, _) in resolved.items()])
    acc = {}
    for r in apc_jobs.clean(spark, folder).select("agency", "transit_date", "trip_id", "stop_id", "ons", "offs").collect():
        f = old.get((r.agency, r.transit_date))
        if f is None:
            continue
        a = acc.setdefault((r.agency, f, r.stop_id.strip() if r.stop_id is not None else None), [0, 0, set(), set()])
        a[0] += r.ons or 0
        a[1] += r.offs or 0
        a[2].add(r.transit_date)
        a[3].add((r.transit_date, r.trip_id))
    want = {k: (v[0], v[1], len(v[2]), len(v[3])) for k, v in acc.items()}
    got = {(r.agency, r.gtfs_file, r.stop): (r.boardings, r.alightings, r.service_days, r.trips)
           for r in apc_jobs.stop_boardings_by_feed_version(spark, folder).collect()}
    assert got == want


def test_agency_summary(spark, ref):
    folder, cat, resolved, _ = ref
    stored = duckdb.sql(f"SELECT path, content FROM '{folder}/feed_archives.parquet'").fetchall()
    _, rejects = brute_catalog(stored)
    sources = duckdb.sql(f"SELECT company, weather_station FROM '{folder}/feed_sources.parquet'").fetchall()
    raw = dict(duckdb.sql(f"SELECT agency, count(*) FROM '{folder}/apc_events.parquet' GROUP BY agency").fetchall())
    clean = apc_jobs.clean(spark, folder).select("agency", "transit_date").collect()
    clean_rows = collections.Counter(r.agency for r in clean)
    old = day_choice([(s, f, rb, re_) for (s, f), (rb, re_, _) in resolved.items()])
    days = collections.defaultdict(set)
    for r in clean:
        days[r.agency].add(r.transit_date)
    want = {}
    for company, station in sources:
        want[company] = (raw.get(company, 0), clean_rows.get(company, 0),
                         sum(1 for s, _ in cat if s == company), sum(1 for s, _ in rejects if s == company),
                         sum(1 for d in days[company] if (company, d) not in old), station is not None)
    got = {r.company: (r.raw_rows, r.clean_rows, r.versions, r.rejected, r.uncovered_days, r.has_station)
           for r in study.agency_ridership_summary(spark, folder).collect()}
    assert got == want
