"""Plain-Python restatements of the schedule catalogue and both timelines, used by the tests."""

import datetime as dt
import io
import re
import zipfile


def compact_day(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def csv_rows(data):
    text = data.decode("utf-8-sig", errors="replace")
    lines = [ln for ln in text.splitlines() if ln.strip()]
    if not lines:
        return []
    header = [h.strip() for h in lines[0].split(",")]
    out = []
    for ln in lines[1:]:
        fields = [f.strip().strip('"') for f in ln.split(",")]
        out.append(dict(zip(header, fields)))
    return out


def brute_catalog(archives):
    catalog, rejects = {}, {}
    for path, content in archives:
        key = (path.split("/")[-2], path.split("/")[-1])
        if not content:
            rejects[key] = "empty"
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            members = {n: zf.read(n) for n in zf.namelist() if n in ("calendar.txt", "calendar_dates.txt")}
        except Exception:
            rejects[key] = "unreadable"
            continue
        cal = csv_rows(members["calendar.txt"]) if "calendar.txt" in members else []
        dates = csv_rows(members["calendar_dates.txt"]) if "calendar_dates.txt" in members else []
        if not members or not (cal or dates):
            rejects[key] = "no_service"
            continue
        firsts = [compact_day(r.get("start_date")) for r in cal] + [compact_day(r.get("date")) for r in dates]
        lasts = [compact_day(r.get("end_date")) for r in cal] + [compact_day(r.get("date")) for r in dates]
        if any(v is None for v in firsts + lasts):
            rejects[key] = "bad_date"
            continue
        stem = key[1][:-4] if key[1].endswith(".zip") else key[1]
        pub = compact_day(stem[:8]) if re.fullmatch(r"[0-9]{8}(-[0-9]+)*", stem) else None
        catalog[key] = (pub, min(firsts), max(lasts))
    return catalog, rejects


def brute_oldest(catalog):
    raw, resolved = {}, {}
    by_series = {}
    for (s, f), v in catalog.items():
        by_series.setdefault(s, []).append((f, *v))
    far = dt.date.max
    for s, rows in by_series.items():
        rows.sort(key=lambda r: (r[1] is None, r[1] or far, r[2], r[3], r[0]))
        rb = [max(d for d in (r[1], r[2]) if d is not None) for r in rows]
        re_ = [rb[i + 1] - dt.timedelta(days=1) if i + 1 < len(rows) else rows[i][3] for i in range(len(rows))]
        for i, r in enumerate(rows):
            gap = (rows[i + 1][2] - r[3]).days if i + 1 < len(rows) else None
            raw[(s, r[0])] = (rb[i], re_[i], gap)
        kept = [(i, r) for i, r in enumerate(rows) if r[2] < re_[i]]
        last = {}
        for i, r in kept:
            last[(r[2], r[3], re_[i])] = (i, r)
        survivors = sorted(last.values())
        for j, (i, r) in enumerate(survivors):
            gap = (survivors[j + 1][1][2] - r[3]).days if j + 1 < len(survivors) else None
            resolved[(s, r[0])] = (rb[i], re_[i], gap)
    return raw, resolved


def brute_newest(catalog):
    resolved = {}
    by_series = {}
    for (s, f), v in catalog.items():
        by_series.setdefault(s, []).append((f, *v))
    for s, rows in by_series.items():
        rows.sort(key=lambda r: r[0], reverse=True)
        rows.sort(key=lambda r: (r[1] is None, -(r[1].toordinal()) if r[1] else 0))
        seen, deduped = set(), []
        for r in rows:
            if (r[2], r[3]) not in seen:
                seen.add((r[2], r[3]))
                deduped.append(r)
        survivors = [a for a in deduped if not any(
            a[2] >= b[2] and a[3] <= b[3] and a[1] is not None and b[1] is not None and a[1] < b[1]
            for b in deduped)]
        for i, r in enumerate(survivors):
            real_end = survivors[i - 1][2] - dt.timedelta(days=1) if i > 0 else r[3]
            resolved[(s, r[0])] = (real_end, (real_end - r[3]).days)
    return resolved


def brute_newest_deduped(catalog):
    """Catalogue rows left after the newest-first equal-span dedupe, as (series, file, date, begin, end)."""
    by_series = {}
    for (s, f), v in catalog.items():
        by_series.setdefault(s, []).append((f, *v))
    out = []
    for s, rows in by_series.items():
        rows.sort(key=lambda r: r[0], reverse=True)
        rows.sort(key=lambda r: (r[1] is None, -(r[1].toordinal()) if r[1] else 0))
        seen = set()
        for r in rows:
            if (r[2], r[3]) not in seen:
                seen.add((r[2], r[3]))
                out.append((s, *r))
    return out


def day_choice(windows):
    """{(series, day): file} from (series, file, start, end) windows: latest start, then greatest file."""
    best = {}
    for s, f, lo, hi in windows:
        day = lo
        while day <= hi:
            cur = best.get((s, day))
            if cur is None or (lo, f) > cur:
                best[(s, day)] = (lo, f)
            day += dt.timedelta(days=1)
    return {k: v[1] for k, v in best.items()}
