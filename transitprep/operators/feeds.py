"""Schedule versions: catalogue, validity timelines and date lookup.

An agency (``series_id``) publishes schedule versions over time.  Each version
declares a service span (``begin_date`` to ``end_date``) and carries a
publication date in its file name.  Two rules decide which version is in force
when spans overlap:

* oldest-first walks versions in publication order; a version is in force from
  the later of its publication and its first service day until the day before
  the next version takes over;
* newest-first walks versions newest first, drops versions fully contained in
  a newer one, and lets each run until the day before the next newer one
  begins.

Every step is a window or a join keyed by ``series_id``; series never affect
each other.  Containment and overlap tests join on (series, month) buckets, so
the work per bucket is bounded by the versions active in one month rather than
by the whole history of the largest agency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitprep.functions.dates import compact_date, strip_space, version_name_date
from transitprep.sources.archives import ARCHIVE, MEMBER, ROW

CALENDAR = "calendar.txt"
CALENDAR_DATES = "calendar_dates.txt"
SERVICE_MEMBERS = {CALENDAR: ["start_date", "end_date"], CALENDAR_DATES: ["date"]}

CATALOG_COLUMNS = ["series_id", "gtfs_file", "gtfs_file_date", "begin_date", "end_date"]


# --------------------------------------------------------------------------- catalogue

def archive_service_summary(unpacked: DataFrame) -> DataFrame:
    """One row per archive: service span, byte size and the reason it is refused (NULL when readable).

    ``unpacked`` is ``unpack_members(archives, SERVICE_MEMBERS)``.  Reasons, first
    that applies: ``empty``, ``unreadable``, ``no_service``, ``bad_date``.
    """
    kind, member = F.col("kind"), F.col("member")
    is_row = kind == ROW
    is_cal = is_row & (member == CALENDAR)
    is_dates = is_row & (member == CALENDAR_DATES)
    f0, f1 = F.trim(F.col("fields")[0]), F.trim(F.col("fields")[1])
    start_d, end_d, day_d = compact_date(f0), compact_date(f1), compact_date(f0)
    bad = (is_cal & (start_d.isNull() | end_d.isNull())) | (is_dates & day_d.isNull())
    first = F.when(is_cal, start_d).when(is_dates, day_d)
    last = F.when(is_cal, end_d).when(is_dates, day_d)
    summary = (unpacked.groupBy("series_id", "gtfs_file").agg(
        F.max(F.when(kind == ARCHIVE, F.col("status"))).alias("archive_status"),
        F.max(F.when(kind == ARCHIVE, F.col("size"))).alias("length"),
        F.bool_or(F.coalesce((kind == MEMBER) & (F.col("status") == "unreadable"), F.lit(False))).alias("member_unreadable"),
        F.count_if(kind == MEMBER).alias("members"),
        F.count_if(is_row).alias("data_lines"),
        F.bool_or(F.coalesce(bad, F.lit(False))).alias("bad_dates"),
        F.min(first).alias("begin_date"),
        F.max(last).alias("end_date"),
    ))
    reason = (F.when(F.col("archive_status") == "empty", F.lit("empty"))
              .when((F.col("archive_status") == "unreadable") | F.col("member_unreadable"), F.lit("unreadable"))
              .when((F.col("members") == 0) | (F.col("data_lines") == 0), F.lit("no_service"))
              .when(F.col("bad_dates"), F.lit("bad_date")))
    return summary.withColumn("reason", reason)


def catalog_from_summary(summary: DataFrame) -> DataFrame:
    """Readable archives: series, file, publication date from the name, service span."""
    return (summary.where(F.col("reason").isNull())
            .select("series_id", "gtfs_file", version_name_date("gtfs_file").alias("gtfs_file_date"),
                    "begin_date", "end_date"))


def rejects_from_summary(summary: DataFrame) -> DataFrame:
    """Refused archives with the first reason that applies and their byte count."""
    return (summary.where(F.col("reason").isNotNull())
            .select("series_id", "gtfs_file", "reason", F.col("length").cast("long").alias("length")))


# --------------------------------------------------------------------------- orders

def oldest_first_order() -> list[Column]:
    """Publication date, begin, end, file; ascending, NULL last."""
    return [F.col(c).asc_nulls_last() for c in ("gtfs_file_date", "begin_date", "end_date", "gtfs_file")]


def newest_first_order() -> list[Column]:
    """Publication date descending with NULL last, then file descending."""
    return [F.col("gtfs_file_date").desc_nulls_last(), F.col("gtfs_file").desc_nulls_last()]


def _by_series(order: list[Column]):
    return Window.partitionBy("series_id").orderBy(*order)


# --------------------------------------------------------------------------- oldest first

def effective_windows_forward(catalog: DataFrame) -> DataFrame:
    """Oldest-first windows: ``real_begin_date`` is the later of publication and first service day;
    ``real_end_date`` the day before the next version's ``real_begin_date`` (its own ``end_date`` on the last).

    Neither bound is capped, so a window can be inverted.
    """
    w = _by_series(oldest_first_order())
    return (catalog.withColumn("real_begin_date", F.greatest("gtfs_file_date", "begin_date"))
            .withColumn("real_end_date",
                        F.coalesce(F.date_sub(F.lead("real_begin_date").over(w), 1), F.col("end_date"))))


def gap_to_next(df: DataFrame) -> DataFrame:
    """``gap``: the next version's ``begin_date`` minus this ``end_date`` in days, NULL on the last."""
    w = _by_series(oldest_first_order())
    return df.withColumn("gap", F.datediff(F.lead("begin_date").over(w), F.col("end_date")))


def drop_empty_windows(df: DataFrame) -> DataFrame:
    """Keep versions whose first service day is strictly before their effective end."""
    return df.where(F.col("begin_date") < F.col("real_end_date"))


def dedupe_windows_keep_last(df: DataFrame) -> DataFrame:
    """Among versions equal in (begin, end, real end), keep the last in oldest-first order."""
    last_first = Window.partitionBy("series_id", "begin_date", "end_date", "real_end_date").orderBy(
        F.col("gtfs_file_date").desc_nulls_first(), F.col("gtfs_file").desc_nulls_first())
    return df.withColumn("_rn", F.row_number().over(last_first)).where(F.col("_rn") == 1).drop("_rn")


def oldest_first_raw(catalog: DataFrame) -> DataFrame:
    """Every version with its oldest-first effective window and the gap to the next version."""
    return (gap_to_next(effective_windows_forward(catalog.select(*CATALOG_COLUMNS)))
            .select(*CATALOG_COLUMNS, "real_begin_date", "real_end_date", "gap"))


def oldest_first_resolved(raw: DataFrame) -> DataFrame:
    """Prune and deduplicate the raw oldest-first timeline, then recompute gaps over the survivors.

    Windows are not recomputed, so they may still overlap or be inverted.
    """
    return (gap_to_next(dedupe_windows_keep_last(drop_empty_windows(raw)))
            .select("series_id", "gtfs_file", "begin_date", "end_date", "real_begin_date", "real_end_date", "gap"))


def resolve_oldest_first(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(raw, resolved) oldest-first timelines of a catalogue."""
    raw = oldest_first_raw(catalog)
    return raw, oldest_first_resolved(raw)


# --------------------------------------------------------------------------- newest first

def effective_windows_backward(df: DataFrame) -> DataFrame:
    """``real_end_date``: the day before the next newer version begins; the newest keeps its own ``end_date``."""
    w = _by_series(newest_first_order())
    return df.withColumn("real_end_date", F.coalesce(F.date_sub(F.lag("begin_date").over(w), 1), F.col("end_date")))


def gap_to_declared_end(df: DataFrame) -> DataFrame:
    """``gap``: ``real_end_date`` minus ``end_date`` in days (0 on the newest version)."""
    return df.withColumn("gap", F.datediff("real_end_date", "end_date"))


def newest_first_raw(catalog: DataFrame) -> DataFrame:
    """Every version with its newest-first end: the day before the next newer version begins."""
    return (gap_to_declared_end(effective_windows_backward(catalog.select(*CATALOG_COLUMNS)))
            .select(*CATALOG_COLUMNS, "real_end_date", "gap"))


def dedupe_spans_keep_newest(catalog: DataFrame) -> DataFrame:
    """Among versions of a series with equal (begin, end), keep the first in newest-first order."""
    w = Window.partitionBy("series_id", "begin_date", "end_date").orderBy(*newest_first_order())
    return (catalog.select(*CATALOG_COLUMNS).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def _months(start: str, end: str) -> Column:
    """Month starts touched by [start, end]; empty when start > end."""
    return F.when(F.col(start) <= F.col(end),
                  F.sequence(F.trunc(start, "MM"), F.trunc(end, "MM"), F.expr("INTERVAL 1 MONTH"))
                  ).otherwise(F.array().cast("array<date>"))


def _containment(versions: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
    """Join sides for 'a lies within newer b', bucketed on the month of a's first day.

    A version that ends before it begins can satisfy the comparisons without
    lying in any month of b.  Such rare versions share a bucket per series.
    """
    inverted = F.lit("0001-01-01").cast("date")
    a = versions.select(F.col("series_id"), F.col("gtfs_file").alias("a_file"),
                        F.col("gtfs_file_date").alias("a_date"), F.col("begin_date").alias("a_begin"),
                        F.col("end_date").alias("a_end"), F.when(F.col("begin_date") > F.col("end_date"), inverted)
                        .otherwise(F.trunc("begin_date", "MM")).alias("bucket"))
    b = versions.select(F.col("series_id"), F.col("gtfs_file").alias("b_file"),
                        F.col("gtfs_file_date").alias("b_date"), F.col("begin_date").alias("b_begin"),
                        F.col("end_date").alias("b_end"), F.explode(F.array_append(_months("begin_date", "end_date"), inverted)).alias("bucket"))
    cond = ((a.series_id == b.series_id) & (a.bucket == b.bucket) & (a.a_begin >= b.b_begin)
            & (a.a_end <= b.b_end) & (a.a_date < b.b_date))
    return a, b, cond


def superseded_pairs(deduped: DataFrame) -> DataFrame:
    """(a, b) pairs where newer version b contains a's whole span; NULL dates never compare."""
    a, b, cond = _containment(deduped)
    return (a.join(b, cond, "inner")
            .select(a.series_id, F.col("a_file").alias("gtfs_file"), F.col("b_file").alias("superseded_by")))


def drop_superseded(deduped: DataFrame) -> DataFrame:
    """Remove versions contained in a single newer version (several covering it jointly do not count)."""
    a, b, cond = _containment(deduped)
    kept = a.join(b, cond, "left_anti").select("series_id", "a_file")
    return deduped.join(kept.withColumnRenamed("a_file", "gtfs_file"), ["series_id", "gtfs_file"], "left_semi")


def newest_first_resolved(catalog: DataFrame) -> DataFrame:
    """Deduplicate spans, drop contained versions, then compute newest-first ends and gaps."""
    survivors = drop_superseded(dedupe_spans_keep_newest(catalog))
    return (newest_first_raw(survivors)
            .select("series_id", "gtfs_file", "begin_date", "end_date", "real_end_date", "gap"))


def resolve_newest_first(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(raw, resolved) newest-first timelines of a catalogue."""
    return newest_first_raw(catalog), newest_first_resolved(catalog)


# --------------------------------------------------------------------------- timeline diagnostics

def coverage_gaps(resolved_oldest: DataFrame) -> DataFrame:
    """Holes between kept oldest-first versions: from the day after one ends to the day before the next begins.

    ``gap`` already holds the next kept version's ``begin_date`` minus this
    ``end_date``, so the hole is derived without another window.
    """
    return (resolved_oldest.where(F.col("gap") > 1)
            .select("series_id", F.col("gtfs_file").alias("after_file"),
                    F.date_add("end_date", 1).alias("hole_start"),
                    F.date_sub(F.date_add("end_date", F.col("gap")), 1).alias("hole_end"),
                    (F.col("gap") - 1).cast("int").alias("days")))


def inverted_windows(resolved_oldest: DataFrame) -> DataFrame:
    """Resolved oldest-first versions whose effective window ends before it begins."""
    return (resolved_oldest.where(F.col("real_end_date") < F.col("real_begin_date"))
            .select("series_id", "gtfs_file", "begin_date", "end_date", "real_begin_date", "real_end_date"))


def overlapping_windows(resolved_oldest: DataFrame) -> DataFrame:
    """Unordered pairs of non-inverted oldest-first windows of one series that share a day.

    Windows are bucketed by the months they touch; a pair is reported only in
    the month where its shared stretch starts, so each pair appears once.
    """
    w = (resolved_oldest.where(F.col("real_begin_date") <= F.col("real_end_date"))
         .select("series_id", "gtfs_file", "real_begin_date", "real_end_date",
                 F.explode(_months("real_begin_date", "real_end_date")).alias("bucket")))
    a = w.select("series_id", "bucket", F.col("gtfs_file").alias("file_a"),
                 F.col("real_begin_date").alias("a_begin"), F.col("real_end_date").alias("a_end"))
    b = w.select("series_id", "bucket", F.col("gtfs_file").alias("file_b"),
                 F.col("real_begin_date").alias("b_begin"), F.col("real_end_date").alias("b_end"))
    start = F.greatest("a_begin", "b_begin")
    end = F.least("a_end", "b_end")
    return (a.join(b, ["series_id", "bucket"])
            .where((F.col("file_a") < F.col("file_b")) & (start <= end) & (F.col("bucket") == F.trunc(start, "MM")))
            .select("series_id", "file_a", "file_b", (F.datediff(end, start) + 1).cast("int").alias("overlap_days")))


def version_churn(catalog: DataFrame) -> DataFrame:
    """Versions published per series and year, distinct spans and mean span length."""
    return (catalog.groupBy("series_id", F.year("gtfs_file_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("begin_date", "end_date").alias("distinct_spans"),
                 F.avg(F.datediff("end_date", "begin_date") + 1).cast("double").alias("mean_span_days")))


# --------------------------------------------------------------------------- date lookup

def version_by_day(windows: DataFrame, start: str, end: str, bounds: DataFrame | None = None) -> DataFrame:
    """The version in force on each (series, day): among windows covering the day, latest start, then greatest file.

    ``windows`` has series_id, gtfs_file, begin_date, end_date and the window
    bounds ``start`` and ``end``.  Inverted windows never match.  The result has
    one row per series and covered day, which is bounded by agencies x calendar
    days however large the facts to label are.  ``bounds`` (series_id, lo, hi),
    when given, limits the days to those that can occur in the facts, so a
    version declared to run for decades does not expand into decades of rows;
    the choice on each remaining day is unchanged.
    """
    lo, hi = F.col(start), F.col(end)
    if bounds is not None:
        windows = windows.join(bounds.select("series_id", F.col("lo").alias("_lo"), F.col("hi").alias("_hi")),
                               "series_id")
        lo, hi = F.greatest(lo, F.col("_lo")), F.least(hi, F.col("_hi"))
    days = (windows.where(F.col(start) <= F.col(end)).where(lo <= hi)
            .select("series_id",
                    F.explode(F.sequence(lo, hi)).alias("day"),
                    F.struct(F.col(start).alias("s"), F.col("gtfs_file").alias("f"),
                             F.col("begin_date").alias("b"), F.col("end_date").alias("e")).alias("v")))
    return (days.groupBy("series_id", "day").agg(F.max("v").alias("v"))
            .select("series_id", "day", F.col("v.f").alias("gtfs_file"),
                    F.col("v.b").alias("span_begin"), F.col("v.e").alias("span_end")))


def attach_version(facts: DataFrame, by_day: DataFrame, series_col: str = "agency",
                   date_col: str = "transit_date") -> DataFrame:
    """Label each fact row with the version in force on its date; unmatched rows keep NULL.

    Equi-join on (series, day): one match at most, so the row count is kept.
    ``in_service_span`` says whether the date lies within the version's
    declared service span.
    """
    lookup = by_day.select(F.col("series_id").alias("_sid"), F.col("day").alias("_day"),
                           "gtfs_file", "span_begin", "span_end")
    joined = facts.join(lookup, (F.col(series_col) == F.col("_sid")) & (F.col(date_col) == F.col("_day")), "left")
    in_span = F.when(F.col("gtfs_file").isNotNull(),
                     F.col(date_col).between(F.col("span_begin"), F.col("span_end")))
    return joined.withColumn("in_service_span", in_span).drop("_sid", "_day", "span_begin", "span_end")


def oldest_first_days(resolved_oldest: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Version in force per (series, day) under the oldest-first windows."""
    return version_by_day(resolved_oldest, "real_begin_date", "real_end_date", bounds)


def newest_first_days(resolved_newest: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Version in force per (series, day) under the newest-first windows (begin date to effective end)."""
    return version_by_day(resolved_newest, "begin_date", "real_end_date", bounds)


def date_bounds(facts: DataFrame, series_col: str = "agency", date_col: str = "transit_date") -> DataFrame:
    """(series_id, lo, hi): the first and last date of each series' facts."""
    return facts.groupBy(F.col(series_col).alias("series_id")).agg(F.min(date_col).alias("lo"),
                                                                  F.max(date_col).alias("hi"))


def resolution_disagreement(old_days: DataFrame, new_days: DataFrame) -> DataFrame:
    """Days where the two rules pick different versions (a NULL differs from a file)."""
    o = old_days.select("series_id", "day", F.col("gtfs_file").alias("oldest_file"))
    n = new_days.select("series_id", "day", F.col("gtfs_file").alias("newest_file"))
    return (o.join(n, ["series_id", "day"], "full_outer")
            .where(~F.col("oldest_file").eqNullSafe(F.col("newest_file")))
            .select("series_id", "day", "oldest_file", "newest_file"))


# --------------------------------------------------------------------------- service days

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def service_days(calendar: DataFrame, exceptions: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Days on which each service runs: (series_id, gtfs_file, service_id, day).

    The weekly pattern and the added days count, unless the day is also removed.
    Lines with an unparsable date are ignored.  ``bounds`` (series_id, lo, hi),
    when given, limits the days before they are listed.
    """
    start, end, day = compact_date("start_date"), compact_date("end_date"), compact_date("date")
    calendar = calendar.withColumns({"_lo": start, "_hi": end})
    exceptions = exceptions.withColumns({"day": day, "_kind": F.col("exception_type").try_cast("int")})
    if bounds is not None:
        limits = bounds.select("series_id", "lo", "hi")
        calendar = calendar.join(limits, "series_id").withColumns({"_lo": F.greatest("_lo", "lo"), "_hi": F.least("_hi", "hi")})
        exceptions = exceptions.join(limits, "series_id").where(F.col("day").between(F.col("lo"), F.col("hi")))
    keys = ["series_id", "gtfs_file", "service_id", "day"]
    weekly = (calendar.where(start.isNotNull() & end.isNotNull() & (F.col("_lo") <= F.col("_hi")))
              .withColumn("_flags", F.array(*[F.col(d).try_cast("int") for d in WEEKDAYS]))
              .withColumn("day", F.explode(F.sequence("_lo", "_hi")))
              .where(F.element_at("_flags", F.weekday("day") + 1) == 1).select(*keys, F.lit(False).alias("_removed")))
    single = (exceptions.where(F.col("day").isNotNull() & F.col("_kind").isin(1, 2))
              .select(*keys, (F.col("_kind") == 2).alias("_removed")))
    return weekly.union(single).groupBy(*keys).agg(F.bool_or("_removed").alias("_removed")).where("NOT _removed").drop("_removed")


# --------------------------------------------------------------------------- routes per version

def route_changes(resolved_oldest: DataFrame, routes: DataFrame) -> DataFrame:
    """Routes added or removed between consecutive resolved oldest-first versions of a series."""
    w = _by_series(oldest_first_order())
    # Resolved rows no longer carry the publication date; it is recovered from the name exactly as the catalogue derives it.
    ordered = resolved_oldest.withColumn("gtfs_file_date", version_name_date("gtfs_file"))
    pairs = (ordered.withColumn("prev_file", F.lag("gtfs_file").over(w))
             .where(F.col("prev_file").isNotNull()).select("series_id", "gtfs_file", "prev_file"))
    route_set = routes.select("series_id", "gtfs_file", strip_space("route_id").alias("route_id")).distinct()
    cur = pairs.join(route_set, ["series_id", "gtfs_file"]).select("series_id", "gtfs_file", "route_id")
    prev = (pairs.join(route_set.withColumnRenamed("gtfs_file", "prev_file"), ["series_id", "prev_file"])
            .select("series_id", "gtfs_file", "route_id"))
    added = cur.join(prev, ["series_id", "gtfs_file", "route_id"], "left_anti").withColumn("change", F.lit("added"))
    removed = prev.join(cur, ["series_id", "gtfs_file", "route_id"], "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed)
