"""Checks of the lines inside schedule archives against the rules of the GTFS format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitprep.functions.dates import compact_date, strip_space
from transitprep.operators.feeds import CALENDAR, CALENDAR_DATES, WEEKDAYS
from transitprep.sources.archives import ARCHIVE, MEMBER, ROW

AGENCY, ROUTES = "agency.txt", "routes.txt"
# The columns that the checks read; a member's key comes first.
CHECKED_MEMBERS = {
    AGENCY: [],
    ROUTES: ["route_id"],
    CALENDAR: ["service_id", "start_date", "end_date", *WEEKDAYS],
    CALENDAR_DATES: ["service_id", "date", "exception_type"],
}
LINE_PROBLEMS = ["empty_key", "repeated_key", "bad_value", "reversed_dates"]


def content_problems(unpacked: DataFrame) -> DataFrame:
    """(series_id, gtfs_file, member, problem, lines) of ``unpack_members(archives, CHECKED_MEMBERS)``.

    Lines are counted by key first, which finds repeated keys and spreads the
    lines of a large archive over the tasks; the counts then meet by archive.
    Archives that don't open as a zip are left out: the catalogue refuses them.
    """
    member = F.col("member")
    field = lambda i: strip_space(F.col("fields")[i])
    dates = member == CALENDAR_DATES
    start, end = compact_date(field(1)), compact_date(field(2))
    bad = (F.when(member == CALENDAR, start.isNull() | end.isNull() | ~F.forall(F.slice("fields", 4, len(WEEKDAYS)), _is_flag))
           .when(dates, start.isNull() | ~F.coalesce(field(2).isin("1", "2"), F.lit(False))).otherwise(False))
    key = F.when(dates, F.struct(field(0).alias("id"), field(1).alias("date"))).when(
        F.size("fields") > 0, F.struct(field(0).alias("id"), F.lit("-").alias("date")))
    archive = ["series_id", "gtfs_file"]
    is_line = F.col("kind") == ROW
    by_key = (unpacked.withColumns({"key": F.when(is_line, key), "bad": is_line & bad,
                                    "reversed": is_line & (member == CALENDAR) & F.coalesce(end < start, F.lit(False))})
              .groupBy(*archive, "member", "key")
              .agg(F.count_if(is_line).alias("lines"), F.count_if("bad").alias("bad_value"), F.count_if("reversed").alias("reversed_dates"),
                   F.bool_or((F.col("kind") == MEMBER) & (F.col("status") == "present")).alias("present"),
                   F.bool_or((F.col("kind") == ARCHIVE) & (F.col("status") == "ok")).alias("opens")))
    empty = F.col("key").isNotNull() & (F.coalesce("key.id", F.lit("")).isin("") | F.coalesce("key.date", F.lit("")).isin(""))
    by_member = by_key.groupBy(*archive, "member").agg(
        F.bool_or("present").alias("present"), F.bool_or("opens").alias("opens"),
        F.sum(F.when(empty, F.col("lines"))).alias("empty_key"),
        F.sum(F.when(F.col("key").isNotNull() & ~empty & (F.col("lines") > 1), F.col("lines"))).alias("repeated_key"),
        F.sum("bad_value").alias("bad_value"), F.sum("reversed_dates").alias("reversed_dates"))
    counts = F.struct("member", *LINE_PROBLEMS)
    by_archive = by_member.groupBy(*archive).agg(
        F.bool_or("opens").alias("opens"), F.collect_list(F.when(F.col("present"), F.col("member"))).alias("there"),
        F.collect_list(F.when(member.isNotNull(), counts)).alias("counts")).filter("opens")

    problem = lambda name, what, lines: F.struct(name.alias("member"), F.lit(what).alias("problem"), lines.cast("long").alias("lines"))
    has = lambda name: F.array_contains("there", F.lit(name))
    missing = F.array(F.when(~has(AGENCY), F.lit(AGENCY)), F.when(~has(ROUTES), F.lit(ROUTES)),
                      F.when(~has(CALENDAR) & ~has(CALENDAR_DATES), F.lit(CALENDAR)))
    counted = lambda what: F.transform("counts", lambda c: problem(c["member"], what, c[what]))
    in_lines = [counted(what) for what in LINE_PROBLEMS]
    absent = F.transform(F.array_compact(missing), lambda name: problem(name, "missing_member", F.lit(0)))
    found = by_archive.select(*archive, F.inline(F.concat(absent, F.filter(F.concat(*in_lines), lambda p: p["lines"] > 0))))
    return found.select(*archive, "member", "problem", "lines")


def _is_flag(value):
    return F.coalesce(strip_space(value).isin("0", "1"), F.lit(False))
