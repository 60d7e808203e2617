"""Jobs over stored schedule archives: catalogue, timelines and their diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitprep import tables
from transitprep.functions.dates import compact_date
from transitprep.io import write_table
from transitprep.operators import feeds as ops
from transitprep.operators.feed_checks import CHECKED_MEMBERS, content_problems
from transitprep.session import output_dir, shared_dir
from transitprep.sources.archives import member_table, scan_feed_archive_files, unpack_members, with_archive_keys

CALENDAR_COLUMNS = ["service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday",
                    "sunday", "start_date", "end_date"]
CALENDAR_DATES_COLUMNS = ["service_id", "date", "exception_type"]
ROUTES_COLUMNS = ["route_id", "route_short_name", "route_long_name", "route_type"]


def archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored archives with their series (folder) and file name."""
    return with_archive_keys(tables.load(spark, data_dir, "feed_archives"))


def service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored archive with its service span and refusal reason."""
    return ops.archive_service_summary(unpack_members(archives(spark, data_dir), ops.SERVICE_MEMBERS))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of readable archives as a lazy DataFrame (not stored)."""
    return ops.catalog_from_summary(service_summary(spark, data_dir))


def build_catalog(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Unpack every archive once, then write the catalogue and the quarantine of refused archives."""
    return write_catalog(archives(spark, data_dir), out)


def write_catalog(stored: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """The same for any archives with (series_id, gtfs_file, content)."""
    summary = write_table(ops.archive_service_summary(unpack_members(stored, ops.SERVICE_MEMBERS)), f"{out}/archive_summary")
    cat = write_table(ops.catalog_from_summary(summary), f"{out}/catalog")
    rejects = write_table(ops.rejects_from_summary(summary), f"{out}/rejects")
    return cat, rejects


def feed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per readable archive: series, file, publication date and service span; written with its quarantine."""
    cat, _ = build_catalog(spark, data_dir, output_dir(spark, "feed_catalog"))
    return cat


def catalog_folder(spark: SparkSession, folder: str, manifest: DataFrame, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Catalogue and quarantine of the zip files below ``folder``, held against the download manifest.

    A file scan passes over files without bytes, which failed downloads leave.
    So every manifest entry that the scan lacks is quarantined as
    ``missing_or_empty``.
    """
    out = out or output_dir(spark, "catalog_folder")
    scanned = with_archive_keys(scan_feed_archive_files(spark, folder))
    cat, unreadable = write_catalog(scanned, out)
    absent = (manifest.select("series_id", "gtfs_file").join(scanned.select("series_id", "gtfs_file"), ["series_id", "gtfs_file"], "left_anti")
              .select("series_id", "gtfs_file", F.lit("missing_or_empty").alias("reason"), F.lit(0).cast("long").alias("length")))
    return cat, write_table(unreadable.unionByName(absent), f"{out}/quarantine")


def feed_catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives refused by the catalogue with the first reason that applies; written with the catalogue."""
    _, rejects = build_catalog(spark, data_dir, output_dir(spark, "feed_catalog_rejects"))
    return rejects


def build_oldest_first(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the catalogue, quarantine and raw and resolved oldest-first timelines below ``out``."""
    cat, _ = build_catalog(spark, data_dir, out)
    return write_oldest_first(cat, out)


def write_oldest_first(cat: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the raw and resolved oldest-first timelines of a catalogue below ``out``."""
    raw = write_table(ops.oldest_first_raw(cat), f"{out}/timeline_oldest_first_raw")
    resolved = write_table(ops.oldest_first_resolved(raw), f"{out}/timeline_oldest_first")
    return raw, resolved


def build_newest_first(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the catalogue, quarantine and raw and resolved newest-first timelines below ``out``."""
    cat, _ = build_catalog(spark, data_dir, out)
    raw = write_table(ops.newest_first_raw(cat), f"{out}/timeline_newest_first_raw")
    resolved = write_table(ops.newest_first_resolved(cat), f"{out}/timeline_newest_first")
    return raw, resolved


def feed_timeline_oldest_first_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued version with its oldest-first window, before pruning; written as a table."""
    out = output_dir(spark, "feed_timeline_oldest_first_raw")
    cat, _ = build_catalog(spark, data_dir, out)
    return write_table(ops.oldest_first_raw(cat), f"{out}/timeline_oldest_first_raw")


def feed_timeline_oldest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved oldest-first timeline: which version is in force from when to when, with gaps."""
    return build_oldest_first(spark, data_dir, output_dir(spark, "feed_timeline_oldest_first"))[1]


def feed_timeline_newest_first_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued version with its newest-first end, before pruning; written as a table."""
    out = output_dir(spark, "feed_timeline_newest_first_raw")
    cat, _ = build_catalog(spark, data_dir, out)
    return write_table(ops.newest_first_raw(cat), f"{out}/timeline_newest_first_raw")


def feed_timeline_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved newest-first timeline: newest versions win, contained older ones are dropped."""
    return build_newest_first(spark, data_dir, output_dir(spark, "feed_timeline_newest_first"))[1]


# ----------------------------------------------------------------- in-memory views for analyses

def resolved_oldest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved oldest-first timeline as a lazy DataFrame."""
    return ops.oldest_first_resolved(ops.oldest_first_raw(catalog(spark, data_dir)))


def resolved_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved newest-first timeline as a lazy DataFrame."""
    return ops.newest_first_resolved(catalog(spark, data_dir))


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days between kept oldest-first versions when no version was declared in service."""
    return ops.coverage_gaps(resolved_oldest(spark, data_dir))


def inverted_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved oldest-first versions whose window ends before it begins."""
    return ops.inverted_windows(resolved_oldest(spark, data_dir))


def overlapping_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of resolved oldest-first windows of one agency that share days, with the shared count."""
    return ops.overlapping_windows(resolved_oldest(spark, data_dir))


def superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions the newest-first rule drops, with each newer version that contains them."""
    return ops.superseded_pairs(ops.dedupe_spans_keep_newest(catalog(spark, data_dir)))


def feed_version_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions published per agency and year, distinct spans and mean span length."""
    return ops.version_churn(catalog(spark, data_dir))


def resolution_disagreement_days(spark: SparkSession, data_dir: str) -> DataFrame:
    # Both rules read the catalogue; checkpointing it unpacks the archives once and cuts the lineage.
    """Days on which the oldest-first and newest-first rules pick different versions."""
    shared_dir(spark)
    cat = catalog(spark, data_dir).checkpoint()
    old = ops.oldest_first_days(ops.oldest_first_resolved(ops.oldest_first_raw(cat)))
    new = ops.newest_first_days(ops.newest_first_resolved(cat))
    return ops.resolution_disagreement(old, new)


# ----------------------------------------------------------------- member tables

def _unpacked(spark: SparkSession, data_dir: str, member: str, columns: list[str]) -> DataFrame:
    return member_table(unpack_members(archives(spark, data_dir), {member: columns}), member, columns)


def _int(col: str):
    return F.col(col).try_cast("int").alias(col)


def unpack_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of calendar.txt in every archive that opens, typed."""
    rows = _unpacked(spark, data_dir, ops.CALENDAR, CALENDAR_COLUMNS)
    return rows.select("series_id", "gtfs_file", "service_id",
                       *[_int(d) for d in CALENDAR_COLUMNS[1:8]],
                       compact_date("start_date").alias("start_date"), compact_date("end_date").alias("end_date"))


def unpack_calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of calendar_dates.txt in every archive that opens, typed."""
    rows = _unpacked(spark, data_dir, ops.CALENDAR_DATES, CALENDAR_DATES_COLUMNS)
    return rows.select("series_id", "gtfs_file", "service_id", compact_date("date").alias("date"),
                       _int("exception_type"))


def _typed_routes(rows: DataFrame) -> DataFrame:
    return rows.select("series_id", "gtfs_file", "route_id", "route_short_name", "route_long_name",
                       _int("route_type"))


def unpack_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of routes.txt in every archive that opens, to know which routes a version carries."""
    return _typed_routes(_unpacked(spark, data_dir, "routes.txt", ROUTES_COLUMNS))


def catalog_and_routes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Catalogue and routes.txt rows from one checkpointed pass over the archives.

    A routes member that cannot be read does not affect the catalogue: only the
    archive status and the calendar members feed the service summary.
    """
    shared_dir(spark)
    unpacked = unpack_members(archives(spark, data_dir),
                              {**ops.SERVICE_MEMBERS, "routes.txt": ROUTES_COLUMNS}).checkpoint()
    service = unpacked.where(F.col("member").isNull() | F.col("member").isin(ops.CALENDAR, ops.CALENDAR_DATES))
    cat = ops.catalog_from_summary(ops.archive_service_summary(service))
    return cat, _typed_routes(member_table(unpacked, "routes.txt", ROUTES_COLUMNS))


def route_changes_between_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes added or removed between consecutive resolved oldest-first versions."""
    cat, routes = catalog_and_routes(spark, data_dir)
    return ops.route_changes(ops.oldest_first_resolved(ops.oldest_first_raw(cat)), routes)


def service_days_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each service of each schedule version runs: weekly pattern within the calendar span, plus added
    and minus removed exception dates.

    One row per (series_id, gtfs_file, service_id) with at least one active
    day: ``days`` active, ``first_day`` and ``last_day``.  Rows with an
    unparsable date are ignored.
    """
    shared_dir(spark)
    # Both members come from one pass over the archives; the checkpoint lets the two branches share it.
    both = unpack_members(archives(spark, data_dir), {ops.CALENDAR: CALENDAR_COLUMNS,
                                                      ops.CALENDAR_DATES: CALENDAR_DATES_COLUMNS}).checkpoint()
    cal = member_table(both, ops.CALENDAR, CALENDAR_COLUMNS)
    exc = member_table(both, ops.CALENDAR_DATES, CALENDAR_DATES_COLUMNS)
    active = ops.service_days(cal, exc)
    return (active.groupBy("series_id", "gtfs_file", "service_id")
            .agg(F.count(F.lit(1)).alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")))


def catalog_and_service_days(spark: SparkSession, data_dir: str, bounds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalogue, and the days within ``bounds`` on which services of catalogued versions run, from one pass."""
    shared_dir(spark)
    # The columns that the catalogue reads come first.
    calendar, dates = ["start_date", "end_date", "service_id", *ops.WEEKDAYS], ["date", "service_id", "exception_type"]
    unpacked = unpack_members(archives(spark, data_dir), {ops.CALENDAR: calendar, ops.CALENDAR_DATES: dates}).checkpoint()
    cat = ops.catalog_from_summary(ops.archive_service_summary(unpacked))
    running = ops.service_days(member_table(unpacked, ops.CALENDAR, calendar),
                               member_table(unpacked, ops.CALENDAR_DATES, dates), bounds)
    return cat, running.join(cat.select("series_id", "gtfs_file"), ["series_id", "gtfs_file"], "left_semi")


def validate_feed_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is wrong in the lines of every stored archive that opens: missing members, empty or repeated keys,
    bad values and reversed dates, with the number of lines concerned."""
    return content_problems(unpack_members(archives(spark, data_dir), CHECKED_MEMBERS))
