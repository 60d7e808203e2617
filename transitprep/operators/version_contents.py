"""What schedule versions hold: differences between two archives, and one continuous schedule made of many."""

from __future__ import annotations

import io
import sys
import zipfile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitprep.functions.dates import strip_space
from transitprep.operators.feeds import CALENDAR, CALENDAR_DATES, WEEKDAYS, archive_service_summary, catalog_from_summary, service_days
from transitprep.sources.archives import member_table, unpack_members

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUTES = "routes.txt"
ROUTE_COLUMNS = ["route_id", "route_short_name", "route_long_name", "route_type"]
# The catalogue reads the first columns of both calendar members.
MEMBERS = {CALENDAR: ["start_date", "end_date", "service_id", *WEEKDAYS], CALENDAR_DATES: ["date", "service_id", "exception_type"], ROUTES: ROUTE_COLUMNS}
MERGED_FILE = "merged.zip"


def version_contents(archives: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Catalogue, running days and route lines of archives with (series_id, gtfs_file, content), from one checkpointed pass."""
    unpacked = unpack_members(archives, MEMBERS).checkpoint()
    catalog = catalog_from_summary(archive_service_summary(unpacked.where(F.col("member").isNull() | (F.col("member") != ROUTES))))

    def named(member: str, key: str) -> DataFrame:
        return member_table(unpacked, member, MEMBERS[member]).withColumn(key, strip_space(key)).where(F.col(key) != "")

    return catalog, service_days(named(CALENDAR, "service_id"), named(CALENDAR_DATES, "service_id")), named(ROUTES, "route_id")


def content_changes(pairs: DataFrame) -> DataFrame:
    """How a downloaded archive differs from the stored one: running days and routes added and removed.

    ``pairs`` holds (series_id, gtfs_file, download_id, stored, downloaded).
    Pairs of equal bytes are passed over unread, as are pairs in which either
    archive can't be catalogued.  Pairs without a difference give no row.
    """
    side = lambda name: F.struct(F.lit(name).alias("side"), F.col(name).alias("content"))
    pair = ["series_id", "gtfs_file", "download_id"]
    # A file name holds no slash, so pair and side can travel in it.
    archives = (pairs.where(~F.col("stored").eqNullSafe(F.col("downloaded"))).select(*pair, F.inline(F.array(side("stored"), side("downloaded"))))
                .select("series_id", F.concat_ws("/", "gtfs_file", "download_id", "side").alias("gtfs_file"), "content"))
    part = lambda i: F.split_part("gtfs_file", F.lit("/"), F.lit(i))

    def of_pair(rows: DataFrame, *columns: Column) -> DataFrame:
        return rows.select("series_id", part(1).alias("gtfs_file"), part(2).cast("long").alias("download_id"), part(3).alias("side"), *columns)

    catalog, running, routes = version_contents(archives)
    end_of = lambda name: F.max(F.when(F.col("side") == name, F.col("end_date")))
    spans = (of_pair(catalog, F.col("end_date")).groupBy(*pair).agg(end_of("stored").alias("stored_end_date"), end_of("downloaded").alias("new_end_date"))
             .where("stored_end_date IS NOT NULL AND new_end_date IS NOT NULL"))
    items = of_pair(running, F.col("service_id").alias("id"), "day").unionByName(of_pair(routes, F.col("route_id").alias("id"), F.lit(None).cast("date").alias("day")))
    sides = items.groupBy(*pair, "id", "day").agg(F.bool_or(F.col("side") == "stored").alias("old"), F.bool_or(F.col("side") == "downloaded").alias("new"))
    is_day, added, removed = F.col("day").isNotNull(), ~F.col("old"), ~F.col("new")
    counts = sides.where("old <> new").groupBy(*pair).agg(
        F.count_if(is_day & added).alias("days_added"), F.count_if(is_day & removed).alias("days_removed"),
        F.count_if(~is_day & added).alias("routes_added"), F.count_if(~is_day & removed).alias("routes_removed"))
    return spans.join(counts, pair).select(*pair, "stored_end_date", "new_end_date", "days_added", "days_removed", "routes_added", "routes_removed")


def merged_services(in_force: DataFrame, running: DataFrame) -> DataFrame:
    """For every day the services that run under the version in force, with an id of their own in the merged schedule.

    ``in_force`` has (series_id, day, gtfs_file) and ``running`` the days of all
    versions' services.
    """
    return (running.join(in_force.select("series_id", "gtfs_file", "day"), ["series_id", "gtfs_file", "day"], "left_semi")
            .select("series_id", F.col("day").alias("date"), "gtfs_file", "service_id", F.concat_ws("/", "gtfs_file", "service_id").alias("merged_id")))


def merged_archives(services: DataFrame, routes: DataFrame) -> DataFrame:
    """One schedule archive per series, laid out like scanned ones (path, modification_time, length, content).

    Services run on exactly the days of ``services``.  Each route is described as
    in the version that is in force last among those that list it.
    """
    last_day = services.groupBy("series_id", "gtfs_file").agg(F.max("date").alias("last_day"))
    newest = (routes.join(last_day, ["series_id", "gtfs_file"]).groupBy("series_id", "route_id")
              .agg(F.max(F.struct("last_day", *ROUTE_COLUMNS[1:])).alias("r")).select("series_id", "route_id", "r.*"))
    quoted = lambda c: F.concat(F.lit('"'), F.replace(F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))
    line = lambda member, *fields: (F.lit(member).alias("member"), F.concat_ws(",", *fields).alias("line"))
    lines = (services.select("series_id", *line(CALENDAR_DATES, quoted("merged_id"), F.date_format("date", "yyyyMMdd"), F.lit("1")))
             .union(newest.select("series_id", *line(ROUTES, *map(quoted, ROUTE_COLUMNS))))
             .union(services.select("series_id").distinct().select("series_id", *line("agency.txt", quoted("series_id"), quoted("series_id")))))
    headers = {"agency.txt": "agency_id,agency_name", ROUTES: ",".join(ROUTE_COLUMNS), CALENDAR_DATES: "service_id,date,exception_type"}

    def zipped(rows: pd.DataFrame) -> pd.DataFrame:
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
            for member, header in headers.items():
                # A fixed time keeps the bytes of an unchanged schedule the same.
                text = "\n".join([header, *sorted(rows.loc[rows["member"] == member, "line"])]) + "\n"
                out.writestr(zipfile.ZipInfo(member), text, zipfile.ZIP_DEFLATED)
        return pd.DataFrame({"path": [f"/{rows['series_id'].iloc[0]}/{MERGED_FILE}"], "content": [archive.getvalue()]})

    return (lines.groupBy("series_id").applyInPandas(zipped, "path string, content binary")
            .select("path", F.current_timestamp().alias("modification_time"), F.length("content").cast("long").alias("length"), "content"))
