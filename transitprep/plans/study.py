"""The study's entry run and the per-agency health summary across all inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitprep import tables
from transitprep.functions.dates import strip_space
from transitprep.io import write_table
from transitprep.operators import feeds as feed_ops
from transitprep.operators import ridership as apc_ops
from transitprep.operators import weather as weather_ops
from transitprep.plans import feeds as feed_plans
from transitprep.plans import links as link_plans
from transitprep.plans import weather as weather_plans
from transitprep.session import output_dir, shared_dir


def agency_ridership_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per agency: raw and clean records, catalogued and refused versions, uncovered days, station link."""
    sources = tables.load(spark, data_dir, "feed_sources")
    apc = tables.load(spark, data_dir, "apc_events")
    clean = apc_ops.complete_trips(apc)
    # Catalogue and quarantine counts both read the archive summary; checkpoint it so archives are unpacked once.
    shared_dir(spark)
    summary = feed_plans.service_summary(spark, data_dir).checkpoint()
    cat = feed_ops.catalog_from_summary(summary)
    resolved = feed_ops.oldest_first_resolved(feed_ops.oldest_first_raw(cat))
    labelled = feed_ops.attach_version(clean.select("agency", "transit_date"),
                                       feed_ops.oldest_first_days(resolved, feed_ops.date_bounds(apc)))
    uncovered = (labelled.groupBy("agency", "transit_date")
                 .agg(F.count_if(F.col("gtfs_file").isNotNull()).alias("_matched"))
                 .where(F.col("_matched") == 0)
                 .groupBy(F.col("agency").alias("company")).agg(F.count(F.lit(1)).alias("uncovered_days")))
    counts = [
        apc.groupBy(F.col("agency").alias("company")).agg(F.count(F.lit(1)).alias("raw_rows")),
        clean.groupBy(F.col("agency").alias("company")).agg(F.count(F.lit(1)).alias("clean_rows")),
        cat.groupBy(F.col("series_id").alias("company")).agg(F.count(F.lit(1)).alias("versions")),
        feed_ops.rejects_from_summary(summary).groupBy(F.col("series_id").alias("company"))
        .agg(F.count(F.lit(1)).alias("rejected")),
        uncovered,
    ]
    out = sources.select("company", F.col("weather_station").isNotNull().alias("has_station"))
    for c in counts:
        out = out.join(c, "company", "left")
    names = ["raw_rows", "clean_rows", "versions", "rejected", "uncovered_days"]
    return out.select("company", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names], "has_station")


def prepare_study_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the study's inputs in one run; report each output's row count.

    Writes the weather series with its CSV exports and response quarantine,
    the download manifest, the raw and resolved oldest-first timelines with the
    catalogue and archive quarantine, and clean ridership partitioned by day
    and route.  Each run writes to a folder of its own, so a rerun after a
    failure starts afresh and never mixes with partial results.
    """
    out = output_dir(spark, "prepare_study_inputs")
    counts = []

    parsed = weather_plans.parsed_responses(spark, data_dir)
    write_table(parsed.where(F.col("reason").isNotNull()).select("response_id", "location_id", "start_date", "reason"),
                f"{out}/weather_response_quarantine")
    write_table(weather_ops.request_rejects(weather_plans.requests(spark, data_dir)), f"{out}/weather_request_quarantine")
    months = weather_plans.months(spark, data_dir)
    chosen = weather_ops.chosen_month_responses(parsed)
    series = write_table(weather_ops.history(months, chosen).select(*weather_ops.HISTORY_COLUMNS),
                         f"{out}/weather_history")
    names = write_table(weather_ops.export_names(months, chosen, series), f"{out}/weather_exports")
    weather_plans.write_exports(series, names, f"{out}/weather_csv")
    counts.append(("weather_history", series.count()))

    manifest = write_table(link_plans.manifest(spark, data_dir), f"{out}/download_manifest")
    counts.append(("build_download_manifest", manifest.count()))

    cat, _ = feed_plans.build_catalog(spark, data_dir, f"{out}/feeds")
    raw = write_table(feed_ops.oldest_first_raw(cat), f"{out}/feeds/timeline_oldest_first_raw")
    resolved = write_table(feed_ops.oldest_first_resolved(raw), f"{out}/feeds/timeline_oldest_first")
    counts.append(("feed_timeline_oldest_first_raw", raw.count()))
    counts.append(("feed_timeline_oldest_first", resolved.count()))

    apc = tables.load(spark, data_dir, "apc_events")
    _, failed = apc_ops.validate(apc)
    write_table(failed, f"{out}/apc_quarantine")
    clean = apc_ops.complete_trips(apc)
    apc_ops.write_partitioned(clean, f"{out}/clean_ridership", only_present=False)
    counts.append(("clean_ridership", apc_ops.read_partitioned(spark, f"{out}/clean_ridership", schema=clean.schema).count()))

    return spark.createDataFrame(counts, "output_name string, rows long")


STUDY_COLUMNS = ["agency", "transit_date", "trip_id", "route_id", "direction_id", "stops", "boardings", "max_load", "first_arrival",
                 "last_departure", "gtfs_file", "in_service_span", "route_long_name", "obs_time_gmt", "tempf", "precip", "wx_phrase"]


def build_study_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The study's merged table: every clean trip with the schedule version and route name in force and the weather at its start.

    Each lookup finds one row at most, so no trip is lost or doubled.  Trips are
    aggregated first; versions, names and reports are joined to those, never to
    single records.  The table is stored by year, month, day and route at
    ``store``, where a later run replaces the days and routes that it holds.
    """
    apc = tables.load(spark, data_dir, "apc_events")
    trips = apc_ops.trip_profile(apc_ops.complete_trips(apc), F.min("direction_id").alias("direction_id"))
    catalog, routes = feed_plans.catalog_and_routes(spark, data_dir)
    timeline = feed_ops.oldest_first_resolved(feed_ops.oldest_first_raw(catalog))
    labelled = feed_ops.attach_version(trips, feed_ops.oldest_first_days(timeline, feed_ops.date_bounds(apc)))
    names = (routes.where(F.col("route_long_name") != "").groupBy(F.col("series_id").alias("agency"), "gtfs_file", strip_space("route_id").alias("_route"))
             .agg(F.min("route_long_name").alias("route_long_name")))
    named = labelled.withColumn("_route", F.col("route_id").cast("string")).join(names, ["agency", "gtfs_file", "_route"], "left")
    merged = weather_plans.attach_weather(named, tables.load(spark, data_dir, "feed_sources"), weather_plans.observations(spark, data_dir))
    path = store or f"{output_dir(spark, 'build_study_table')}/trips"
    day = F.col("transit_date")
    table = merged.select(*STUDY_COLUMNS, F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"))
    apc_ops.write_partitioned(table, path, only_present=store is not None)
    return apc_ops.read_partitioned(spark, path, schema=table.schema).select(*STUDY_COLUMNS)
