"""Jobs over passenger counts: cleaning, storage, version labels and summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitprep import tables
from transitprep.functions.dates import strip_space
from transitprep.io import write_table
from transitprep.operators import calls as call_ops
from transitprep.operators import feeds as feed_ops
from transitprep.operators import ridership as ops
from transitprep.plans import feeds as feed_plans
from transitprep.session import output_dir

LABELLED_COLUMNS = ["transit_date", "agency", "route_id", "trip_id", "stop_id", "stop_sequence", "ons", "offs",
                    "gtfs_file", "in_service_span"]
RECORDS_PER_TASK = 50_000  # a trip's calls, their windows and its pairs of stops take far more memory than its records


def apc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw passenger-count records."""
    return tables.load(spark, data_dir, "apc_events")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ridership as a lazy DataFrame (not stored)."""
    return ops.complete_trips(apc(spark, data_dir))


def clean_ridership(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Complete passenger-count records, stored by year, month, day and route; returns the whole store.

    Give ``store`` to update an existing one: the days and routes in ``data_dir``
    replace those stored, all others stay.
    """
    path = store or f"{output_dir(spark, 'clean_ridership')}/ridership"
    cleaned = clean(spark, data_dir)
    ops.write_partitioned(cleaned, path, only_present=store is not None)
    return ops.read_partitioned(spark, path, schema=cleaned.schema).select(*ops.APC_COLUMNS, "year", "month", "day")


def ridership_slice(spark: SparkSession, data_dir: str, year: int = 2023, month: int = 9, day: int = 12,
                    route_id: int = 18, store: str | None = None) -> DataFrame:
    """One day and route of the clean ridership stored at ``store``; only that partition is read.

    Without ``store`` the counts of that day are cleaned and stored first.  A
    trip lies within one service day, so no other day can change the result.
    """
    schema = None
    if store is None:
        store = f"{output_dir(spark, 'ridership_slice')}/ridership"
        of_day = apc(spark, data_dir).where(F.col("transit_date") == F.make_date(F.lit(year), F.lit(month), F.lit(day)))
        cleaned = ops.complete_trips(of_day)
        ops.write_partitioned(cleaned, store, only_present=False)
        schema = cleaned.schema
    sliced = ops.read_partitioned(spark, store, year=year, month=month, day=day, route_id=route_id, schema=schema)
    return sliced.select(*ops.APC_COLUMNS, "year", "month", "day")


def with_feed_version(spark: SparkSession, data_dir: str, rule: str = "oldest") -> DataFrame:
    """Clean ridership labelled with the version in force under ``rule`` ('oldest' or 'newest').

    Version days are limited to each agency's service-day range, read from two
    columns of the raw table.
    """
    cleaned = clean(spark, data_dir)
    bounds = feed_ops.date_bounds(apc(spark, data_dir))
    if rule == "oldest":
        by_day = feed_ops.oldest_first_days(feed_plans.resolved_oldest(spark, data_dir), bounds)
    else:
        by_day = feed_ops.newest_first_days(feed_plans.resolved_newest(spark, data_dir), bounds)
    return feed_ops.attach_version(cleaned, by_day)


def ridership_with_feed_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label clean records with the oldest-first version and store them partitioned like clean ridership."""
    labelled = with_feed_version(spark, data_dir, "oldest").select(*LABELLED_COLUMNS)
    path = f"{output_dir(spark, 'ridership_with_feed_version')}/labelled"
    stored = labelled.withColumn("year", F.year("transit_date")).withColumn("month", F.month("transit_date")) \
        .withColumn("day", F.dayofmonth("transit_date"))
    ops.write_partitioned(stored, path, only_present=False)
    return ops.read_partitioned(spark, path, schema=stored.schema).select(*LABELLED_COLUMNS)


def ridership_with_feed_version_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean record labelled with the version in force under the newest-first rule."""
    return with_feed_version(spark, data_dir, "newest").select(*LABELLED_COLUMNS)


def ridership_days_without_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service days with ridership but no version in force, per agency."""
    labelled = with_feed_version(spark, data_dir, "oldest")
    return (labelled.groupBy("agency", "transit_date")
            .agg(F.count_if(F.col("gtfs_file").isNotNull()).alias("_matched"),
                 F.count(F.lit(1)).alias("records"), F.count_distinct("trip_id").alias("trips"))
            .where(F.col("_matched") == 0).drop("_matched"))


def boardings_by_feed_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service days, trips, boardings and out-of-span records per schedule version."""
    labelled = with_feed_version(spark, data_dir, "oldest").where(F.col("gtfs_file").isNotNull())
    per_trip = (labelled.groupBy("agency", "gtfs_file", "transit_date", "trip_id")
                .agg(F.sum("ons").alias("_ons"), F.count_if(~F.col("in_service_span")).alias("_outside")))
    return (per_trip.groupBy("agency", "gtfs_file")
            .agg(F.count_distinct("transit_date").alias("service_days"),
                 F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum("_ons"), F.lit(0)).cast("long").alias("boardings"),
                 F.sum("_outside").cast("long").alias("outside_span")))


def ridership_routes_missing_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes seen in ridership that the version in force does not list."""
    cat, route_rows = feed_plans.catalog_and_routes(spark, data_dir)
    by_day = feed_ops.oldest_first_days(feed_ops.oldest_first_resolved(feed_ops.oldest_first_raw(cat)),
                                        feed_ops.date_bounds(apc(spark, data_dir)))
    labelled = feed_ops.attach_version(clean(spark, data_dir), by_day).where(F.col("gtfs_file").isNotNull())
    routes = (route_rows
              .select(F.col("series_id").alias("agency"), "gtfs_file", strip_space("route_id").alias("_route")).distinct())
    # Counting first leaves one row per version and route to join.
    counted = labelled.groupBy("agency", "gtfs_file", "route_id").agg(F.count(F.lit(1)).alias("records"))
    return (counted.withColumn("_route", F.col("route_id").cast("string"))
            .join(routes, ["agency", "gtfs_file", "_route"], "left_anti").drop("_route"))


def observed_vs_planned_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency and day, whether trips were observed and whether any schedule version planned service.

    Covers each agency's first to last observed day.  Every stored record counts
    as an observation, clean or not.  ``in_force_plans`` says whether the version
    in force (oldest-first) has a running service; NULL without such a version.
    """
    raw = apc(spark, data_dir)
    bounds = feed_ops.date_bounds(raw)
    cat, running = feed_plans.catalog_and_service_days(spark, data_dir, bounds)
    observed = raw.groupBy("agency", "transit_date").agg(F.count_distinct("trip_id").alias("trips"))
    planned = (running.groupBy(F.col("series_id").alias("agency"), F.col("day").alias("transit_date"))
               .agg(F.collect_set("gtfs_file").alias("versions")))
    in_force = (feed_ops.oldest_first_days(feed_ops.oldest_first_resolved(feed_ops.oldest_first_raw(cat)), bounds)
                .select(F.col("series_id").alias("agency"), F.col("day").alias("transit_date"), "gtfs_file"))
    status = (F.when(F.col("versions").isNull(), "observed_only").when(F.col("trips").isNull(), "planned_only")
              .otherwise("both"))
    plans = F.coalesce(F.array_contains("versions", F.col("gtfs_file")), F.lit(False))
    return (observed.join(planned, ["agency", "transit_date"], "full_outer")
            .join(in_force, ["agency", "transit_date"], "left")
            .select("agency", "transit_date", F.coalesce("trips", F.lit(0)).alias("trips"),
                    F.coalesce(F.size("versions"), F.lit(0)).cast("long").alias("planning_versions"), "gtfs_file",
                    F.when(F.col("gtfs_file").isNotNull(), plans).alias("in_force_plans"), status.alias("status")))


def trip_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observed trip: stops, boardings, peak load, first arrival and last departure."""
    return ops.trip_profile(clean(spark, data_dir))


def daily_route_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, boardings and alightings per agency and route."""
    return ops.daily_route_boardings(clean(spark, data_dir))


def route_boardings_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing boardings per route for trend charts."""
    return ops.rolling_7d(ops.daily_route_boardings(clean(spark, data_dir)))


def top_routes_by_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest routes of each agency."""
    return ops.top_routes(clean(spark, data_dir), 5)


def stop_boardings_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boardings and routes per stop, dense-ranked within each agency."""
    return ops.stop_ranks(clean(spark, data_dir))


def hourly_boardings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boardings by ISO weekday and local hour per agency."""
    return ops.hourly_profile(clean(spark, data_dir))


def boardings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boardings by agency, route and month with subtotals and a grand total."""
    return ops.rollup_boardings(clean(spark, data_dir))


def boardings_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route-days more than three standard deviations from the route mean."""
    return ops.anomalies(ops.daily_route_boardings(clean(spark, data_dir)))


def ridership_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency and day, records that arrived more than once."""
    return ops.duplicate_counts(apc(spark, data_dir))


def late_ridership_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after service records arrive, per agency and month."""
    return ops.arrival_delays(apc(spark, data_dir))


def disrupted_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per route, those disrupted and those kept by cleaning."""
    return ops.disruption_shares(apc(spark, data_dir))


def store_validated(records: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the records that pass all checks to ``path``/passed, unchanged, and the others to ``path``/quarantine."""
    passed, failed = ops.validate(records)
    return write_table(passed, f"{path}/passed"), write_table(failed, f"{path}/quarantine")


def validate_apc_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store passing and failing records apart; the report lists the failing ones' identifying columns and problems."""
    _, quarantined = store_validated(apc(spark, data_dir), output_dir(spark, "validate_apc_rows"))
    return quarantined.select("agency", "transit_date", "trip_id", "stop_sequence", "problems")


def approx_distinct_trips(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog sketch estimates of distinct trips and vehicles per agency and month.

    DataSketches HLL keeps an exact coupon list while a group is small and
    switches to 2^k registers (relative standard error about 1.04 / 2^(k/2),
    0.4% for k = 16) only when it grows, so partial aggregates stay small for
    the many small (agency, month) groups a task sees.  A trip is hashed to one
    64-bit key before sketching.
    """
    trip_key = F.xxhash64("transit_date", "trip_id")
    return (apc(spark, data_dir)
            .groupBy("agency", F.trunc("transit_date", "MM").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(trip_key, lg_config_k)).alias("trips"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.col("vehicle_id").cast("long"), lg_config_k))
                 .alias("vehicles")))


def approx_boardings_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of trip boardings per route (rank error 1/accuracy)."""
    trips = ops.trip_profile(clean(spark, data_dir))
    q = F.percentile_approx("boardings", [0.5, 0.9, 0.99], accuracy)
    return (trips.groupBy("agency", "route_id").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("agency", "route_id", "trips", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")))


def sample_trips(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of whole trips (one percent by default)."""
    return (ops.sample_trips(clean(spark, data_dir), fraction, seed)
            .select("transit_date", "agency", "route_id", "trip_id", "stop_sequence", "ons", "offs", "load"))


def stop_boardings_by_feed_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boardings and alightings per stop under each schedule version, to see demand shift when timetables change.

    From clean records labelled with the oldest-first version (records in no
    version are left out).  ``stop`` is the stop code without surrounding white
    space; ``service_days`` counts distinct days and ``trips`` distinct
    (day, trip) pairs of the stop under that version.
    """
    labelled = with_feed_version(spark, data_dir, "oldest").where(F.col("gtfs_file").isNotNull())
    return (labelled.groupBy("agency", "gtfs_file", strip_space("stop_id").alias("stop"))
            .agg(F.coalesce(F.sum("ons"), F.lit(0)).cast("long").alias("boardings"),
                 F.coalesce(F.sum("offs"), F.lit(0)).cast("long").alias("alightings"),
                 F.count_distinct("transit_date").alias("service_days"),
                 F.count_distinct("transit_date", "trip_id").alias("trips")))


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls of all clean trips, in tasks of about as many records each, however large the table is."""
    records = apc(spark, data_dir)
    tasks = max(math.ceil(records.count() / RECORDS_PER_TASK), spark.sparkContext.defaultParallelism)
    return call_ops.trip_calls(ops.complete_trips(records, tasks))


def stop_to_stop_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many riders travel between each pair of stops of a route, estimated from boardings and alightings."""
    return call_ops.stop_flows(calls(spark, data_dir))


def balance_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boardings and alightings of every call, corrected so that each trip's riders add up."""
    return call_ops.balanced_counts(calls(spark, data_dir))


def segment_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and slow running times between neighbouring stops of each route by hour of day."""
    return call_ops.running_times(calls(spark, data_dir))
