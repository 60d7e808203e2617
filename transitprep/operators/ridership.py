"""Automatic passenger counts (APC): cleaning, validation and ridership summaries.

A trip is (agency, transit_date, trip_id).  Cleaning keeps normal records
(``overload_id = 0``) of trips without a logged disruption.  Summaries are
built from built-in aggregates with map-side partial aggregation; trip-level
and route-level keys spread the largest agency over many tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitprep.functions.dates import strip_space, utc_date

TRIP = ["agency", "transit_date", "trip_id"]
PARTITION_COLUMNS = ["year", "month", "day", "route_id"]
APC_COLUMNS = ["transit_date", "agency", "route_id", "trip_id", "direction_id", "vehicle_id", "stop_id",
               "stop_sequence", "arrival_time", "departure_time", "ons", "offs", "load", "overload_id",
               "disrupted", "remark", "ingested_at"]


def complete_trips(apc: DataFrame, tasks: int | None = None) -> DataFrame:
    """Normal records of trips with no disruption, each distinct record once, with partition columns.

    Rows are shuffled once, by trip, which serves the trip window and the
    de-duplication; no task holds more than its share of trips, however busy an
    agency's day is.  Later summaries shuffle partial results only.  Give
    ``tasks`` to fix the number of shares where each trip needs much memory.
    """
    trip = Window.partitionBy(*TRIP)
    normal = (apc.select(*APC_COLUMNS).where(F.col("overload_id") == 0))
    if tasks:
        normal = normal.repartition(tasks, *TRIP)
    flagged = normal.withColumn("_trip_disrupted", F.bool_or(F.coalesce("disrupted", F.lit(False))).over(trip))
    return (flagged.where(~F.col("_trip_disrupted")).drop("_trip_disrupted")
            .dropDuplicates()
            .withColumn("year", F.year("transit_date"))
            .withColumn("month", F.month("transit_date"))
            .withColumn("day", F.dayofmonth("transit_date")))


# On a local or mounted disk Hadoop's default file system starts two processes for every new file, to set its permissions
# and those of a checksum file beside it, which takes longer than writing a small file.  The plain one starts one and adds
# no second file; Parquet pages carry checksums of their own.  Other storage systems ignore these options.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_partitioned(df: DataFrame, path: str, mode: str = "overwrite", only_present: bool = True) -> None:
    """Store by year, month, day and route, one file for each.

    With ``only_present`` an overwrite replaces just the partitions present in
    ``df`` and keeps the others; without it the whole data set is replaced.
    A service day is written by one task.  So the number of files and folders
    made follows the days and routes, not the number of records or tasks, and a
    finished day is moved into place as one folder.  Making files takes the time
    here, not their size, so the number of tasks is fixed: adaptive execution
    would merge small days into too few.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(tasks, "year", "month", "day")
     .write.mode(mode).option("partitionOverwriteMode", "dynamic" if only_present else "static").options(**PLAIN_LOCAL_FILES)
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def read_partitioned(spark, path: str, year: int | None = None, month: int | None = None,
                     day: int | None = None, route_id: int | None = None, schema: StructType | None = None) -> DataFrame:
    """Read stored ridership, whole or one slice; partition columns are kept and pruned on.

    The folders of the days are named one by one, so that Spark lists them all
    in one distributed job.  With ``schema`` a store without any record gives no
    rows instead of an error.
    """
    reader = spark.read.option("basePath", path)
    try:
        df = (reader.schema(schema) if schema else reader).parquet(f"{path}/year=*/month=*/day=*")
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], schema)
    for name, value in (("year", year), ("month", month), ("day", day), ("route_id", route_id)):
        if value is not None:
            df = df.where(F.col(name) == F.lit(value))
    return df


def trip_profile(clean: DataFrame, *more: Column) -> DataFrame:
    """Per trip: least route, stops recorded, boardings, peak non-negative load, first and last times.

    ``more`` adds further aggregates of a trip's records at the end.
    """
    load = F.col("load")
    return (clean.groupBy(*TRIP).agg(
        F.min("route_id").alias("route_id"),
        F.count(F.lit(1)).alias("stops"),
        F.coalesce(F.sum("ons"), F.lit(0)).cast("long").alias("boardings"),
        F.max(F.when(load >= 0, load)).alias("max_load"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("departure_time").alias("last_departure"),
        *more))


def daily_route_boardings(clean: DataFrame) -> DataFrame:
    """Distinct trips, boardings, alightings and records per (agency, day, route); NULL counts are ignored."""
    return (clean.groupBy("agency", "transit_date", "route_id").agg(
        F.count_distinct("trip_id").alias("trips"),
        F.coalesce(F.sum("ons"), F.lit(0)).cast("long").alias("boardings"),
        F.coalesce(F.sum("offs"), F.lit(0)).cast("long").alias("alightings"),
        F.count(F.lit(1)).alias("records")))


def rolling_7d(daily: DataFrame) -> DataFrame:
    """Seven-day trailing boardings per route over calendar days (missing days count 0)."""
    w = (Window.partitionBy("agency", "route_id").orderBy(F.unix_date("transit_date"))
         .rangeBetween(-6, 0))
    return (daily.select("agency", "route_id", "transit_date", "boardings")
            .withColumn("rolling_7d", F.sum("boardings").over(w).cast("long"))
            .withColumn("rolling_avg", F.col("rolling_7d") / F.lit(7.0))
            .withColumn("days_observed", F.count(F.lit(1)).over(w).cast("int")))


def top_routes(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest routes per agency, ties to the smaller route id; a top-k report."""
    totals = clean.groupBy("agency", "route_id").agg(F.coalesce(F.sum("ons"), F.lit(0)).cast("long").alias("boardings"))
    w = Window.partitionBy("agency").orderBy(F.col("boardings").desc(), F.col("route_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("agency", "rank", "route_id", "boardings"))


def stop_ranks(clean: DataFrame) -> DataFrame:
    """Boardings and routes per stop (codes stripped of surrounding white space), dense-ranked per agency."""
    totals = (clean.withColumn("stop", strip_space("stop_id")).groupBy("agency", "stop")
              .agg(F.coalesce(F.sum("ons"), F.lit(0)).cast("long").alias("boardings"),
                   F.count_distinct("route_id").alias("routes")))
    w = Window.partitionBy("agency").orderBy(F.col("boardings").desc())
    return totals.withColumn("stop_rank", F.dense_rank().over(w).cast("int"))


def hourly_profile(clean: DataFrame) -> DataFrame:
    """Boardings by ISO weekday and local hour of arrival per agency."""
    t = F.col("arrival_time")
    return (clean.where(t.isNotNull())
            .groupBy("agency", (F.weekday(t) + 1).cast("int").alias("weekday"), F.hour(t).cast("int").alias("hour"))
            .agg(F.coalesce(F.sum("ons"), F.lit(0)).cast("long").alias("boardings"),
                 F.count_distinct("transit_date").alias("service_days")))


def rollup_boardings(clean: DataFrame) -> DataFrame:
    """Boardings by agency, route and month with route, agency and grand subtotals."""
    gid = F.col("_gid")
    level = (F.when(gid == 0, 3).when(gid == 1, 2).when(gid == 3, 1).otherwise(0)).cast("int")
    return (clean.withColumn("month", F.trunc("transit_date", "MM"))
            .rollup("agency", "route_id", "month")
            .agg(F.coalesce(F.sum("ons"), F.lit(0)).cast("long").alias("boardings"), F.grouping_id().alias("_gid"))
            .select(level.alias("level"), "agency", "route_id", "month", "boardings"))


def anomalies(daily: DataFrame, min_days: int = 10, threshold: float = 3.0) -> DataFrame:
    """Route-days more than ``threshold`` sample deviations from the route's mean daily boardings."""
    w = Window.partitionBy("agency", "route_id")
    b = F.col("boardings").cast("double")
    stats = (daily.select("agency", "route_id", "transit_date", "boardings")
             .withColumn("_n", F.count(F.lit(1)).over(w))
             .withColumn("_mean", F.avg(b).over(w))
             .withColumn("_sd", F.stddev_samp(b).over(w)))
    return (stats.where((F.col("_n") >= min_days) & (F.col("_sd") > 0)
                        & (F.abs(b - F.col("_mean")) > F.lit(threshold) * F.col("_sd")))
            .select("agency", "route_id", "transit_date", "boardings",
                    ((b - F.col("_mean")) / F.col("_sd")).alias("z")))


def row_fingerprint(cols: list[str]) -> list[Column]:
    """Two independent hashes of a whole row (xxHash64 and Murmur3 over the same inputs).

    Spark's hash functions skip NULL inputs, so a bitmask of which columns are
    NULL is hashed first: rows that differ only in where a NULL sits get
    different inputs.  Rows are then told apart by 96 bits, so two different
    records collide with probability about n^2 / 2^97; shuffles carry 12 bytes
    instead of the record.
    """
    c = [F.col(x) for x in cols]
    mask = sum((F.col(x).isNull().cast("long") * F.lit(1 << i) for i, x in enumerate(cols)), F.lit(0).cast("long"))
    return [F.xxhash64(mask, *c).alias("_h1"), F.hash(mask, *c).cast("long").alias("_h2")]


def duplicate_counts(apc: DataFrame) -> DataFrame:
    """Per agency and day, records that arrived more than once.

    Rows are reduced to (agency, day, fingerprint) and spread by all three, so a
    busy day is shared between tasks; only counts meet per day.
    """
    keyed = (apc.select("agency", "transit_date", *row_fingerprint(APC_COLUMNS)))
    per_row = keyed.groupBy("agency", "transit_date", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("agency", "transit_date")
            .agg(F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
            .where(F.col("repeated") > 0))


def arrival_delays(apc: DataFrame) -> DataFrame:
    """Whole days from service day to the UTC date of ingestion, summarised per agency and month."""
    delay = F.datediff(utc_date("ingested_at"), F.col("transit_date"))
    return (apc.select("agency", "transit_date", delay.alias("delay_days"))
            .groupBy("agency", F.trunc("transit_date", "MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("delay_days") > 2).alias("late_records"),
                 F.max("delay_days").cast("int").alias("max_delay_days")))


def disruption_shares(apc: DataFrame) -> DataFrame:
    """Trips per route, those with a disruption on a normal record, and those cleaning keeps.

    Repeated records cannot change a trip's flags, so no de-duplication is needed.
    """
    normal = F.col("overload_id") == 0
    trips = apc.groupBy(*TRIP).agg(
        F.min("route_id").alias("route_id"),
        F.bool_or(F.coalesce(normal, F.lit(False))).alias("has_normal"),
        F.bool_or(F.coalesce(normal & F.col("disrupted"), F.lit(False))).alias("disrupted"))
    kept = F.col("has_normal") & ~F.col("disrupted")
    return (trips.groupBy("agency", "route_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("disrupted")).alias("disrupted_trips"),
                 F.count_if(kept).alias("kept_trips"))
            .withColumn("kept_share", F.col("kept_trips") / F.col("trips")))


def checks() -> list[tuple[str, Column]]:
    """Validation checks in reporting order: name and the condition that fails it."""
    return [
        ("negative_load", F.col("load") < 0),
        ("missing_counts", F.col("ons").isNull() | F.col("offs").isNull()),
        ("missing_time", F.col("arrival_time").isNull()),
        ("departs_before_arrival", F.col("departure_time") < F.col("arrival_time")),
        ("null_overload", F.col("overload_id").isNull()),
    ]


def validate(apc: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (passed, quarantined); quarantined rows keep every column plus ``problems``."""
    problems = F.concat_ws(",", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks()])
    tagged = apc.withColumn("problems", problems)
    failed = tagged.where(F.col("problems") != "")
    passed = tagged.where(F.col("problems") == "").drop("problems")
    return passed, failed


def sample_trips(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep whole trips independently with probability ``fraction``, reproducibly for a seed.

    A trip's draw is a 64-bit hash of the seed and its key, so the choice needs
    no shuffle and does not depend on partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in TRIP])
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    return clean.where(u < F.lit(fraction))
