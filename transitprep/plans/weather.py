"""Jobs over weather requests and stored responses, and ridership joined to weather."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitprep import tables
from transitprep.functions.dates import strip_space
from transitprep.functions.timezones import local_to_epoch
from transitprep.io import write_table
from transitprep.operators import ridership as apc_ops
from transitprep.operators import weather as ops
from transitprep.session import output_dir, shared_dir
from transitprep.sources.weather import explode_observations, latest_usable, with_observations

# The regression solver runs on executors; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OBSERVATION_COLUMNS = ["location_id", "month_start", "pos", "response_id", "obs_name", "valid_time_gmt", "temp",
                       "dewPt", "rh", "wdir_cardinal", "wspd", "gust", "pressure", "precip_total", "wx_phrase"]


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weather requests."""
    return tables.load(spark, data_dir, "weather_requests")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored responses with their parsed observations and refusal reason, for jobs that read them once."""
    return with_observations(tables.load(spark, data_dir, "weather_responses"))


def parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same as ``responses``, checkpointed.

    Some jobs read the parsed responses in several branches (quarantine, choice of
    the response per month, extraction of its observations).  Checkpointing
    parses each JSON body once; each branch then reads only the Parquet columns
    it needs, and the lineage is cut at the parsed table.
    """
    shared_dir(spark)
    return responses(spark, data_dir).checkpoint()


def months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests expanded to the whole months they need."""
    return ops.request_months(requests(spark, data_dir))


def weather_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that can yield no series, with the reason."""
    return ops.request_rejects(requests(spark, data_dir))


def weather_response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable stored responses with their reason, written to a quarantine table."""
    rejects = (responses(spark, data_dir).where(F.col("reason").isNotNull())
               .select("response_id", "location_id", "start_date", "reason"))
    return write_table(rejects, f"{output_dir(spark, 'weather_response_rejects')}/quarantine")


def plan_weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fetch per request and whole month, without any credential."""
    return ops.backfill_plan(months(spark, data_dir))


def pending_weather_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-months the requests need that no usable stored response covers yet."""
    needed = ops.backfill_plan(months(spark, data_dir)).select("location_id", "start_date", "end_date").distinct()
    usable = responses(spark, data_dir).where(F.col("reason").isNull()).select(
        "location_id", "start_date", "end_date")
    return needed.join(usable, ["location_id", "start_date", "end_date"], "left_anti")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of the chosen usable response per location and month, with its array position."""
    chosen = latest_usable(parsed_responses(spark, data_dir), ["location_id", "start_date"])
    rows = explode_observations(chosen.withColumn("month_start", F.to_date("start_date", "yyyyMMdd")),
                                ["location_id", "month_start", "response_id"])
    return rows.select(*OBSERVATION_COLUMNS)


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of the chosen stored response per location and month, with its position."""
    return observations(spark, data_dir)


def weather_station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of UTC hours without a report in each stored station-month, to target refetches finely.

    Uses the chosen response per (location, month) as ``parse_observations``
    does.  Each hour of the month (UTC) that no report falls in is missing;
    consecutive missing hours form one run (gaps and islands: an hour minus its
    rank is constant along a run).  One row per run with its first and last
    hour (epoch seconds) and length.
    """
    obs = observations(spark, data_dir)
    lo = F.unix_date("month_start").cast("long") * 86400
    hi = F.unix_date(F.add_months("month_start", 1)).cast("long") * 86400
    seen = (obs.where((F.col("valid_time_gmt") >= lo) & (F.col("valid_time_gmt") < hi))
            .select("location_id", "month_start", (F.floor(F.col("valid_time_gmt") / 3600) * 3600).alias("hour_gmt"))
            .distinct())
    months = obs.select("location_id", "month_start").distinct()
    hours = months.select("location_id", "month_start",
                          F.explode(F.sequence(lo, hi - 3600, F.lit(3600).cast("long"))).alias("hour_gmt"))
    missing = hours.join(seen, ["location_id", "month_start", "hour_gmt"], "left_anti")
    w = Window.partitionBy("location_id", "month_start").orderBy("hour_gmt")
    runs = missing.withColumn("_run", F.col("hour_gmt") - F.row_number().over(w) * 3600)
    return (runs.groupBy("location_id", "month_start", "_run")
            .agg(F.min("hour_gmt").alias("gap_start_gmt"), F.max("hour_gmt").alias("gap_end_gmt"),
                 F.count(F.lit(1)).alias("hours"))
            .drop("_run"))


def complete_weather_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperature and precipitation of every station without holes, with estimates to fill and to test them."""
    return ops.hours_without_holes(observations(spark, data_dir))


def _series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    m = months(spark, data_dir)
    chosen = ops.chosen_month_responses(parsed_responses(spark, data_dir))
    return m, chosen, ops.history(m, chosen)


def weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed series per request; unusable responses go to a quarantine table and the series is stored."""
    out = output_dir(spark, "weather_history")
    parsed = parsed_responses(spark, data_dir)
    write_table(parsed.where(F.col("reason").isNotNull()).select("response_id", "location_id", "start_date", "reason"),
                f"{out}/response_quarantine")
    m = months(spark, data_dir)
    series = ops.history(m, ops.chosen_month_responses(parsed)).select(*ops.HISTORY_COLUMNS)
    return write_table(series, f"{out}/series")


def write_exports(series: DataFrame, names: DataFrame, path: str, overwrite: bool = True) -> None:
    """One CSV export per name, with a header, rows in ``seq`` order.

    With ``overwrite`` the exports written now replace earlier ones of the same
    name and others stay; without it, names that already exist are skipped.
    """
    rows = ops.export_rows(series, names)
    if not overwrite:
        existing = _existing_exports(series.sparkSession, path)
        if existing:
            rows = rows.where(~F.col("export_name").isin(existing))
    (rows.repartition("export_name").sortWithinPartitions("export_name", "seq").drop("seq")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
     .partitionBy("export_name").csv(path))


def _existing_exports(spark: SparkSession, path: str) -> list[str]:
    """Names of exports already stored below ``path`` (one folder listing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("export_name="):
            names.append(jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName(
                name[len("export_name="):]))
    return names


def export_weather_csv(spark: SparkSession, data_dir: str, overwrite: bool = True, store: str | None = None) -> DataFrame:
    """Write each request's series as a CSV export and report export names and row counts.

    Exports go to ``store`` if given.  Those of the same name that lie there are
    replaced, or kept with ``overwrite=False``; others always stay.
    """
    m, chosen, series = _series(spark, data_dir)
    out = output_dir(spark, "export_weather_csv")
    stored = write_table(series, f"{out}/series")
    names = write_table(ops.export_names(m, chosen, stored), f"{out}/exports")
    write_exports(stored, names, store or f"{out}/csv", overwrite=overwrite)
    return names


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last report of every UTC hour between a request's first and last report; empty hours marked."""
    return ops.hourly(_series(spark, data_dir)[2])


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and local day: temperature range, mean wind, wet reports, commonest condition."""
    return ops.daily_summary(_series(spark, data_dir)[2])


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request month: whether a response was used and how many UTC hours it covers."""
    m, chosen, _ = _series(spark, data_dir)
    return ops.coverage(m, chosen)


# ------------------------------------------------------------------ ridership with weather

def attach_weather(trips: DataFrame, sources: DataFrame, obs: DataFrame, lookback_s: int = 7200) -> DataFrame:
    """Add to every trip the last report of its agency's station in [start - lookback, start]; trips without one keep NULL.

    An as-of join written as an equi-join on (station, country, hour).  Each hour
    gets a list of the reports that a trip starting in it may need, so every trip
    finds one row at most, and only the small table of reports is multiplied.
    """
    station = sources.select(F.col("company").alias("agency"), F.upper("weather_station").alias("_station"),
                             F.col("country_code").alias("_country"), F.col("timezone").alias("_zone"))
    started = (trips.join(station, "agency", "left").withColumn("_start", local_to_epoch("first_arrival", "_zone"))
               .withColumn("_hour", F.floor(F.col("_start") / 3600)))
    first = F.floor(F.col("valid_time_gmt") / 3600)
    last = F.floor((F.col("valid_time_gmt") + lookback_s) / 3600)
    reports = (obs.where(F.col("valid_time_gmt").isNotNull())
               .select(F.substring_index("location_id", ":", 1).alias("_station"), F.substring_index("location_id", ":", -1).alias("_country"),
                       F.explode(F.sequence(first, last)).alias("_hour"),
                       F.struct("valid_time_gmt", "month_start", "pos", "temp", "precip_total", "wx_phrase").alias("report"))
               .groupBy("_station", "_country", "_hour").agg(F.collect_list("report").alias("_reports")))
    in_time = lambda r: (r["valid_time_gmt"] <= F.col("_start")) & (r["valid_time_gmt"] >= F.col("_start") - lookback_s)
    found = (started.join(reports, ["_station", "_country", "_hour"], "left")
             .withColumn("_report", F.array_max(F.filter("_reports", in_time))))
    return found.select(*trips.columns, F.col("_report.valid_time_gmt").alias("obs_time_gmt"), F.col("_report.temp").alias("tempf"),
                        F.when(F.col("_report").isNotNull(), F.coalesce("_report.precip_total", F.lit(0.0))).alias("precip"),
                        F.col("_report.wx_phrase").alias("wx_phrase"))


def boardings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trip with the last report of its agency's station in the two hours before it started."""
    trips = apc_ops.trip_profile(apc_ops.complete_trips(tables.load(spark, data_dir, "apc_events")))
    started = trips.where(F.col("first_arrival").isNotNull()).select("agency", "transit_date", "trip_id", "route_id", "boardings", "first_arrival")
    return attach_weather(started, tables.load(spark, data_dir, "feed_sources"), observations(spark, data_dir)).drop("first_arrival")


def boardings_by_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip boardings per agency and reported condition."""
    condition = F.coalesce(F.lower(strip_space("wx_phrase")), F.lit("unknown"))
    return (boardings_with_weather(spark, data_dir).groupBy("agency", condition.alias("condition"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("boardings").alias("mean_boardings")))


def rain_vs_dry_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, mean trip boardings in wet and dry weather and their ratio."""
    wet = F.col("precip") > 0
    b = F.col("boardings")
    res = (boardings_with_weather(spark, data_dir).where(F.col("obs_time_gmt").isNotNull())
           .groupBy("agency", "route_id")
           .agg(F.count_if(wet).alias("wet_trips"), F.count_if(~wet).alias("dry_trips"),
                F.avg(F.when(wet, b)).alias("wet_mean"), F.avg(F.when(~wet, b)).alias("dry_mean")))
    ratio = F.when(F.col("dry_mean") != 0, F.col("wet_mean") / F.col("dry_mean"))
    return res.withColumn("ratio", ratio)


REGRESSION_SCHEMA = T.StructType([
    T.StructField("agency", T.StringType()), T.StructField("days", T.LongType()),
    T.StructField("intercept", T.DoubleType()), T.StructField("b_temp", T.DoubleType()),
    T.StructField("b_wet", T.DoubleType()), T.StructField("b_weekend", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
])
_X = ["one", "temp", "wet", "weekend"]


def _solve_normal_equations(batches):
    """Solve the 4x4 normal equations of each agency (one input row per agency)."""
    for pdf in batches:
        out = []
        for _, r in pdf.iterrows():
            xtx = np.array([[r[f"xx_{a}_{b}"] for b in _X] for a in _X], dtype=float)
            xty = np.array([r[f"xy_{a}"] for a in _X], dtype=float)
            if np.linalg.matrix_rank(xtx) < len(_X):
                continue
            beta = np.linalg.solve(xtx, xty)
            n, syy, sy = float(r["n"]), float(r["yy"]), float(r["xy_one"])
            ssr = syy - 2 * beta @ xty + beta @ xtx @ beta
            sst = syy - sy * sy / n
            r2 = 1.0 - ssr / sst if sst > 0 else None
            out.append((r["agency"], int(r["n"]), *map(float, beta), r2))
        yield pd.DataFrame(out, columns=[f.name for f in REGRESSION_SCHEMA.fields])


def daily_regression_inputs(bw: DataFrame) -> DataFrame:
    """Per agency and day: mean boardings, mean temperature, wet share and weekend flag."""
    days = (bw.where(F.col("obs_time_gmt").isNotNull())
            .groupBy("agency", "transit_date")
            .agg(F.avg("boardings").alias("y"), F.avg("tempf").alias("temp"),
                 F.avg(F.when(F.col("precip") > 0, 1.0).otherwise(0.0)).alias("wet"))
            .where(F.col("temp").isNotNull())
            .withColumn("weekend", F.when(F.dayofweek("transit_date").isin(1, 7), 1.0).otherwise(0.0))
            .withColumn("one", F.lit(1.0)))
    return days


def boardings_weather_regression(spark: SparkSession, data_dir: str, min_days: int = 10) -> DataFrame:
    """Least squares of daily mean boardings on temperature, wet share and weekend, per agency.

    Spark sums the cross products per agency; a tiny Pandas step solves each
    agency's 4x4 system and drops rank-deficient designs.
    """
    days = daily_regression_inputs(boardings_with_weather(spark, data_dir))
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{a}_{b}") for a in _X for b in _X]
    sums += [F.sum(F.col(a) * F.col("y")).alias(f"xy_{a}") for a in _X]
    stats = (days.groupBy("agency").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("y") * F.col("y")).alias("yy"), *sums)
             .where(F.col("n") >= min_days))
    return stats.mapInPandas(_solve_normal_equations, REGRESSION_SCHEMA)
