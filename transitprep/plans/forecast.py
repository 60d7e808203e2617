"""Daily route boardings forecast from calendar and weather, for service planning.

Model, fitted on training days only (those before the hold-out cutoff):

* baseline: a route's mean daily boardings on the same ISO weekday;
* weather: per agency, least-squares coefficients of the baseline residual on
  the day's centred mean temperature and its wet-report share, solved in
  closed form from sums (two regressors, no intercept since residuals are
  centred by the baseline).

Every day of every route gets a forecast; days at or after the agency's
cutoff (the 80th percentile of its service days) are flagged ``holdout``, so
the forecast can be scored on days it never saw.  All steps are aggregations
and joins keyed by agency, route or weekday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitprep import tables
from transitprep.io import write_table
from transitprep.operators import feeds as feed_ops
from transitprep.operators import ridership as apc_ops
from transitprep.operators.schedule_effects import change_effects
from transitprep.plans import feeds as feed_plans
from transitprep.plans import weather as weather_plans
from transitprep.session import output_dir

DAYS_AHEAD = 28
TEST_DAYS = 365
# A route's mean counts as much as so many recorded days of the same weekday.
MEAN_WEIGHT = 30


def daily_weather(bw: DataFrame) -> DataFrame:
    """Per agency and service day: mean temperature and share of wet reports over trips with an observation."""
    return (bw.where(F.col("obs_time_gmt").isNotNull())
            .groupBy("agency", "transit_date")
            .agg(F.avg("tempf").alias("temp"),
                 F.avg(F.when(F.col("precip") > 0, 1.0).otherwise(0.0)).alias("wet")))


def forecast(daily: DataFrame, weather: DataFrame, holdout_share: float = 0.2) -> DataFrame:
    """Forecast ``boardings`` of (agency, route_id, transit_date) rows; see the module docstring."""
    cutoff = (daily.select("agency", "transit_date").distinct().groupBy("agency")
              .agg(F.percentile_approx(F.unix_date("transit_date"), 1.0 - holdout_share, 10000).alias("_cut")))
    days = (daily.select("agency", "route_id", "transit_date", "boardings")
            .withColumn("weekday", F.weekday("transit_date") + 1)
            .join(cutoff, "agency")
            .withColumn("holdout", F.unix_date("transit_date") >= F.col("_cut")).drop("_cut")
            .join(weather, ["agency", "transit_date"], "left"))
    train = days.where(~F.col("holdout"))
    baseline = (train.groupBy("agency", "route_id", "weekday")
                .agg(F.avg("boardings").alias("baseline")))
    temp_mean = train.groupBy("agency").agg(F.avg("temp").alias("temp_mean"))
    fit = (train.join(baseline, ["agency", "route_id", "weekday"]).join(temp_mean, "agency")
           .where(F.col("temp").isNotNull())
           .select("agency", (F.col("temp") - F.col("temp_mean")).alias("t"), F.col("wet").alias("w"),
                   (F.col("boardings") - F.col("baseline")).alias("r"))
           .groupBy("agency")
           .agg(F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("w")).alias("stw"),
                F.sum(F.col("w") * F.col("w")).alias("sww"), F.sum(F.col("t") * F.col("r")).alias("str"),
                F.sum(F.col("w") * F.col("r")).alias("swr")))
    det = F.col("stt") * F.col("sww") - F.col("stw") * F.col("stw")
    solvable = F.abs(det) > F.lit(1e-9)
    coef = fit.select(
        "agency",
        F.when(solvable, (F.col("sww") * F.col("str") - F.col("stw") * F.col("swr")) / det).otherwise(0.0)
        .alias("b_temp"),
        F.when(solvable, (F.col("stt") * F.col("swr") - F.col("stw") * F.col("str")) / det).otherwise(0.0)
        .alias("b_wet"))
    adj = (F.coalesce(F.col("b_temp") * (F.col("temp") - F.col("temp_mean")), F.lit(0.0))
           + F.coalesce(F.col("b_wet") * F.col("wet"), F.lit(0.0)))
    return (days.join(baseline, ["agency", "route_id", "weekday"], "left")
            .join(temp_mean, "agency", "left").join(coef, "agency", "left")
            .select("agency", "route_id", "transit_date", F.col("weekday").cast("int").alias("weekday"),
                    "boardings", F.col("baseline").alias("baseline"),
                    (F.col("baseline") + adj).alias("forecast"), "temp", "wet", "holdout"))


def ridership_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily route boardings with their forecast and a hold-out flag; see the module docstring."""
    clean = apc_ops.complete_trips(tables.load(spark, data_dir, "apc_events"))
    daily = apc_ops.daily_route_boardings(clean)
    weather = daily_weather(weather_plans.boardings_with_weather(spark, data_dir))
    return forecast(daily, weather)


def expected_boardings(days: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``forecast`` to (agency, route_id, transit_date) rows of routes that ``history`` has; others go.

    A route's mean on the same weekday, drawn towards its overall mean where few
    such days are recorded.
    """
    route, weekday = ["agency", "route_id"], F.weekday("transit_date").alias("weekday")
    overall = history.groupBy(*route).agg(F.avg("boardings").alias("mean"))
    same_day = history.groupBy(*route, weekday).agg(F.sum("boardings").alias("total"), F.count("boardings").alias("n"))
    total, n = F.coalesce("total", F.lit(0)), F.coalesce("n", F.lit(0))
    return (days.withColumn("weekday", weekday).join(overall, route).join(same_day, [*route, "weekday"], "left")
            .withColumn("forecast", F.greatest(F.lit(0.0), (total + MEAN_WEIGHT * F.col("mean")) / (n + MEAN_WEIGHT)))
            .drop("weekday", "mean", "total", "n"))


def future_and_backtest(daily: DataFrame) -> DataFrame:
    """Forecasts for the days after the last one of ``daily``, and for its last year as learnt from the time before."""
    last = F.lit(daily.agg(F.max("transit_date")).first()[0]).cast("date")
    in_test = F.col("transit_date") > F.date_sub(last, TEST_DAYS)
    daily = daily.select("agency", "route_id", "transit_date", "boardings")
    ahead = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, DAYS_AHEAD)))
    future = (daily.select("agency", "route_id").distinct()
              .select("agency", "route_id", ahead.alias("transit_date"), F.lit(None).cast("long").alias("boardings")))
    parts = {"future": expected_boardings(future, daily),
             "backtest": expected_boardings(daily.where(in_test), daily.where(~in_test))}
    future, backtest = (df.select(F.lit(part).alias("part"), "agency", "route_id", "transit_date", "boardings", "forecast")
                        for part, df in parts.items())
    return future.union(backtest)


def forecast_future_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily boardings to expect per route in the next four weeks, with a backtest over the last year."""
    clean = apc_ops.complete_trips(tables.load(spark, data_dir, "apc_events"))
    daily = write_table(apc_ops.daily_route_boardings(clean), f"{output_dir(spark, 'forecast_future_boardings')}/daily")
    return future_and_backtest(daily)


def schedule_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each new timetable changed the daily boardings of each route, apart from weekday, season and weather."""
    events = tables.load(spark, data_dir, "apc_events")
    by_day = feed_ops.oldest_first_days(feed_plans.resolved_oldest(spark, data_dir), feed_ops.date_bounds(events))
    daily = feed_ops.attach_version(apc_ops.daily_route_boardings(apc_ops.complete_trips(events)), by_day)
    return change_effects(daily, daily_weather(weather_plans.boardings_with_weather(spark, data_dir)))
