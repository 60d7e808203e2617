"""Weather requests and series: month planning, typed local-time series, resampling, coverage.

A request asks for one station's history between two dates in a time zone.
Responses are stored per station and calendar month; a request uses every
whole month whose last day lies inside its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitprep.functions.dates import compact_date
from transitprep.functions.timezones import local_wall_clock, utc_offset_seconds
from transitprep.sources.weather import explode_observations, latest_usable

HISTORY_COLUMNS = ["request_id", "seq", "weather_station", "valid_time_gmt", "Time", "utc_offset_s", "tempf",
                   "dewPt", "rh", "wdir_cardinal", "wspd", "gust", "pressure", "precip", "wx_phrase"]
EXPORT_COLUMNS = ["Time", "tempf", "dewPt", "rh", "wdir_cardinal", "wspd", "gust", "pressure", "precip", "wx_phrase"]


def location_id(station: str = "weather_station", number: str = "number", country: str = "country_code"):
    """Service location id ``{STATION}:{number}:{country}`` of a request."""
    return F.concat_ws(":", F.upper(F.col(station)), F.col(number).cast("string"), F.col(country))


def request_rejects(requests: DataFrame) -> DataFrame:
    """Requests that can yield no series, with the first reason that applies."""
    start, end = compact_date("start_date"), compact_date("end_date")
    whole_month = F.last_day(start) <= end
    reason = (F.when(F.col("timezone").isNull(), F.lit("no_timezone"))
              .when(start.isNull() | end.isNull(), F.lit("bad_date"))
              .when(start > end, F.lit("reversed"))
              .when(~whole_month, F.lit("no_whole_month")))
    return requests.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def request_months(requests: DataFrame) -> DataFrame:
    """One row per valid request and whole month: the month and the response location and bounds it needs.

    A month counts when its last day lies in [start, end]; a partial first month
    is widened back to day 1 and an unfinished last month is dropped.
    """
    start, end = compact_date("start_date"), compact_date("end_date")
    valid = (requests.where(F.col("timezone").isNotNull())
             .withColumn("_start", start).withColumn("_end", end)
             .where(F.col("_start").isNotNull() & F.col("_end").isNotNull() & (F.col("_start") <= F.col("_end"))))
    months = F.sequence(F.trunc("_start", "MM"), F.trunc("_end", "MM"), F.expr("INTERVAL 1 MONTH"))
    return (valid.withColumn("month_start", F.explode(months))
            .where(F.last_day("month_start") <= F.col("_end"))
            .withColumn("location_id", location_id())
            .withColumn("month_first", F.date_format("month_start", "yyyyMMdd"))
            .withColumn("month_last", F.date_format(F.last_day("month_start"), "yyyyMMdd"))
            .drop("_start", "_end"))


def backfill_plan(months: DataFrame) -> DataFrame:
    """Fetch requests per request and month; no credential is part of the plan."""
    return months.select("request_id", "location_id", F.col("month_first").alias("start_date"),
                         F.col("month_last").alias("end_date"), F.lit("e").alias("units"))


def chosen_month_responses(parsed: DataFrame) -> DataFrame:
    """The usable response per (location, first day, last day) of a month."""
    return latest_usable(parsed, ["location_id", "start_date", "end_date"])


def month_responses(months: DataFrame, chosen: DataFrame) -> DataFrame:
    """Request months joined to their chosen response (inner: months without one give nothing)."""
    r = chosen.select("response_id", F.col("location_id").alias("_loc"), F.col("start_date").alias("_first"),
                      F.col("end_date").alias("_last"), "obs")
    return (months.join(r, (months.location_id == r._loc) & (months.month_first == r._first)
                        & (months.month_last == r._last))
            .drop("_loc", "_first", "_last"))


def normalize_observations(rows: DataFrame) -> DataFrame:
    """Local time and offset in the request's zone, ``tempf`` and ``precip`` names, zero for missing gust and precipitation."""
    return (rows.withColumn("Time", local_wall_clock("valid_time_gmt", "timezone"))
            .withColumn("utc_offset_s", utc_offset_seconds("valid_time_gmt", "timezone"))
            .withColumn("tempf", F.col("temp"))
            .withColumn("gust", F.coalesce("gust", F.lit(0.0)))
            .withColumn("precip", F.coalesce("precip_total", F.lit(0.0))))


def assemble_series(rows: DataFrame) -> DataFrame:
    """``seq`` numbers a request's rows by month, instant and array position; repeated instants stay."""
    w = Window.partitionBy("request_id").orderBy("month_start", "valid_time_gmt", "pos")
    return rows.withColumn("seq", F.row_number().over(w))


def history(months: DataFrame, chosen: DataFrame) -> DataFrame:
    """Typed local-time series: one row per observation of every month of every request."""
    joined = month_responses(months, chosen)
    rows = explode_observations(joined, ["request_id", "weather_station", "timezone", "month_start"])
    return (normalize_observations(assemble_series(rows))
            .select(*HISTORY_COLUMNS, "timezone", "month_start", "pos"))


def export_names(months: DataFrame, chosen: DataFrame, series: DataFrame) -> DataFrame:
    """Per request with rows: export file name from the location of its last month that has rows."""
    joined = month_responses(months, chosen)
    first_obs = joined.select("request_id", "month_start",
                              F.col("obs")[0].getField("obs_name").alias("obs_name"))
    last_month = (first_obs.groupBy("request_id")
                  .agg(F.max_by("obs_name", "month_start").alias("obs_name")))
    counts = series.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows"))
    req = months.select("request_id", "weather_station", "country_code", "start_date", "end_date").distinct()
    name = F.concat_ws("_", F.translate("obs_name", "/", "_"), "weather_station", "country_code",
                       "start_date", "end_date")
    return (counts.join(last_month, "request_id").join(req, "request_id")
            .select("request_id", F.concat(name, F.lit(".csv")).alias("export_name"), "rows"))


def offset_text(seconds: str) -> F.Column:
    """``+HH:MM`` / ``-HH:MM`` for an offset in seconds."""
    s = F.col(seconds)
    a = F.abs(s)
    return F.concat(F.when(s < 0, F.lit("-")).otherwise(F.lit("+")),
                    F.lpad((a / 3600).cast("int").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(((a % 3600) / 60).cast("int").cast("string"), 2, "0"))


def export_rows(series: DataFrame, names: DataFrame) -> DataFrame:
    """CSV rows of each export: ``Time`` carries its UTC offset."""
    time_text = F.concat(F.date_format("Time", "yyyy-MM-dd HH:mm:ss"), offset_text("utc_offset_s"))
    return (series.join(names.select("request_id", "export_name"), "request_id")
            .select("export_name", "seq", time_text.alias("Time"), *EXPORT_COLUMNS[1:]))


def hourly(series: DataFrame) -> DataFrame:
    """Every UTC hour between a request's first and last report: the hour's last report, or an empty hour."""
    hour = (F.floor(F.col("valid_time_gmt") / 3600) * 3600).cast("long")
    with_hour = series.withColumn("hour_gmt", hour)
    last = (with_hour.groupBy("request_id", "hour_gmt")
            .agg(F.max(F.struct("valid_time_gmt", "seq", "tempf", "precip", "wspd", "wx_phrase")).alias("r")))
    spans = (with_hour.groupBy("request_id")
             .agg(F.min("hour_gmt").alias("_lo"), F.max("hour_gmt").alias("_hi"), F.first("timezone").alias("timezone")))
    hours = spans.select("request_id", "timezone",
                         F.explode(F.sequence("_lo", "_hi", F.lit(3600).cast("long"))).alias("hour_gmt"))
    return (hours.join(last, ["request_id", "hour_gmt"], "left")
            .select("request_id", "hour_gmt", local_wall_clock("hour_gmt", "timezone").alias("Time"),
                    F.col("r.tempf").alias("tempf"), F.col("r.precip").alias("precip"),
                    F.col("r.wspd").alias("wspd"), F.col("r.wx_phrase").alias("wx_phrase"),
                    F.col("r").isNotNull().alias("observed")))


def daily_summary(series: DataFrame) -> DataFrame:
    """Per request and local day: reports, temperature range, mean wind, wet reports and the commonest condition."""
    day = series.withColumn("local_date", F.to_date("Time"))
    stats = day.groupBy("request_id", "local_date").agg(
        F.count(F.lit(1)).alias("reports"), F.min("tempf").alias("min_tempf"), F.max("tempf").alias("max_tempf"),
        F.avg("wspd").alias("mean_wspd"), F.count_if(F.col("precip") > 0).alias("wet_reports"))
    phrase_counts = (day.where(F.col("wx_phrase").isNotNull())
                     .groupBy("request_id", "local_date", "wx_phrase").agg(F.count(F.lit(1)).alias("n")))
    top = (phrase_counts.groupBy("request_id", "local_date")
           .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("wx_phrase").alias("p"))).getField("p")
                .alias("top_phrase")))
    return stats.join(top, ["request_id", "local_date"], "left")


def coverage(months: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per request month: whether a response was used, its reports and the distinct UTC hours it covers."""
    joined = month_responses(months, chosen)
    lo = F.unix_date("month_start").cast("long") * 86400
    hi = F.unix_date(F.add_months("month_start", 1)).cast("long") * 86400
    obs = explode_observations(joined, ["request_id", "month_first", "month_start"])
    inside = F.when((F.col("valid_time_gmt") >= lo) & (F.col("valid_time_gmt") < hi),
                    F.floor(F.col("valid_time_gmt") / 3600))
    per_month = (obs.groupBy("request_id", "month_first")
                 .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct(inside).alias("hours_covered")))
    base = months.select("request_id", "month_first", "month_start")
    return (base.join(per_month, ["request_id", "month_first"], "left")
            .select("request_id", F.col("month_first").alias("start_date"),
                    F.col("reports").isNotNull().alias("has_response"),
                    F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
                    F.coalesce("hours_covered", F.lit(0)).cast("long").alias("hours_covered"),
                    (F.dayofmonth(F.last_day("month_start")) * 24).cast("int").alias("hours_in_month")))


def hours_without_holes(obs: DataFrame) -> DataFrame:
    """Temperature and precipitation of every hour from a location's first report to its last, with estimates for all hours.

    An hour's own values are those of its last report.  Its estimates lie on a
    straight line between the nearest other hours with reports, or equal the
    nearest one at either end; the hour's own reports never count.  So the
    difference between values and estimates shows how far to trust the estimates
    of hours without a report.
    """
    hour = F.floor(F.col("valid_time_gmt") / 3600) * 3600
    latest = F.max(F.struct("valid_time_gmt", "month_start", "pos", "temp", F.coalesce("precip_total", F.lit(0.0)).alias("precip")))
    known = (obs.where("valid_time_gmt IS NOT NULL AND temp IS NOT NULL").groupBy("location_id", hour.alias("hour_gmt"))
             .agg(latest.alias("r")).select("location_id", "hour_gmt", F.struct("hour_gmt", "r.temp", "r.precip").alias("here")))
    order = Window.partitionBy("location_id").orderBy("hour_gmt")
    # Each hour with reports also stands for the empty hours up to the next one, which lie between the same two neighbours.
    spans = known.withColumns({"before": F.lag("here").over(order), "after": F.lead("here").over(order)})
    until = F.coalesce(F.col("after.hour_gmt") - 3600, F.col("hour_gmt"))
    hours = (spans.withColumn("at", F.explode(F.sequence("hour_gmt", until, F.lit(3600).cast("long"))))
             .withColumn("reported", F.col("at") == F.col("hour_gmt"))
             .withColumn("before", F.when(F.col("reported"), F.col("before")).otherwise(F.col("here"))))
    share = (F.col("at") - F.col("before.hour_gmt")) / (F.col("after.hour_gmt") - F.col("before.hour_gmt"))

    def estimate(name: str) -> Column:
        left, right = F.col(f"before.{name}"), F.col(f"after.{name}")
        return F.coalesce(left + share * (right - left), left, right).alias(f"{name}_estimate")

    own = lambda name: F.when(F.col("reported"), F.col(f"here.{name}"))
    return hours.select("location_id", F.col("at").alias("hour_gmt"), own("temp").alias("tempf"), own("precip").alias("precip"),
                        estimate("temp").alias("tempf_estimate"), estimate("precip"))
