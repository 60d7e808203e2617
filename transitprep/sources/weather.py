"""Stored weather-service responses: JSON bodies parsed with built-in functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OBSERVATION = T.StructType([
    T.StructField("obs_name", T.StringType()),
    T.StructField("valid_time_gmt", T.LongType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("dewPt", T.DoubleType()),
    T.StructField("rh", T.DoubleType()),
    T.StructField("wdir_cardinal", T.StringType()),
    T.StructField("wspd", T.DoubleType()),
    T.StructField("gust", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("precip_total", T.DoubleType()),
    T.StructField("wx_phrase", T.StringType()),
])
BODY = T.StructType([T.StructField("observations", T.ArrayType(OBSERVATION))])
OBSERVATION_FIELDS = [f.name for f in OBSERVATION.fields]
RESPONSE_KEYS = ["response_id", "location_id", "start_date", "end_date", "fetched_at", "http_status"]


def with_observations(responses: DataFrame) -> DataFrame:
    """Add ``obs`` (the parsed observations array, NULL when the body is not such JSON) and ``reason``.

    ``reason`` is NULL for a usable response, otherwise the first that applies:
    ``http_error``, ``no_body``, ``bad_json``, ``empty``.  Fields are read by
    name; unknown fields are ignored and missing ones are NULL.
    """
    # Inside brackets, text after the object makes the array invalid or longer.
    bodies = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(BODY))
    obs = F.when(F.size(bodies) == 1, F.get(bodies, F.lit(0)).getField("observations"))
    reason = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_error"))
              .when(F.col("body").isNull() | (F.col("body") == ""), F.lit("no_body"))
              .when(F.col("obs").isNull(), F.lit("bad_json"))
              .when(F.size("obs") == 0, F.lit("empty")))
    return (responses.select(*RESPONSE_KEYS, "body")
            .withColumn("obs", F.when(F.col("body").isNotNull() & (F.col("body") != ""), obs))
            .withColumn("reason", reason)
            .drop("body"))


def latest_usable(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Usable responses, one per ``keys``: latest ``fetched_at``, then greatest ``response_id``.

    The choice is made on the light key columns and joined back, so the parsed
    arrays are never shuffled by a window.
    """
    usable = parsed.where(F.col("reason").isNull())
    chosen = (usable.groupBy(*keys)
              .agg(F.max(F.struct("fetched_at", "response_id")).getField("response_id").alias("response_id")))
    return usable.join(chosen.select("response_id"), "response_id", "left_semi")


def explode_observations(responses: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array element with its position ``pos`` (from 0) and the observation fields."""
    return (responses.select(*keep, F.posexplode("obs").alias("pos", "o"))
            .select(*keep, F.col("pos").cast("int").alias("pos"),
                    *[F.col("o").getField(f).alias(f) for f in OBSERVATION_FIELDS]))
