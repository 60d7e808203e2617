"""Streaming parse of arriving weather responses into the station-month observation table.

Each micro-batch parses its responses, quarantines the unusable ones, picks
the newest usable response per (location, month) and replaces the stored
observations of that station-month only when it is newer, by (fetched_at,
response_id), than what is stored.  Observations are partitioned by location
and month, so a replacement rewrites one partition.  An index of stored
winners is appended per batch; a replayed batch ignores its own earlier index
entries and recomputes the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitprep.sources.weather import explode_observations, latest_usable, with_observations

RESPONSE_SCHEMA = ("response_id bigint, location_id string, start_date string, end_date string, units string, "
                   "fetched_at timestamp, http_status int, body string")
KEYS = ["location_id", "start_date"]


def response_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored response files below ``folder`` as a stream, oldest files first."""
    reader = spark.readStream.option("pathGlobFilter", file_glob).schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def observations_batch(store: str):
    """The micro-batch writer: quarantine, then replace station-months with newer responses."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = with_observations(batch).persist()
        (parsed.where(F.col("reason").isNotNull()).select("response_id", "location_id", "start_date", "reason")
         .write.mode("overwrite").parquet(f"{store}/rejects/batch_id={batch_id}"))
        winners = latest_usable(parsed, KEYS)
        if _path_exists(spark, f"{store}/index"):
            current = (spark.read.parquet(f"{store}/index").where(F.col("batch_id") < batch_id)
                       .groupBy(*KEYS).agg(F.max(F.struct("fetched_at", "response_id")).alias("_cur")))
            winners = (winners.join(current, KEYS, "left")
                       .where(F.col("_cur").isNull() | (F.struct("fetched_at", "response_id") > F.col("_cur")))
                       .drop("_cur"))
        winners = winners.persist()
        rows = explode_observations(winners.withColumn("month_start", F.to_date("start_date", "yyyyMMdd")),
                                    ["location_id", "month_start", "response_id"])
        (rows.repartition("location_id", "month_start").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("location_id", "month_start")
         .parquet(f"{store}/observations"))
        (winners.select(*KEYS, "fetched_at", "response_id").write.mode("overwrite")
         .parquet(f"{store}/index/batch_id={batch_id}"))
        winners.unpersist()
        parsed.unpersist()

    return run


def start_observation_stream(responses: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Start the observation stream; it processes every present file and stops."""
    return (responses.writeStream.foreachBatch(observations_batch(store))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_observations(spark: SparkSession, store: str) -> DataFrame:
    """The current observation table."""
    return spark.read.parquet(f"{store}/observations")
