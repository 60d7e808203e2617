"""Streaming and incremental jobs run to completion over the stored tables.

Each job uses a fresh folder below the shared checkpoint directory for its
checkpoint and output, runs the stream with an available-now trigger (every
file present is processed, then the query stops) and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitprep import tables
from transitprep.operators import feeds as feed_ops
from transitprep.operators.ridership import APC_COLUMNS, PARTITION_COLUMNS
from transitprep.plans.weather import OBSERVATION_COLUMNS
from transitprep.session import scratch_dir
from transitprep.streaming import feeds as feed_stream
from transitprep.streaming import incremental
from transitprep.streaming import ridership as apc_stream
from transitprep.streaming import weather as weather_stream


def _files_of(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern of a stored table, which is a single file or a folder of part files."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    single = any(file.endswith(f"/{name}.parquet") for file in spark.read.parquet(path).inputFiles()[:1])
    return (data_dir, f"{name}.parquet") if single else (path, "*.parquet")


def feed_catalog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue built by a file stream over the stored archives, then read back."""
    base = scratch_dir(spark, "feed_catalog_stream")
    src = feed_stream.archive_stream(spark, *_files_of(spark, data_dir, "feed_archives"))
    feed_stream.start_catalog_stream(src, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return feed_stream.read_stream_catalog(spark, f"{base}/out")


def weather_stream_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation table built by a stream of stored responses, newest response per month winning."""
    base = scratch_dir(spark, "weather_stream_observations")
    src = weather_stream.response_stream(spark, *_files_of(spark, data_dir, "weather_responses"))
    weather_stream.start_observation_stream(src, f"{base}/store", f"{base}/checkpoint").awaitTermination()
    return weather_stream.read_observations(spark, f"{base}/store").select(*OBSERVATION_COLUMNS)


def ridership_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct passenger-count records written once each by a checkpointed stream."""
    base = scratch_dir(spark, "ridership_stream_dedupe")
    src = apc_stream.apc_stream(spark, *_files_of(spark, data_dir, "apc_events"))
    apc_stream.start_dedupe_stream(src, f"{base}/store", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/store").select(*APC_COLUMNS)


def ridership_stream_daily_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily boardings per route from a stream that emits each day as it closes, with the days still open at its end."""
    base = scratch_dir(spark, "ridership_stream_daily_boardings")
    src = apc_stream.apc_stream(spark, *_files_of(spark, data_dir, "apc_events"))
    apc_stream.start_daily_boardings_stream(src, f"{base}/store", f"{base}/checkpoint").awaitTermination()
    return apc_stream.read_daily_boardings(spark, f"{base}/store", f"{base}/checkpoint")


def _cutoffs(df: DataFrame, col: str, parts: int) -> list:
    """Arrival times splitting the table into ``parts`` runs (a handful of quantiles, not the data)."""
    probs = [i / parts for i in range(1, parts)]
    qs = df.select(F.unix_micros(F.col(col)).alias("_t")).approxQuantile("_t", probs, 0.001)
    return sorted({int(q) for q in qs})


def incremental_feed_catalog(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Catch the catalogue up in several runs as archives arrive, then return the current catalogue."""
    store = scratch_dir(spark, "incremental_feed_catalog")
    archives = tables.load(spark, data_dir, "feed_archives")
    for cut in _cutoffs(archives, "modification_time", runs):
        arrived = archives.where(F.unix_micros("modification_time") <= F.lit(cut))
        incremental.update_feed_catalog(arrived, store)
    incremental.update_feed_catalog(archives, store)
    return incremental.read_versioned(spark, store, "catalog").select(*feed_ops.CATALOG_COLUMNS)


def upsert_ridership_days(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Merge passenger counts into the stored clean ridership in several runs as they arrive."""
    store = scratch_dir(spark, "upsert_ridership_days")
    apc = tables.load(spark, data_dir, "apc_events")
    for cut in _cutoffs(apc, "ingested_at", runs):
        incremental.update_clean_ridership(apc, store, until=F.timestamp_micros(F.lit(cut)))
    incremental.update_clean_ridership(apc, store)
    stored = incremental.read_clean_ridership(spark, store)
    return stored.select(*APC_COLUMNS, *[c for c in PARTITION_COLUMNS if c != "route_id"])
