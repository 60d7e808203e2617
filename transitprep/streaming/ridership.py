"""Streaming ingest of passenger counts: a store without repeated records, and daily boardings.

For the store each batch is held against the stored records of the months that
it touches, so a record is kept once however late or out of order its file is
read.  A batch writes to a folder of its own number; a batch repeated after a
stop overwrites its own output only.

Daily boardings are kept in the stream's state while a service day is open.  A
day closes at 00:00 UTC four days after it, and records ingested later never
count.  Closed days are emitted once and leave the state.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitprep.functions.dates import utc_midnight_seconds
from transitprep.operators.ridership import APC_COLUMNS, row_fingerprint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

APC_SCHEMA = ("transit_date date, agency string, route_id int, trip_id bigint, direction_id int, vehicle_id int, "
              "stop_id string, stop_sequence int, arrival_time timestamp_ntz, departure_time timestamp_ntz, "
              "ons int, offs int, load int, overload_id int, disrupted boolean, remark string, "
              "ingested_at timestamp")
CLOSE_AFTER_DAYS = 4
ROUTE_DAY = ["agency", "transit_date", "route_id"]
TOTALS = "agency string, transit_date date, route_id int, boardings long, records long"
WRITERS = 8  # most files that one batch adds to a month


def apc_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Passenger-count files below ``folder`` as a stream, oldest files first."""
    reader = spark.readStream.option("pathGlobFilter", file_glob).schema(APC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _store_new(batch: DataFrame, number: int, store: str) -> None:
    """Write the distinct records of a batch that no earlier batch holds."""
    records = batch.select(*APC_COLUMNS, F.date_format("transit_date", "yyyy-MM").alias("service_month")).distinct()
    if number:
        months = [r.service_month for r in records.select("service_month").distinct().collect()]
        earlier = batch.sparkSession.read.parquet(store).where((F.col("batch") < number) & F.col("service_month").isin(months))
        records = records.subtract(earlier.select(*records.columns))
    records.repartition("service_month", F.pmod(F.col("trip_id"), F.lit(WRITERS))).write.mode("overwrite").partitionBy("service_month").parquet(f"{store}/batch={number}")


def start_dedupe_stream(apc: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep each distinct record once in a Parquet store."""
    return (apc.writeStream.foreachBatch(lambda batch, number: _store_new(batch, number, sink))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def counted(apc: DataFrame) -> DataFrame:
    """Normal records that arrived before their day closed (00:00 UTC, four days after the service day)."""
    close = utc_midnight_seconds("transit_date") + F.lit(CLOSE_AFTER_DAYS * 86400)
    return apc.where((F.col("overload_id") == 0) & (F.unix_seconds("ingested_at") < close))


def start_daily_boardings_stream(apc: DataFrame, sink: str, checkpoint: str, disorder_days: int = CLOSE_AFTER_DAYS) -> StreamingQuery:
    """Add up boardings and records per agency, day and route, each distinct record once, and emit every day once.

    A day is emitted once a counted record of a service day ``disorder_days``
    later has been read.  No record is ingested before its service day, so with
    files in order of ingestion the day is closed by then and nothing is missed;
    raise ``disorder_days`` where files come further out of order.
    Repeats are recognised by a fingerprint, so the state holds no whole records.
    """
    closes = F.timestamp_seconds(utc_midnight_seconds("transit_date") + F.lit(CLOSE_AFTER_DAYS * 86400))
    totals = (counted(apc).select(*ROUTE_DAY, "ons", closes.alias("closes"), *row_fingerprint(APC_COLUMNS))
              .withWatermark("closes", f"{disorder_days} days")
              .dropDuplicates(["closes", *ROUTE_DAY, "_h1", "_h2"])
              .groupBy("closes", *ROUTE_DAY).agg(F.sum("ons").alias("boardings"), F.count(F.lit(1)).alias("records")))
    return (totals.writeStream.format("parquet").outputMode("append").option("path", sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def closed_days(spark: SparkSession, sink: str) -> DataFrame:
    """Totals of the days that the stream has emitted."""
    return spark.read.schema(TOTALS).parquet(sink).select(*ROUTE_DAY, F.coalesce("boardings", F.lit(0)).cast("long").alias("boardings"), "records")


def open_days(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Totals so far of the days that are still open, read from the stream's state."""
    operators = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'").collect()
    state = spark.read.format("statestore").option("operatorId", operators[0].operatorId).load(checkpoint)
    total, records = (F.col("value")[name] for name in state.schema["value"].dataType.names)
    return state.select(*[F.col("key")[c].alias(c) for c in ROUTE_DAY], F.coalesce(total, F.lit(0)).cast("long").alias("boardings"), records.alias("records"))


def read_daily_boardings(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """Totals of all days read so far, closed or still open."""
    return closed_days(spark, sink).unionByName(open_days(spark, checkpoint))
