"""Streaming catalogue of schedule archives as files land in storage.

Each micro-batch unpacks only its new archives and writes its catalogue rows
and rejects under a folder named by the batch id.  A replayed batch (after a
stop before its commit) overwrites its own folder, so the result holds no
duplicates; the checkpoint records which files were processed.  Reading the
catalogue keeps, per archive, the outcome of the latest batch that saw it, so
a rewritten archive replaces its row or removes it when now unreadable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitprep.operators import feeds as ops
from transitprep.sources.archives import unpack_members, with_archive_keys

ARCHIVE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def archive_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored archive rows (path, modification_time, length, content) as a file stream, oldest files first."""
    reader = spark.readStream.option("pathGlobFilter", file_glob).schema(ARCHIVE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def catalog_batch(out: str):
    """The micro-batch writer: catalogue rows and rejects of one batch, under its batch id."""
    def run(batch: DataFrame, batch_id: int) -> None:
        summary = ops.archive_service_summary(
            unpack_members(with_archive_keys(batch), ops.SERVICE_MEMBERS)).persist()
        ops.catalog_from_summary(summary).write.mode("overwrite").parquet(f"{out}/catalog/batch_id={batch_id}")
        ops.rejects_from_summary(summary).write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")
        summary.unpersist()

    return run


def start_catalog_stream(archives: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the catalogue stream; with ``available_now`` it processes every present file and stops."""
    writer = archives.writeStream.foreachBatch(catalog_batch(out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_outcome(spark: SparkSession, out: str) -> DataFrame:
    cat = spark.read.parquet(f"{out}/catalog").withColumn("_readable", F.lit(True))
    rej = (spark.read.parquet(f"{out}/rejects").select("series_id", "gtfs_file", "batch_id")
           .withColumn("_readable", F.lit(False)))
    both = cat.unionByName(rej, allowMissingColumns=True)
    w = Window.partitionBy("series_id", "gtfs_file").orderBy(F.col("batch_id").desc(), F.col("_readable").asc())
    return both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)


def read_stream_catalog(spark: SparkSession, out: str) -> DataFrame:
    """Current catalogue written by the stream."""
    return (_latest_outcome(spark, out).where(F.col("_readable"))
            .select(*ops.CATALOG_COLUMNS))


def read_stream_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Current quarantine written by the stream."""
    rej = spark.read.parquet(f"{out}/rejects")
    current = _latest_outcome(spark, out).where(~F.col("_readable")).select("series_id", "gtfs_file", "batch_id")
    return rej.join(current, ["series_id", "gtfs_file", "batch_id"], "left_semi").drop("batch_id")
