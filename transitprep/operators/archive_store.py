"""A store of fetched schedule archives, one partition for each archive under its manifest name.

Storing a name again replaces that archive only, so a repeated run leaves the
store as it was.  Archives kept elsewhere, such as a folder scan, can be read
with the store laid over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NAME = ["series_id", "gtfs_file"]
STORED = ("download_id long, download_url string, link_date date, fetched_at timestamp, length long, content binary, "
          "series_id string, gtfs_file string")


def is_whole_archive(content: Column | str) -> Column:
    """Whether bytes begin like a zip file and hold the directory that ends one; a cut-off download lacks it."""
    return F.startswith(content, F.lit(b"PK\x03\x04")) & F.contains(content, F.lit(b"PK\x05\x06"))


def choose_payloads(manifest: DataFrame, downloads: DataFrame) -> DataFrame:
    """One fetched payload for each manifest entry that has any, with its name and origin.

    Responses with an error status never count.  Of the others the latest whole
    archive is taken; where none is whole, the latest response, so that a version
    whose address stopped giving an archive shows up as unreadable.  The choice is
    made on light columns; only chosen contents are moved.
    """
    answered = downloads.where((F.col("http_status") == 200) & F.col("content").isNotNull())
    latest = F.max(F.struct(is_whole_archive("content").alias("whole"), "fetched_at", "download_id"))
    chosen = answered.groupBy("download_url").agg(latest["download_id"].alias("download_id"))
    entries = manifest.select(*NAME, "link_date", "download_url").join(chosen, "download_url")
    payloads = downloads.select("download_id", "fetched_at", F.length("content").cast("long").alias("length"), "content")
    return entries.join(payloads, "download_id")


def store_archives(payloads: DataFrame, path: str) -> DataFrame:
    """Store the result of ``choose_payloads`` at ``path`` and return all archives stored there."""
    spark = payloads.sparkSession
    columns = [c.strip().split()[0] for c in STORED.split(",")]
    (payloads.select(*columns).repartition(*NAME).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*NAME).parquet(path))
    return read_archives(spark, path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(path)


def laid_over(archives: DataFrame, stored: DataFrame) -> DataFrame:
    """(series_id, gtfs_file, content) of ``archives`` with those of ``stored`` in place of, or beside, them."""
    content = [*NAME, "content"]
    return archives.join(stored.select(*NAME), NAME, "left_anti").select(*content).unionByName(stored.select(*content))
