"""Incremental batch jobs driven by a high-water mark on an arrival timestamp.

Each run takes the input rows that arrived after the newest one already
processed, merges their effect into the stored table and then records the new
mark.  Results are written as a new version folder and the mark is appended
to a small state table last, so a run that stops half-way leaves the last
committed version in force and the next run simply redoes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitprep.io import write_table
from transitprep.operators import feeds as feed_ops
from transitprep.operators import ridership as apc_ops
from transitprep.sources.archives import unpack_members, with_archive_keys


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def committed(spark: SparkSession, store: str):
    """(version, mark) of the last committed run, or (0, None) for a new store."""
    if not _exists(spark, f"{store}/_state"):
        return 0, None
    row = (spark.read.parquet(f"{store}/_state").orderBy(F.col("version").desc()).limit(1).collect())
    return (row[0]["version"], row[0]["mark"]) if row else (0, None)


def _commit(spark: SparkSession, store: str, version: int, mark) -> None:
    (spark.createDataFrame([(version, mark)], "version int, mark timestamp")
     .write.mode("append").parquet(f"{store}/_state"))


# ----------------------------------------------------------------- schedule catalogue

def update_feed_catalog(archives: DataFrame, store: str) -> int:
    """Merge archives modified after the stored mark into the catalogue and quarantine; returns the new version.

    Upserts by (series_id, gtfs_file): a rewritten archive replaces its row,
    or moves to the quarantine when it is now unreadable.
    """
    spark = archives.sparkSession
    version, mark = committed(spark, store)
    new = archives if mark is None else archives.where(F.col("modification_time") > F.lit(mark))
    new_mark = new.agg(F.max("modification_time")).collect()[0][0]
    if new_mark is None:
        return version
    new = with_archive_keys(new)
    summary = feed_ops.archive_service_summary(unpack_members(new, feed_ops.SERVICE_MEMBERS)).persist()
    touched = summary.select("series_id", "gtfs_file")
    nxt = version + 1
    for name, fresh in (("catalog", feed_ops.catalog_from_summary(summary)),
                        ("rejects", feed_ops.rejects_from_summary(summary))):
        merged = fresh
        if version > 0:
            old = spark.read.parquet(f"{store}/{name}/v={version}")
            merged = old.join(touched, ["series_id", "gtfs_file"], "left_anti").unionByName(fresh)
        merged.write.mode("overwrite").parquet(f"{store}/{name}/v={nxt}")
    _commit(spark, store, nxt, new_mark)
    summary.unpersist()
    return nxt


def read_versioned(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The last committed version of a table kept by ``update_feed_catalog``."""
    version, _ = committed(spark, store)
    return spark.read.parquet(f"{store}/{name}/v={version}")


# ----------------------------------------------------------------- clean ridership

def update_clean_ridership(apc: DataFrame, store: str, until=None) -> int:
    """Merge passenger counts ingested after the mark (and up to ``until``) into the stored clean ridership.

    Every (agency, day) touched by new rows is recomputed from all its rows
    received so far, and only the day-and-route partitions holding those days
    are rewritten; rows of other agencies in those partitions are carried over.
    The recomputed partitions are staged first.  A run that stops while it puts
    them in place is finished from the staged copy by the next one.
    """
    spark = apc.sparkSession
    version, mark = committed(spark, store)
    staged_version, staged_mark = committed(spark, f"{store}/_staging")
    if staged_version > version:
        _place_staged(spark, store, staged_version, staged_mark)
        version, mark = staged_version, staged_mark
    received = apc if until is None else apc.where(F.col("ingested_at") <= F.lit(until))
    new = received if mark is None else received.where(F.col("ingested_at") > F.lit(mark))
    new_mark = new.agg(F.max("ingested_at")).collect()[0][0]
    if new_mark is None:
        return version
    data = f"{store}/ridership"
    staged_path = f"{store}/_staging/v={version + 1}"
    days = write_table(new.select("agency", "transit_date").distinct(), f"{staged_path}-days")
    recomputed = apc_ops.complete_trips(
        received.where(F.col("ingested_at") <= F.lit(new_mark)).join(days, ["agency", "transit_date"], "left_semi"))
    if version > 0:
        recomputed = write_table(recomputed, f"{staged_path}-recomputed")
        # Only the folders of touched dates are read, and their many small files only once.  Dates are bounded by the calendar.
        dates = [row.transit_date for row in days.select("transit_date").distinct().collect()]
        stored = apc_ops.read_partitioned(spark, data, schema=recomputed.schema).where(F.make_date("year", "month", "day").isin(dates))
        stored = write_table(stored.join(days.withColumn("_replaced", F.lit(True)), ["agency", "transit_date"], "left"), f"{staged_path}-stored")
        parts = write_table(recomputed.select(*apc_ops.PARTITION_COLUMNS).unionByName(
            stored.where("_replaced").select(*apc_ops.PARTITION_COLUMNS)).distinct(), f"{staged_path}-partitions")
        carried = stored.where("_replaced IS NULL").join(parts, apc_ops.PARTITION_COLUMNS, "left_semi")
        staged = recomputed.unionByName(carried.select(*recomputed.columns))
    else:
        staged = recomputed
    staged.write.mode("overwrite").parquet(staged_path)
    _commit(spark, f"{store}/_staging", version + 1, new_mark)
    _place_staged(spark, store, version + 1, new_mark)
    return version + 1


def _place_staged(spark: SparkSession, store: str, version: int, mark) -> None:
    """Put the staged partitions of ``version`` in place and commit it; repeating this changes nothing."""
    data, staged_path = f"{store}/ridership", f"{store}/_staging/v={version}"
    staged = spark.read.parquet(staged_path)
    if version == 1:  # nothing is committed yet, so whole days can be put in place at once
        apc_ops.write_partitioned(staged, data, only_present=False)
    else:
        apc_ops.write_partitioned(staged, data)
    if _exists(spark, f"{staged_path}-partitions"):
        _clear_emptied_partitions(spark, data, spark.read.parquet(f"{staged_path}-partitions"), staged)
    _commit(spark, store, version, mark)


def _clear_emptied_partitions(spark: SparkSession, data: str, parts: DataFrame, staged: DataFrame) -> None:
    """Overwrite partitions that held rows of the recomputed days but have none left with an empty file.

    A partition overwrite never touches a partition it writes no rows to, so a
    day-and-route whose only trip turned out disrupted would keep its old rows.
    Only the keys of such partitions reach the driver; they are bounded by the
    partitions this run touched.
    """
    emptied = parts.join(staged.select(*apc_ops.PARTITION_COLUMNS).distinct(), apc_ops.PARTITION_COLUMNS,
                         "left_anti").collect()
    if not emptied:
        return
    data_schema = staged.drop(*apc_ops.PARTITION_COLUMNS).schema
    for row in emptied:
        leaf = "/".join(f"{c}={row[c]}" for c in apc_ops.PARTITION_COLUMNS)
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{data}/{leaf}")


def read_clean_ridership(spark: SparkSession, store: str) -> DataFrame:
    """The stored clean ridership kept by ``update_clean_ridership``."""
    version, _ = committed(spark, store)
    staged = spark.read.parquet(f"{store}/_staging/v={version}")
    return apc_ops.read_partitioned(spark, f"{store}/ridership", schema=staged.schema)
