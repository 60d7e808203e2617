"""Jobs that take in, compare and merge whole schedule archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitprep import tables
from transitprep.io import write_table
from transitprep.operators import archive_store as ops
from transitprep.operators import feeds as feed_ops
from transitprep.operators import version_contents
from transitprep.plans import feeds, links
from transitprep.session import output_dir, shared_dir

# The range of publication dates that is taken in by default.
START_DATE, END_DATE = "2023-10-01", "2024-09-30"


def store_feed_archives(spark: SparkSession, data_dir: str, companies: list[str] | None = None, start: str | None = links.START_DATE,
                        end: str | None = None, store: str | None = None) -> DataFrame:
    """Store the fetched archives of the listed versions under their manifest names; returns the whole store.

    Give ``store`` to add to an existing store.  Archives of other names stay as they are.
    """
    chosen = ops.choose_payloads(links.manifest(spark, data_dir, companies, start, end), tables.load(spark, data_dir, "archive_downloads"))
    return ops.store_archives(chosen, store or f"{output_dir(spark, 'store_feed_archives')}/archives")


def refresh_feed_timelines(spark: SparkSession, data_dir: str, companies: list[str] | None = None, start: str | None = START_DATE,
                           end: str | None = END_DATE, store: str | None = None) -> DataFrame:
    """Take in the versions listed from ``start`` to ``end``, as fetched, and resolve which version is in force when.

    Fetched archives replace those of the same name among the scanned ones or
    join them; scanned archives are not rewritten.  ``refreshed`` marks versions
    whose archive came from this run's downloads.  The manifest, the catalogue,
    the archives that can't be read and both timelines are written as well.
    With ``store`` the fetched archives are kept there for later runs, and a run
    that finds nothing new changes nothing.
    """
    out = output_dir(spark, "refresh_feed_timelines")
    wanted = write_table(links.manifest(spark, data_dir, companies, start, end), f"{out}/manifest")
    chosen = ops.choose_payloads(wanted, tables.load(spark, data_dir, "archive_downloads"))
    names = write_table(chosen.select(*ops.NAME), f"{out}/refreshed")
    stored = ops.store_archives(chosen, store or f"{out}/archives")
    catalog, _ = feeds.write_catalog(ops.laid_over(feeds.archives(spark, data_dir), stored), out)
    _, timeline = feeds.write_oldest_first(catalog, out)
    return (timeline.join(names.withColumn("refreshed", F.lit(True)), ops.NAME, "left")
            .select(*timeline.columns, F.coalesce("refreshed", F.lit(False)).alias("refreshed")))


def reposted_feed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads whose service days or routes differ from the stored archive that they would replace."""
    shared_dir(spark)
    fetched = (tables.load(spark, data_dir, "archive_downloads").where("http_status = 200 AND content IS NOT NULL")
               .select("download_id", "download_url", F.col("content").alias("downloaded")))
    stored = feeds.archives(spark, data_dir).select(*ops.NAME, F.col("content").alias("stored"))
    pairs = links.manifest(spark, data_dir).select(*ops.NAME, "download_url").join(fetched, "download_url").join(stored, ops.NAME)
    return version_contents.content_changes(pairs)


def merge_feed_versions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One continuous schedule per agency: for every day the services of the version in force.

    The schedule is also written as one archive per agency, in the layout of the
    stored archives, to ``{out}/feed_archives.parquet``.
    """
    shared_dir(spark)
    out = out or output_dir(spark, "merge_feed_versions")
    catalog, running, routes = version_contents.version_contents(feeds.archives(spark, data_dir))
    timeline = feed_ops.oldest_first_resolved(feed_ops.oldest_first_raw(catalog))
    services = write_table(version_contents.merged_services(feed_ops.oldest_first_days(timeline), running), f"{out}/services")
    write_table(version_contents.merged_archives(services, routes), f"{out}/feed_archives.parquet")
    return services
