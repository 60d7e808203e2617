"""Version links on listing pages, download manifests and their reconciliation with stored archives.

Pages are keyed by URL.  An agency's seed page is ``base_url || listing_path``;
its pagination links (``href`` containing ``p=``) name further pages; the other
anchors whose text is a date are version links.  Everything here is joins and
column expressions over the anchors table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitprep.functions.dates import compact_date, link_date
from transitprep.functions.urls import last_segment, second_last_segment, url_host

MANIFEST_COLUMNS = ["series_id", "gtfs_file", "link_date", "url", "download_url"]


def successful(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 and a body."""
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest successful fetch of each URL (ties to the greater page id), chosen on light columns."""
    ok = successful(pages)
    chosen = ok.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).getField("page_id").alias("page_id"))
    return ok.join(chosen.select("page_id"), "page_id", "left_semi")


def seeds(sources: DataFrame) -> DataFrame:
    """Per agency: its series id (the listing path's second-last segment), base URL and seed page URL."""
    return sources.select(second_last_segment("listing_path").alias("series_id"), "base_url",
                          F.concat("base_url", "listing_path").alias("url"))


def page_links(anchors: DataFrame, page_urls: DataFrame) -> DataFrame:
    """Unclassed anchors with an href, labelled with the URL of their page."""
    return (anchors.where(F.col("pos").isNotNull() & F.col("class").isNull() & F.col("href").isNotNull())
            .join(page_urls.select("page_id", F.col("url").alias("page_url")), "page_id")
            .select("page_url", "pos", "href", "text"))


def is_pagination(href: str = "href"):
    """Whether an href names another listing page (contains ``p=``)."""
    return F.col(href).contains("p=")


def pagination_links(links: DataFrame, base: DataFrame) -> DataFrame:
    """Pages named by pagination anchors (``href`` containing ``p=``), made absolute by concatenation.

    ``links`` is ``page_links``; ``base`` maps each ``page_url`` to its agency's
    ``series_id`` and ``base_url``.
    """
    return (base.join(links.where(is_pagination()), "page_url")
            .select("series_id", "base_url", F.concat("base_url", "href").alias("page_url")))


def dated_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Non-pagination anchors of ``pages`` whose text is a date, as (series_id, link_date, url)."""
    return (pages.join(links.where(~is_pagination()), "page_url")
            .select("series_id", link_date("text").alias("link_date"), F.concat("base_url", "href").alias("url"))
            .where(F.col("link_date").isNotNull()))


def filter_link_dates(links: DataFrame, start=None, end=None) -> DataFrame:
    """Keep links dated within [start, end]; either bound may be omitted."""
    if start is not None:
        links = links.where(F.col("link_date") >= F.lit(start).cast("date"))
    if end is not None:
        links = links.where(F.col("link_date") <= F.lit(end).cast("date"))
    return links


def collect_links(sources: DataFrame, links: DataFrame, start=None, end=None, hops: int = 1) -> DataFrame:
    """Dated version links reachable from each seed page within ``hops`` pagination steps.

    ``links`` is ``page_links`` of the pages in use.  Only pages named by the
    previous step are visited; a page found at a later step is not followed.
    """
    frontier = seeds(sources).select("series_id", "base_url", F.col("url").alias("page_url"))
    visited = frontier
    for _ in range(hops):
        nxt = pagination_links(links, frontier)
        frontier = nxt.join(visited, ["series_id", "base_url", "page_url"], "left_anti").distinct()
        visited = visited.unionByName(frontier)
    return filter_link_dates(dated_links(links, visited.distinct()), start, end).distinct()


def name_links(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Archive name per link from the URL's last segment; links whose segment holds the host are dropped.

    A ``yyyyMMdd`` segment is the name; ``latest`` becomes the link date as
    ``yyyyMMdd``; anything else is kept as it is.
    """
    host = seeds(sources).select("series_id", url_host("base_url").alias("_host"))
    seg = last_segment("url")
    name = (F.when(compact_date(seg).isNotNull(), seg)
            .when(seg == "latest", F.date_format("link_date", "yyyyMMdd"))
            .otherwise(seg))
    return (links.join(host, "series_id", "left")
            .where(F.col("_host").isNull() | ~seg.contains(F.col("_host")))
            .select("series_id", name.alias("name"), "link_date", "url",
                    F.concat("url", F.lit("/download")).alias("download_url")))


def manifest_overwrite(named: DataFrame) -> DataFrame:
    """One link per (series, archive name): the greatest by (link_date, url) wins."""
    winner = (named.withColumn("gtfs_file", F.concat("name", F.lit(".zip")))
              .groupBy("series_id", "gtfs_file")
              .agg(F.max(F.struct("link_date", "url", "download_url")).alias("w")))
    return winner.select("series_id", "gtfs_file", F.col("w.link_date").alias("link_date"),
                         F.col("w.url").alias("url"), F.col("w.download_url").alias("download_url"))


def manifest_keep_existing(named: DataFrame, existing: DataFrame) -> DataFrame:
    """Every link kept; a colliding name takes the least number of '-1' suffixes not stored nor taken earlier.

    ``existing`` holds (series_id, gtfs_file) of stored archives.  Names that
    differ only in such suffixes can collide, so they are given out together,
    in (link_date, url) order; such a group is one date of one agency.
    """
    def given_out(links: pd.DataFrame) -> pd.DataFrame:
        taken, files = set(links["stored"].iloc[0]), []
        for name in links.sort_values(["link_date", "url"])["name"]:
            while name in taken:
                name += "-1"
            taken.add(name)
            files.append(f"{name}.zip")
        return links.sort_values(["link_date", "url"]).assign(gtfs_file=files)[MANIFEST_COLUMNS]

    stem = F.regexp_replace("gtfs_file", r"\.zip$", "")
    stored = (existing.where(F.col("gtfs_file").endswith(".zip"))
              .groupBy("series_id", F.regexp_replace(stem, "(-1)+$", "").alias("base")).agg(F.collect_set(stem).alias("stored")))
    links = (named.withColumn("base", F.regexp_replace("name", "(-1)+$", "")).join(stored, ["series_id", "base"], "left")
             .withColumn("stored", F.coalesce("stored", F.array().cast("array<string>"))))
    kinds = {**dict(links.dtypes), "gtfs_file": "string"}
    return links.groupBy("series_id", "base").applyInPandas(given_out, ", ".join(f"{c} {kinds[c]}" for c in MANIFEST_COLUMNS))


def stored_archives(archives: DataFrame) -> DataFrame:
    """(series_id, gtfs_file, length) of stored archives from their paths."""
    return archives.select(second_last_segment("path").alias("series_id"), last_segment("path").alias("gtfs_file"),
                           "length")


def pending(manifest: DataFrame, stored: DataFrame) -> DataFrame:
    """Manifest entries without a non-empty stored archive of that name in that series."""
    usable = stored.where(F.col("length") > 0).select("series_id", "gtfs_file")
    return manifest.join(usable, ["series_id", "gtfs_file"], "left_anti").select(*MANIFEST_COLUMNS)


def reconcile(manifest: DataFrame, stored: DataFrame) -> DataFrame:
    """Full outer match of manifest entries and stored files, limited to series in the manifest."""
    series = manifest.select("series_id").distinct()
    files = stored.join(series, "series_id", "left_semi")
    m = manifest.select("series_id", "gtfs_file", "link_date", F.lit(True).alias("_listed"))
    j = m.join(files, ["series_id", "gtfs_file"], "full_outer")
    status = (F.when(F.col("length").isNull(), F.lit("missing"))
              .when(F.col("length") == 0, F.lit("empty"))
              .when(F.col("_listed").isNull(), F.lit("unlisted"))
              .otherwise(F.lit("stored")))
    return j.select("series_id", "gtfs_file", status.alias("status"), "link_date", F.col("length").cast("long"))
