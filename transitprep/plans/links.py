"""Jobs over stored listing pages: anchors, version links, download manifests and crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitprep import tables
from transitprep.functions.urls import second_last_segment, without_query
from transitprep.io import write_table
from transitprep.operators import links as ops
from transitprep.session import output_dir, shared_dir
from transitprep.sources.html import extract_anchors

START_DATE = "2023-10-01"


def sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agencies whose archive listings are stored."""
    return tables.load(spark, data_dir, "feed_sources")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fetches of listing pages."""
    return tables.load(spark, data_dir, "listing_pages")


def listing_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor of every successful fetch's first row container, in document order."""
    anchors = extract_anchors(ops.successful(pages(spark, data_dir)))
    return anchors.where(F.col("pos").isNotNull()).select("page_id", "pos", "href", "class", "text")


def _links_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = ops.latest_pages(pages(spark, data_dir))
    return ops.page_links(extract_anchors(latest), latest)


def resolve_sources(srcs: DataFrame, companies: list[str] | None) -> DataFrame:
    """Restrict the sources to ``companies``; an unknown company is an error naming it."""
    if companies is None:
        return srcs
    wanted = srcs.sparkSession.createDataFrame([(c,) for c in companies], "company string")
    missing = [r.company for r in wanted.join(srcs, "company", "left_anti").collect()]
    if missing:
        raise ValueError(f"unknown companies (not in feed_sources): {', '.join(sorted(missing))}")
    return srcs.join(wanted, "company", "left_semi")


def feed_links(spark: SparkSession, data_dir: str, companies: list[str] | None = None,
               start: str | None = START_DATE, end: str | None = None) -> DataFrame:
    """Dated version links of the chosen companies between ``start`` and ``end``, one pagination hop."""
    srcs = resolve_sources(sources(spark, data_dir), companies)
    return ops.collect_links(srcs, _links_in_use(spark, data_dir), start, end, hops=1)


def collect_feed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated version links of every agency from its seed page and the pages it paginates to."""
    return feed_links(spark, data_dir)


def manifest(spark: SparkSession, data_dir: str, companies: list[str] | None = None,
             start: str | None = START_DATE, end: str | None = None) -> DataFrame:
    """Download manifest (overwrite naming) of the links dated from ``start`` to ``end``, as a lazy DataFrame."""
    srcs = resolve_sources(sources(spark, data_dir), companies)
    links = ops.collect_links(srcs, _links_in_use(spark, data_dir), start, end, hops=1)
    return ops.manifest_overwrite(ops.name_links(links, srcs))


def build_download_manifest(spark: SparkSession, data_dir: str, companies: list[str] | None = None,
                            start: str | None = START_DATE, end: str | None = None) -> DataFrame:
    """What to fetch and what to call it; the manifest is written as a table."""
    return write_table(manifest(spark, data_dir, companies, start, end),
                       f"{output_dir(spark, 'build_download_manifest')}/manifest")


def build_download_manifest_keep_existing(spark: SparkSession, data_dir: str, companies: list[str] | None = None,
                                          start: str | None = START_DATE, end: str | None = None) -> DataFrame:
    """Download manifest that never replaces a stored or earlier archive: colliding names get ``-1`` suffixes."""
    srcs = resolve_sources(sources(spark, data_dir), companies)
    links = ops.collect_links(srcs, _links_in_use(spark, data_dir), start, end, hops=1)
    stored = ops.stored_archives(tables.load(spark, data_dir, "feed_archives"))
    return ops.manifest_keep_existing(ops.name_links(links, srcs), stored)


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entries with no non-empty stored archive yet, to restart the fetcher."""
    stored = ops.stored_archives(tables.load(spark, data_dir, "feed_archives"))
    return ops.pending(manifest(spark, data_dir), stored)


def manifest_vs_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entries and stored archives matched: missing, empty, unlisted or stored."""
    stored = ops.stored_archives(tables.load(spark, data_dir, "feed_archives"))
    return ops.reconcile(manifest(spark, data_dir), stored)


def crawl_listing_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages reachable from each seed through pagination links, any number of hops, with the least hop count.

    Breadth-first: each round is one join of the new frontier with the link
    table; the reached set is checkpointed every round so the plan does not
    grow with the number of hops.  It stops when a round reaches nothing new.
    """
    srcs = sources(spark, data_dir)
    latest = ops.latest_pages(pages(spark, data_dir))
    links = ops.page_links(extract_anchors(latest), latest)
    base = ops.seeds(srcs).select("series_id", "base_url")
    # A pagination href is made absolute with the base URL of the agency that reached the page.
    edges = (links.where(ops.is_pagination()).select("page_url", "href")).persist()
    stored_urls = ops.successful(pages(spark, data_dir)).select("url").distinct()
    frontier = ops.seeds(srcs).select("series_id", "url").withColumn("hops", F.lit(0))
    shared_dir(spark)
    reached = frontier.checkpoint()
    frontier = reached
    hop = 0
    while True:
        hop += 1
        step_edges = edges.join(frontier.select("series_id", F.col("url").alias("page_url")), "page_url") \
            .join(base, "series_id").select("series_id", "page_url", F.concat("base_url", "href").alias("target"))
        nxt = (step_edges.select("series_id", F.col("target").alias("url")).distinct()
               .join(reached.select("series_id", "url"), ["series_id", "url"], "left_anti")
               .withColumn("hops", F.lit(hop)))
        nxt = nxt.checkpoint()
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt
    edges.unpersist()
    return (reached.join(stored_urls.withColumn("stored", F.lit(True)), "url", "left")
            .select("series_id", "url", F.col("hops").cast("int"), F.coalesce("stored", F.lit(False)).alias("stored")))


def listing_fetch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency: fetch attempts, failures, distinct and refetched URLs, and pages without a version container."""
    p = pages(spark, data_dir).withColumn("series_id", second_last_segment(without_query("url")))
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    containers = (extract_anchors(ops.successful(pages(spark, data_dir)))
                  .groupBy("page_id").agg(F.max("has_container").alias("has_container")))
    per_url = p.groupBy("series_id", "url").agg(F.count(F.lit(1)).alias("n"))
    fetch = (p.join(containers, "page_id", "left")
             .groupBy("series_id")
             .agg(F.count(F.lit(1)).alias("fetches"),
                  F.count_if(~F.coalesce(ok, F.lit(False))).alias("failed"),
                  F.count_if(F.coalesce(ok, F.lit(False)) & ~F.coalesce("has_container", F.lit(False)))
                  .alias("no_container")))
    urls = per_url.groupBy("series_id").agg(F.count(F.lit(1)).alias("urls"),
                                            F.count_if(F.col("n") > 1).alias("refetched"))
    return fetch.join(urls, "series_id").select("series_id", "fetches", "failed", "urls", "refetched", "no_container")
