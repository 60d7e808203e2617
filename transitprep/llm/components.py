"""Connected components of an undirected graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitprep.io import write_table
from transitprep.session import scratch_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) that is not the smallest of its component.

    ``component`` is the smallest node reachable.  Each round hangs the
    neighbours of every node below the smallest one, first the larger neighbours
    and then the smaller ones, until nothing moves; the number of rounds grows
    with the logarithm of the longest path.  Only a count and a checksum reach
    the driver.
    """
    spark = edges.sparkSession
    links = edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    before = None
    while True:
        links = write_table(links, scratch_dir(spark, "components"))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return links
        before = state
        both = links.union(links.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = (both.join(lowest, "node").filter("component > node")
                  .select(F.col("component").alias("node"), F.col("low").alias("component")).distinct())
        lowest = larger.groupBy("node").agg(F.min("component").alias("low"))
        moved = larger.join(lowest, "node")
        links = (moved.select("node", F.col("low").alias("component"))
                 .union(moved.filter("component != low").select("component", "low")).distinct())
