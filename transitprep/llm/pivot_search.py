"""Exact search for the vectors with the highest inner products, through a pivot-distance index.

Every vector is filed under its nearest pivot, by its distance from it.  A run of
neighbouring entries is an annulus around the pivot.  By the triangle inequality
no vector of an annulus is nearer to a query than the gap between the query's own
distance from the pivot and the annulus, and so its inner product is bounded too.
Annuli are searched by falling bound until the bound is below a query's k-th best.

Vectors get one more dimension that gives all of them the same length, which
makes the nearest vector the one with the highest inner product.

Vectors that are null or hold null or non-finite components take no part.
Shorter vectors count as ending in zeros.  Repeated ids are separate entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitprep.io import write_table
from transitprep.session import scratch_dir

N_PIVOTS = 128
ANNULUS = 256
CHUNK = 65_536
QUERY_BLOCK = 8_192
# Distances are rounded; a bound has to stay above what rounding can hide.
SLACK = 1e-6


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine, F.lit(False))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def _distances(rows: np.ndarray, lengths: np.ndarray, pivots: np.ndarray, pivot_lengths: np.ndarray) -> np.ndarray:
    """Distances in the space with the levelled lengths; both arguments hold the extra dimension's square in ``lengths``."""
    extra = np.sqrt(lengths)[:, None] - np.sqrt(pivot_lengths)[None, :]
    square = (rows**2).sum(1)[:, None] + (pivots**2).sum(1)[None, :] - 2 * rows @ pivots.T + extra**2
    return np.sqrt(np.maximum(square, 0))


class PivotIndex:
    """A stored table (pivot, distance, id, vector), range-partitioned by its first three columns."""

    def __init__(self, vectors: DataFrame, id_column: str, vector: str, n_pivots: int = N_PIVOTS):
        spark = vectors.sparkSession
        rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"),
                              F.col(f"`{vector}`").cast("array<double>").alias("vector")).filter(usable(F.col("vector")))
        square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
        size = rows.agg(F.max(F.size("vector")), F.max(square)).first()
        self.width, self.longest = size[0] or 0, size[1] or 0.0
        # Any vectors will do as pivots; these are spread over the table by a hash, copies once.
        chosen = rows.groupBy("vector").agg(F.min("id").alias("id")).orderBy(F.xxhash64("id"), "id").limit(n_pivots).toPandas()
        self.pivots, self.pivot_ids = _matrix(chosen["vector"], self.width), chosen["id"].to_numpy(np.int64)
        pivots, width, longest = self.pivots, self.width, self.longest

        def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                own = _matrix(batch["vector"], width)
                gaps = _distances(own, _extra(own, longest), pivots, _extra(pivots, longest))
                nearest = gaps.argmin(1) if len(own) else np.zeros(0, int)
                yield batch.assign(pivot=nearest, distance=gaps[np.arange(len(own)), nearest])

        index = rows.mapInPandas(filed, "id long, vector array<double>, pivot int, distance double")
        order = ["pivot", "distance", "id"]
        self.table = write_table(index.repartitionByRange(*order).sortWithinPartitions(*order), scratch_dir(spark, "pivot-index"))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """(query_id, rank, id, score) for the queries (id, vector): the ``k`` best entries with other ids.

        Ties go to the smaller id.  Queries are taken in blocks of bounded size,
        each of which is held against the whole index.
        """
        queries = queries.select("id", "vector").filter(usable(F.col("vector")))
        blocks = -(-queries.count() // QUERY_BLOCK) or 1
        found = None
        for block in range(blocks):
            asked = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
            part = self.table.mapInPandas(_searched(self, asked, k), "query_id long, id long, score double")
            found = part if found is None else found.union(part)
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _extra(rows: np.ndarray, longest: float) -> np.ndarray:
    return np.maximum(longest - (rows**2).sum(1), 0)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _searched(index: PivotIndex, asked: pd.DataFrame, k: int):
    query_ids = asked["id"].to_numpy(np.int64)
    pivots, pivot_ids, longest, width = index.pivots, index.pivot_ids, index.longest, index.width
    own = _matrix(asked["vector"], width)
    gaps = _distances(own, np.zeros(len(own)), pivots, _extra(pivots, longest))
    lengths = (own**2).sum(1)
    # The pivots are entries themselves, so a query's k-th best among them is a first floor.
    floor = np.full(len(own), -np.inf)
    if len(pivots) > k:
        scores = np.where(pivot_ids[None, :] == query_ids[:, None], -np.inf, own @ pivots.T)
        floor = np.sort(scores, 1)[:, -k]

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = np.full((len(own), k), -np.inf), np.full((len(own), k), np.iinfo(np.int64).max)
        for batch in _chunks(batches):
            vectors, ids = _matrix(batch["vector"], width), batch["id"].to_numpy(np.int64)
            pivot, distance = batch["pivot"].to_numpy(), batch["distance"].to_numpy()
            cuts = np.flatnonzero(np.diff(pivot)) + 1
            edges = np.unique(np.concatenate([[0, len(ids)], cuts, np.arange(0, len(ids), ANNULUS)]))
            starts, ends = edges[:-1], edges[1:]
            ring = gaps[:, pivot[starts]]
            inner, outer = np.minimum.reduceat(distance, starts), np.maximum.reduceat(distance, starts)
            near = np.maximum(np.maximum(inner - ring, ring - outer), 0)
            near = np.maximum(near - SLACK * (1 + ring), 0)
            bound = (lengths[:, None] + longest - near**2) / 2
            bound += SLACK * (1 + np.abs(bound))
            for a in np.argsort(-bound.max(0, initial=-np.inf), kind="stable"):
                ask = np.flatnonzero(bound[:, a] >= np.maximum(floor, top[0][:, -1]))
                if len(ask):
                    rows = slice(starts[a], ends[a])
                    scores = own[ask] @ vectors[rows].T
                    names = np.broadcast_to(ids[rows], scores.shape)
                    scores = np.where(names == query_ids[ask][:, None], -np.inf, scores)
                    top[0][ask], top[1][ask] = _best(np.hstack([top[0][ask], scores]), np.hstack([top[1][ask], names]), k)
        row, column = np.nonzero(np.isfinite(top[0]))
        yield pd.DataFrame({"query_id": query_ids[row], "id": top[1][row, column], "score": top[0][row, column]})

    return searched


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches put together up to ``CHUNK`` rows."""
    held, size = [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            size += len(batch)
        if size >= CHUNK:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)
