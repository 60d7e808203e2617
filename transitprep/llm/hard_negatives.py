"""Hard negatives for contrastive training: for each anchor and positive, vectors of other labels that score nearly as high.

Scores are inner products of whole-number vectors, exact at the speed of 32-bit
matrix products.  The vectors are reduced modulo several small primes.  For each
prime a product of the remainders stays below 2^24, where 32-bit floats hold every
whole number, and the Chinese remainder theorem rebuilds the signed score.

Anchors are taken in blocks of bounded size.  Each block is held against all
vectors twice: for the positives, and for the negatives in the score window that
each positive sets.  Tasks keep the best few of their own vectors, so only those
are shuffled.

Vectors or labels that are null take no part.  Shorter vectors count as ending in
zeros.  Ties go to the smaller id.  Of rows that share an id the one with the
smallest label, then vector, counts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitprep.io import write_table
from transitprep.llm.matrix_blocks import pack, store_blocks, unpacked
from transitprep.session import scratch_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANCHOR_BYTES = 16 << 20
TILE = 512  # anchors scored at once in a task
NOTHING = np.iinfo(np.int64).min + 1
FOUND = "anchor_id long, window int, id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def moduli(width: int, largest: int) -> list[int]:
    """The largest primes whose products of remainders stay exact in 32-bit floats, enough for scores up to ``largest``."""
    half = isqrt(2**24 // max(width, 1))
    chosen = []
    for p in range(2 * half + 1, 2, -2):
        if prod(chosen) > 2 * largest:
            break
        if all(p % q for q in range(3, isqrt(p) + 1, 2)):
            chosen.append(p)
    if prod(chosen) <= 2 * largest or prod(chosen) >= 2**63:
        raise ValueError(f"scores up to {largest} of vectors with {width} components can't be kept exact")
    return chosen


def _balanced(values: np.ndarray, p: int) -> np.ndarray:
    """Remainders between -p/2 and p/2."""
    return (values + p // 2) % p - p // 2


def remainders(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [_balanced(vectors, p).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all pairs of rows, given their remainders."""
    total, step = 0, 1
    for a, b, p in zip(left, right, primes):
        # The next digit makes the sum right modulo p as well and leaves it right modulo the earlier primes.
        missing = (a @ b.T).astype(np.int64) - total
        total = total + step * _balanced(_balanced(missing, p) * pow(step, -1, p), p)
        step *= p
    return total


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: tuple[int, int] = (1, 2),
                   high: tuple[int, int] = (19, 20)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has (id long, label long, vector array<long>) and ``anchors`` the
    ids to mine for.  An anchor's positives are the ``positives`` other vectors
    of its label with the highest scores.  Negatives have another label and a
    score from ``low`` to ``high`` times the positive's, both fractions.
    """
    spark = vectors.sparkSession
    work = scratch_dir(spark, "hard-negatives")
    known = (vectors.filter("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").groupBy("id")
             .agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector"))
    blocks, width = store_blocks(known, f"{work}/vectors")
    longest = blocks.mapInArrow(_longest, "square double").agg(F.max("square")).first()[0] or 0.0
    primes = moduli(width, int(longest * 1.0001) + 1)
    asked = write_table(known.join(anchors.select("id").distinct(), "id", "left_semi"), f"{work}/anchors")
    n_blocks = -(-asked.count() * width * 8 // ANCHOR_BYTES)
    for number in range(n_blocks):
        block = asked.filter(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == number).toArrow()
        shared = spark.sparkContext.broadcast(unpacked(*(c.to_pylist()[0] for c in pack(block, width).columns)))
        ids = shared.value[0]
        near = _best_found(blocks.mapInArrow(_searched(shared, None, primes, positives), FOUND), positives).toPandas()
        place, rank = np.searchsorted(ids, near["anchor_id"]), near["rank"].to_numpy() - 1
        wanted = np.full((positives, len(ids)), None, object)
        wanted[rank, place] = near["score"].tolist()
        pairs = spark.createDataFrame(near.assign(window=rank)[["anchor_id", "window", "id", "score"]],
                                      "anchor_id long, window int, positive_id long, positive_score long")
        found = _best_found(blocks.mapInArrow(_searched(shared, _windows(wanted, low, high), primes, negatives), FOUND), negatives)
        (found.join(F.broadcast(pairs), ["anchor_id", "window"])
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.parquet(f"{work}/negatives/block={number}"))
        shared.destroy()
    if not n_blocks:
        return spark.createDataFrame([], RESULT)
    return spark.read.parquet(f"{work}/negatives").drop("block")


def _best_found(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of what all tasks found for each anchor and window."""
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _windows(scores: np.ndarray, low: tuple[int, int], high: tuple[int, int]) -> np.ndarray:
    """Lowest and highest score wanted for each positive's score; an empty window where there is no positive."""
    bounds = [(1, 0) if s is None else (-(-s * low[0] // low[1]), s * high[0] // high[1]) for s in scores.ravel()]
    return np.array(bounds, np.int64).reshape(*scores.shape, 2)


def _longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_pydict({"square": [np.square(unpacked(**row)[2].astype(float)).sum(1).max(initial=0)]})


def _searched(shared, windows: np.ndarray | None, primes: list[int], k: int):
    """The ``k`` best vectors of a task for each anchor: of its own label, or of other labels within each score window."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_ids, own_labels, own = shared.value
        own = remainders(own, primes)
        shape = (1 if windows is None else len(windows), len(own_ids), k)
        best, best_ids = np.full(shape, NOTHING), np.full(shape, np.iinfo(np.int64).max)
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, vectors = unpacked(**row)
                vectors = remainders(vectors, primes)
                for start in range(0, len(own_ids), TILE):
                    tile = slice(start, start + TILE)
                    scores = exact_scores([part[tile] for part in own], vectors, primes)
                    alike = own_labels[tile, None] == labels
                    for w in range(shape[0]):
                        if windows is None:
                            fits = alike & (own_ids[tile, None] != ids)
                        else:
                            low, high = windows[w, tile, :1], windows[w, tile, 1:]
                            fits = ~alike & (scores >= low) & (scores <= high)
                        _keep_best(np.where(fits, scores, NOTHING), ids, best[w, tile], best_ids[w, tile])
        window, anchor, place = np.nonzero(best > NOTHING)
        yield pa.RecordBatch.from_pydict({"anchor_id": own_ids[anchor], "window": window.astype(np.int32),
                                          "id": best_ids[window, anchor, place], "score": best[window, anchor, place]})

    return searched


def _keep_best(scores: np.ndarray, ids: np.ndarray, best: np.ndarray, best_ids: np.ndarray) -> None:
    """Merge candidates, whose ids rise from left to right, into the best so far; clears the scores it takes."""
    k = best.shape[1]
    rows, taken, taken_ids = np.arange(len(scores)), [best], [best_ids]
    for _ in range(min(k, len(ids))):
        at = scores.argmax(1)  # the first of equal scores, so the smallest id
        taken.append(scores[rows, at][:, None])
        taken_ids.append(ids[at][:, None])
        scores[rows, at] = NOTHING
    taken, taken_ids = np.hstack(taken), np.hstack(taken_ids)
    order = np.lexsort((taken_ids, -taken), axis=1)[:, :k]
    best[:], best_ids[:] = np.take_along_axis(taken, order, 1), np.take_along_axis(taken_ids, order, 1)
