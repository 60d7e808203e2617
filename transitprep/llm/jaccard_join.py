"""Near-duplicate texts: an exact join of five-word shingle sets with a Jaccard similarity of 0.8 or more.

Texts with equal sets form a class, and only classes are compared.

* **Small sets** list all their subsets of the size that a partner must share;
  equal subsets meet.
* **Large sets** stand in inverted lists of their rarest shingles: two sets that
  are similar enough share one of the first fifth.  Shingles that many texts
  share come last in that order, so widespread passages make no long lists.
* The **boundary** between both is where listing subsets costs more than
  scanning the lists.

A list is not expanded into all pairs.  Each list first holds its members
against its most typical one, which links most of a group of copies.  Members
that are still apart afterwards are then compared with all others of the list,
so no link is lost.  Close texts share many shingles and so many lists; lists
with the same members are merged into one before anything is compared.

A null text and one without words have an empty set and link with nothing.
Every input row gives one output row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitprep.io import sent_if_few, write_table
from transitprep.llm.components import connected_components
from transitprep.llm.words import combined, hashed, texts_of, words_of
from transitprep.session import scratch_dir

SHINGLE_WORDS = 5
# Frequencies are counted in so many buckets of hashes, one byte each in every task.  Shingles that
# share a bucket share its place in the order, which affects the time taken, never the result.
FREQUENCY_BUCKETS = 1 << 22
STEPS_PER_DOUBLING = 8
LARGEST_SMALL = 16
SKETCH_BITS = 2048


def shingles(text: bytes) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes; a text of fewer words is one shingle."""
    words = words_of(text)
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    h, n = hashed(words), len(words) - SHINGLE_WORDS + 1
    return np.unique(combined([h[i:i + n] for i in range(SHINGLE_WORDS)]))


def _signature(tokens: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).astype(np.int64))


def _least_shared(n: int) -> int:
    """Shingles that a set of ``n`` shares at least with any set similar to it."""
    return -(-4 * n // 5)


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of tokens falls on it; two sketches differ in no more bits than the sets do."""
    odd = np.bincount((tokens % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text (id, signature, n, sketch), and one for each shingle that repeats in a batch (no id; hash, count)."""
    for batch in batches:
        sets = [shingles(t) for t in texts_of(batch["text"])]
        found, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        found, counts = found[counts > 1].astype(np.int64), counts[counts > 1]
        none = pa.nulls(len(found), pa.int64())
        yield pa.RecordBatch.from_arrays([
            pa.concat_arrays([batch["id"].cast(pa.int64()), none]),
            pa.array([_signature(s) for s in sets] + found.tolist(), pa.int64()),
            pa.array([len(s) for s in sets] + counts.tolist(), pa.int64()),
            pa.array([_sketch(s) for s in sets] + [None] * len(found), pa.list_(pa.int64())),
            pa.array([True] * len(sets) + [False] * len(found)),
        ], ["id", "signature", "n", "sketch", "is_text"])


def _subset_sizes(n: int, boundary: int) -> set[int]:
    """What partners of ``n`` up to the boundary, itself included, share with it at least."""
    return {_least_shared(m) for m in range(n, min(boundary, 5 * n // 4) + 1)}


def _boundary(list_length: float) -> int:
    """The largest set for which listing subsets is cheaper than scanning ``list_length`` entries for each shingle."""
    cheap = [n for n in range(1, LARGEST_SMALL + 1)
             if sum(comb(n, k) for k in _subset_sizes(n, LARGEST_SMALL)) <= (n - _least_shared(n) + 1) * list_length]
    return max(cheap, default=0)


def _frequency_levels(common: DataFrame) -> np.ndarray:
    """How widespread the shingles of each bucket are, in logarithmic steps; 0 for those that never repeat."""
    levels = (common.groupBy(F.col("signature").bitwiseAND(FREQUENCY_BUCKETS - 1).cast("int").alias("bucket"))
              .agg(F.least(F.round(STEPS_PER_DOUBLING * F.log2(F.sum("n"))), F.lit(255)).cast("short").alias("level")).toArrow())
    found = np.zeros(FREQUENCY_BUCKETS, np.uint8)
    found[levels["bucket"].to_numpy()] = levels["level"].to_numpy()
    return found


def _postings(levels: np.ndarray, boundary: int):
    """Lists of keys for every class: (key, signature, n, room), ``room`` being the largest partner the key can lead to."""
    def keys(tokens: np.ndarray) -> Iterator[tuple[int, int]]:
        n = len(tokens)
        if n <= boundary:
            for size in _subset_sizes(n, boundary):
                for subset in combinations(tokens.tolist(), size):
                    key = xxhash.xxh3_64_intdigest(np.array(subset, np.uint64).tobytes(), seed=size)
                    yield key, min(boundary, 5 * n // 4)
        if 5 * n // 4 > boundary:
            order = np.lexsort((tokens, levels[tokens & np.uint64(FREQUENCY_BUCKETS - 1)]))
            for i, key in enumerate(tokens[order[:n - _least_shared(n) + 1]].tolist()):
                # With the first i shingles not shared, n - i are left for the overlap.
                yield key, min(9 * (n - i) // 4 - n, 5 * n // 4)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            rows: list[tuple[np.ndarray, int, int]] = []
            for tokens in map(shingles, texts_of(batch["text"])):
                signature = _signature(tokens)
                if len(tokens) and signature not in seen:
                    seen.add(signature)
                    rows.append((np.array(list(keys(tokens)), np.uint64).reshape(-1, 2), signature, len(tokens)))
            for i in range(0, len(rows), 1000):
                part = rows[i:i + 1000]
                pairs, lengths = np.concatenate([r[0] for r in part]), [len(r[0]) for r in part]
                yield pa.RecordBatch.from_arrays([
                    pa.array(pairs[:, 0].astype(np.int64)), pa.array(np.repeat([r[1] for r in part], lengths)),
                    pa.array(np.repeat([r[2] for r in part], lengths).astype(np.int32)),
                    pa.array(pairs[:, 1].astype(np.int32))], ["key", "signature", "n", "room"])

    return listed


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(head, signature, tokens) of the texts that have the signature asked for; others may share their id."""
    for batch in batches:
        sets = [(h, s, shingles(t)) for h, s, t in zip(batch["head"].to_pylist(), batch["signature"].to_pylist(), texts_of(batch["text"]))]
        sets = [(h, s, tokens.astype(np.int64)) for h, s, tokens in sets if _signature(tokens) == s]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in sets], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                                         ["head", "signature", "tokens"])


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The sets of the ``wanted`` (id, signature, head), each with the class that it is compared with."""
    return docs.join(sent_if_few(wanted), "id").select("head", "signature", "text").mapInArrow(_sets, "head long, signature long, tokens array<long>")


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough."""
    spark = docs.sparkSession
    sides = [classes.select(F.col("signature").alias(x), F.struct("id", "n", "sketch").alias(f"{x}_class")) for x in "ab"]
    differing = F.aggregate(F.zip_with("a_class.sketch", "b_class.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    close = (pairs.distinct().join(sides[0], "a").join(sides[1], "b")
             .filter(9 * differing <= F.col("a_class.n") + F.col("b_class.n"))
             .select("a", "b", F.col("a_class.id").alias("a_id"), F.col("b_class.id").alias("b_id")))
    close = write_table(close, scratch_dir(spark, "close-pairs"))
    # Many texts are compared with few heads.  A text's set travels once, to its head.
    heads = _sets_of(docs, close.select(F.col("a_id").alias("id"), F.col("a").alias("signature"), F.col("a").alias("head")).distinct())
    heads = write_table(heads.select(F.col("head").alias("a"), F.col("tokens").alias("a_tokens")), scratch_dir(spark, "head-sets"))
    if not heads.groupBy("a").count().filter("count > 1").isEmpty():  # rows share an id and a text
        heads = write_table(heads.dropDuplicates(["a"]), scratch_dir(spark, "distinct-head-sets"))
    members = _sets_of(docs, close.select(F.col("b_id").alias("id"), F.col("b").alias("signature"), F.col("a").alias("head")))
    shared = F.size(F.array_intersect("a_tokens", "tokens"))
    return (members.join(heads, members["head"] == heads["a"])
            .filter(9 * shared >= 4 * (F.size("a_tokens") + F.size("tokens"))).select("a", F.col("signature").alias("b")))


def _similar_classes(docs: DataFrame, texts: DataFrame, common: DataFrame) -> DataFrame:
    """(node, component) for all classes that link with a smaller one."""
    spark = docs.sparkSession
    keep = lambda df, name: write_table(df, scratch_dir(spark, name))
    levels = _frequency_levels(common)
    repeated = levels[levels > 0]
    boundary = _boundary(float(np.exp2(repeated / STEPS_PER_DOUBLING).mean()) if len(repeated) else 1.0)

    postings = docs.select("text").mapInArrow(_postings(levels, boundary), "key long, signature long, n int, room int")
    listed = Window.partitionBy("key")
    members = {"low": F.min("signature"), "high": F.max("signature"), "mixed": F.bit_xor("signature"), "members": F.count("*")}
    shared = postings.withColumns({name: value.over(listed) for name, value in members.items()}).filter("low < high")
    # Should different lists ever get the same number, their members are compared as well; nothing is left out.
    lists = keep(shared.groupBy(F.xxhash64(*members).alias("key"), "signature")
                 .agg(F.max("n").alias("n"), F.max("room").alias("room"), F.count("*").alias("merged")), "lists")

    # The original of a group of copies has no shingles of its own, so it stands in the most lists for its size.
    typical = lists.groupBy("signature").agg((F.sum("merged") / F.max("n")).alias("typical"))
    classes = keep(texts.join(typical.select("signature"), "signature").groupBy("signature")
                   .agg(F.min_by(F.struct("id", "n", "sketch"), "id").alias("first")).select("signature", "first.*"), "classes")

    lists = keep(lists.join(typical, "signature"), "ranked-lists")
    heads = lists.groupBy("key").agg(F.max(F.struct("typical", "signature", "n", "room")).alias("head"))
    to_head = lists.join(heads, "key").filter("signature != head.signature AND n <= head.room AND head.n <= room")
    links = keep(_verified(to_head.select(F.col("head.signature").alias("a"), F.col("signature").alias("b")), classes, docs), "links")
    groups = connected_components(links)

    named = keep(lists.join(groups.withColumnRenamed("node", "signature"), "signature", "left")
                 .withColumn("group", F.coalesce("component", "signature")).drop("component"), "grouped-lists")
    heads = named.groupBy("key").agg(F.max(F.struct("typical", "signature", "group")).alias("head"),
                                     F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    open_lists = keep(named.join(heads.select("key", F.col("head.group").alias("main")), "key"), "open")
    apart, others = open_lists.filter("group != main").alias("x"), open_lists.alias("y")
    rest = apart.join(others, F.expr("x.key = y.key AND x.group != y.group AND x.n <= y.room AND y.n <= x.room "
                                     "AND (y.group = y.main OR x.signature < y.signature)"))
    more = _verified(rest.select(F.col("x.signature").alias("a"), F.col("y.signature").alias("b")), classes, docs)
    return connected_components(links.union(more))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id_column``, n_shingles, component_id): the smallest id that each document reaches by links, itself included."""
    docs = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    survey = write_table(docs.mapInArrow(_survey, "id long, signature long, n long, sketch array<long>, is_text boolean"),
                         scratch_dir(docs.sparkSession, "survey"))
    texts, common = survey.filter("is_text").drop("is_text"), survey.filter("NOT is_text")
    groups = _similar_classes(docs, texts, common).withColumnRenamed("node", "signature")
    full = texts.filter("n > 0").join(groups, "signature", "left").withColumn("group", F.coalesce("component", "signature"))
    first = full.groupBy("group").agg(F.min("id").alias("component_id"))
    linked = full.join(first, "group").select("id", "n", "component_id")
    empty = texts.filter("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return linked.union(empty).select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")
