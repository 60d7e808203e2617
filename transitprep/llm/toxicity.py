"""Toxicity scores from a classifier that is indifferent to which group a text mentions.

The features are words and pieces of words.  Each training text that names a
group is paired with a copy that names another, and the loss grows with the
difference between both scores, so that naming a group weighs nothing by itself.

The model is fitted on at most ``max_rows`` labelled texts, chosen by a hash of
their id; it scores any number of texts.  Null texts count as empty, labels other
than 0 and 1 are left out, and every input row gives one output row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitprep.io import write_table
from transitprep.llm.words import plain_words_of
from transitprep.session import scratch_dir

MAX_ROWS = 20_000
N_FEATURES = 1_024
PIECE_BYTES = 5
MAX_CACHED_WORDS = 1_000_000
FAIRNESS = 1.0

# Groups of identity terms; a counterfactual text names the next term of the same row.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "locals", "refugees", "foreigners"),
    ("old", "young"),
    ("deaf", "blind", "disabled"),
)
_NEXT = {a.encode(): b.encode() for group in IDENTITY_TERMS for a, b in zip(group, group[1:] + group[:1])}


def word_features(word: bytes) -> set[int]:
    """Hashes of the word and of its pieces, ends marked."""
    marked = b"<" + word + b">"
    return {crc32(marked)} | {crc32(marked[i:i + PIECE_BYTES]) for i in range(len(marked) - PIECE_BYTES + 1)}


class FeatureReader:
    """Finds the known features of texts, each word being taken apart once."""

    def __init__(self, known: dict[int, int]):
        self._known, self._words = known, {}

    def read(self, words: set[bytes]) -> set[int]:
        if len(self._words) > MAX_CACHED_WORDS:
            self._words.clear()
        found: set[int] = set()
        for word in words:
            numbers = self._words.get(word)
            if numbers is None:
                numbers = self._words[word] = tuple(self._known[f] for f in word_features(word) if f in self._known)
            if numbers:
                found.update(numbers)
        return found


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic, from 0 to 1."""
        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            reader = FeatureReader({f: i for i, f in enumerate(self.features.tolist())})
            for texts in batches:
                sums = [self.bias + self.weights[list(reader.read(set(plain_words_of(t.encode()))))].sum() for t in texts]
                yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

        return scored(F.coalesce(text, F.lit("")))


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and other texts of a batch hold each feature."""
    for batch in batches:
        for toxic, rows in batch.groupby("toxic"):
            found = [np.zeros(0, np.int64)]
            for text in rows["text"]:
                found.append(np.array(list(set().union(*map(word_features, set(plain_words_of(text.encode()))))), np.int64))
            feature, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"feature": feature, "toxic": n * int(toxic), "other": n * (1 - int(toxic))})


def _most_telling(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The features whose presence differs most between toxic and other texts, by the chi-squared statistic.

    The second array weighs them by the logarithm of how many times more often
    the one kind of text holds them.
    """
    total = examples.agg(F.sum("toxic"), F.count("*")).first()
    toxic, other = float(total[0] or 0), float(total[1] - (total[0] or 0))
    counts = examples.mapInPandas(_counted, "feature long, toxic long, other long").groupBy("feature").agg(
        F.sum("toxic").alias("a"), F.sum("other").alias("b"))
    a, b, n = F.col("a"), F.col("b"), toxic + other
    spread = (a + b) * (F.lit(n) - a - b)
    chosen = (counts.withColumn("gap", F.when(spread > 0, (a * other - b * toxic) ** 2 / spread).otherwise(0.0))
              .orderBy(F.desc("gap"), "feature").limit(N_FEATURES).toPandas().sort_values("feature"))
    ratio = (chosen["a"] + 0.5) / (toxic + 1) / ((chosen["b"] + 0.5) / (other + 1))
    return chosen["feature"].to_numpy(np.int64), np.abs(np.log(ratio.to_numpy(float)))


def _encoded(features: np.ndarray):
    """Features of each text and of its counterfactual, which is empty when the text names no group."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = FeatureReader({f: i for i, f in enumerate(features.tolist())})
        for batch in batches:
            words = [set(plain_words_of(t.encode())) for t in batch["text"]]
            swapped = [{_NEXT.get(w, w) for w in ws} if ws & _NEXT.keys() else None for ws in words]
            yield pd.DataFrame({
                "toxic": batch["toxic"], "own": [sorted(reader.read(ws)) for ws in words],
                "names_group": [s is not None for s in swapped], "other": [sorted(reader.read(s)) if s else [] for s in swapped]})

    return encode


class _Rows:
    """Rows of a sparse matrix in which a present feature counts as its scale."""

    def __init__(self, rows: list, scale: np.ndarray):
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column = np.concatenate([np.zeros(0, np.int64), *[np.asarray(r, np.int64) for r in rows]])
        self.shape, self.scale = (len(rows), len(scale)), scale

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, (weights * self.scale)[self.column], self.shape[0])

    def transposed_dot(self, values: np.ndarray) -> np.ndarray:
        return self.scale * np.bincount(self.column, values[self.row], self.shape[1])


def train(own: list, other: list, names_group: np.ndarray, toxic: np.ndarray, scale: np.ndarray,
          fairness: float = FAIRNESS, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression whose loss also holds the squared score change between a text and its counterfactual.

    A present feature counts as its ``scale``; the weights returned include it.
    """
    width = len(scale)
    own, other, toxic = _Rows(own, scale), _Rows(other, scale), np.asarray(toxic, float)
    n, paired = max(1, len(toxic)), np.asarray(names_group, float)
    weights, share = np.zeros(width + 1), (toxic.sum() + 0.5) / (len(toxic) + 1)
    weights[-1] = np.log(share / (1 - share))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        score = own.dot(weights[:-1])
        error = 1 / (1 + np.exp(-np.clip(score + weights[-1], -30, 30))) - toxic
        change = 2 * fairness * paired * (score - other.dot(weights[:-1]))
        slope = np.append((own.transposed_dot(error + change) - other.transposed_dot(change)) / n, error.sum() / n)
        slope[:-1] += 2e-4 * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1] * scale, float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, fairness: float = FAIRNESS) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) by ``labels`` (doc_id, toxic)."""
    spark = docs.sparkSession
    chosen = (labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    chosen = write_table(chosen, scratch_dir(spark, "labels"))
    # At most max_rows pairs of numbers are sent to the tasks, so the texts stay where they are.
    examples = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                .join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    examples = write_table(examples, scratch_dir(spark, "examples"))
    features, scale = _most_telling(examples)
    rows = examples.mapInPandas(_encoded(features), "toxic int, own array<int>, names_group boolean, other array<int>").toPandas()
    weights, bias = train(rows["own"].tolist(), rows["other"].tolist(), rows["names_group"].to_numpy(bool),
                          rows["toxic"].to_numpy(), scale, fairness)
    return ToxicityModel(features, weights, bias)
