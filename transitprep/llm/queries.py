"""Whole-table jobs over the text tables: each applies one operator and returns compact, comparable columns.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds ``{table}.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitprep.llm import byte_bpe, license_scan, pii
from transitprep.llm.decontamination import find_benchmark_passages
from transitprep.llm.hard_negatives import hard_negatives
from transitprep.llm.html_extraction import extract_main_text
from transitprep.llm.jaccard_join import similar_documents
from transitprep.llm.line_dedup import drop_repeated_lines
from transitprep.llm.matrix_blocks import finite
from transitprep.llm.ngram_model import fit_language_model
from transitprep.llm.pivot_search import PivotIndex, usable
from transitprep.llm.toxicity import fit_toxicity
from transitprep.llm.whitening import whiten
from transitprep.tables import load

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def fold(doc_id: Column) -> Column:
    """A document's share, 0 to 4, by a checksum of its id; one share is kept from training."""
    return F.crc32(doc_id.cast("string")) % 5


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every 50th vector, components taken in 256ths."""
    vectors = load(spark, data_dir, "embeddings").filter(usable(F.col("embedding")))
    steps = vectors.select(F.col("vec_id").alias("id"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    found = PivotIndex(steps, "id", "vector").search(steps.filter("id % 50 = 0"), k=5)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"),
                        F.col("score").cast("long").alias("score"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probabilities of all documents under a model of four fifths of them."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_language_model(docs.filter(fold(F.col("doc_id")) != 1))
    return model.score(docs).select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known",
                                    F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and digests of its token ids and of what they decode to."""
    ranks = byte_bpe.rank_file(spark, rank_path())
    coded = byte_bpe.with_tokens(load(spark, data_dir, "documents").select("doc_id", "text"), ranks, decoded="decoded")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = license_scan.scan_licenses(load(spark, data_dir, "documents"))
    phrase_labels, notice_labels = (F.array_distinct(F.transform(c, lambda s: s["label"])) for c in ("phrases", "notices"))
    cover = F.array_max(F.transform("notices", lambda s: s["cover"]))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda s: s["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("phrases", lambda s: s["start"])).cast("long").alias("last_word"),
        joined(phrase_labels).alias("base_labels"), joined(F.array_union(phrase_labels, notice_labels)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(cover, F.lit(0.0))).alias("score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document, with its best place there."""
    return find_benchmark_passages(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_documents(load(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(load(spark, data_dir, "pages"), output="text").select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labels of four fifths of them."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.filter(fold(F.col("doc_id")) != 0))
    scores = docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the basic kinds of personal data in every document, and where all of it stands."""
    found = pii.find_personal_data(load(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("pii_spans")
    count = lambda i: F.size(F.filter(spans, lambda s: s["kind"] == i)).cast("long")
    base = pii.span_list(F.filter(spans, lambda s: s["kind"] < pii.BASE_KINDS))
    return found.select("doc_id", *[count(i).alias(f"n_{k.name}") for i, k in enumerate(pii.KINDS[:pii.BASE_KINDS])],
                        F.sha2(base.cast("binary"), 256).alias("base_sha256"), pii.span_list(spans).alias("spans"))


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document before and after lines that documents share are dropped, and a digest of what stays."""
    return drop_repeated_lines(load(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def _in_steps(vectors: DataFrame, steps: int, offset: int = 0) -> DataFrame:
    """The usable embeddings as (id, label, vector) with whole components, counted in parts of one."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps) + offset)
    return vectors.filter(finite(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), F.col("label").try_cast("long").alias("label"), whole.alias("vector"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their first 32 principal components, each scaled to variance 1."""
    return whiten(_in_steps(load(spark, data_dir, "embeddings"), 64, offset=1_000_000)).withColumnRenamed("id", "vec_id")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every 50th embedding; every 7th embedding carries a wrong label, as noisy data does."""
    vectors = _in_steps(load(spark, data_dir, "embeddings"), 256)
    noisy = vectors.withColumn("label", F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives(noisy, noisy.filter("id % 50 = 0"))
