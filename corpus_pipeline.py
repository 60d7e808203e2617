"""From raw documents to token ids: the stages that a training corpus passes through, in order.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` has the columns of
the documents table, and returns a DataFrame.  ``run`` writes the result of each
stage to the shared folder and goes on from there, so a lost executor repeats
work of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitprep.io import sent_if_few, write_table
from transitprep.llm import byte_bpe, pii
from transitprep.llm.decontamination import find_benchmark_passages
from transitprep.llm.jaccard_join import similar_documents
from transitprep.llm.queries import fold, rank_path
from transitprep.llm.toxicity import fit_toxicity
from transitprep.session import scratch_dir
from transitprep.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not; one fifth of the labels stays unused, for tests."""
    model = fit_toxicity(docs, load(spark, data_dir, "labels").filter(fold(F.col("doc_id")) != 0))
    return docs.filter(model.score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one row of each id."""
    groups = write_table(similar_documents(docs), scratch_dir(spark, "near-duplicates"))
    kept = docs.join(sent_if_few(groups.filter("component_id != doc_id").select("doc_id")), "doc_id", "left_anti")
    repeated = write_table(groups.groupBy("doc_id").count().filter("count > 1").select("doc_id"), scratch_dir(spark, "repeated-ids"))
    if not repeated.isEmpty():
        repeated = sent_if_few(repeated)
        kept = (kept.join(repeated, "doc_id", "left_anti")
                .union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])))
    return kept.select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    leaks = find_benchmark_passages(docs, load(spark, data_dir, "benchmark")).select("doc_id").distinct()
    leaks = write_table(leaks, scratch_dir(spark, "leaks"))
    return docs.join(sent_if_few(leaks), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    found = pii.find_personal_data(docs, spans="_pii_spans")
    redacted = found.withColumn("text", pii.redact(F.col("text"), F.col("_pii_spans")))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text as ``token_ids``; a column of that name is replaced."""
    return byte_bpe.with_tokens(docs, byte_bpe.rank_file(spark, rank_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("personal data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass the documents table through all stages."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), scratch_dir(spark, name.replace(" ", "-")))
    return docs
