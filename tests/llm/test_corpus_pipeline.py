"""Stages of the corpus pipeline on small made-up documents."""

import numpy as np
import pytest

import corpus_pipeline
from transitprep import io

DOCS = "doc_id long, text string, lang string"


def prose(seed, n=120):
    """Made-up text of ``n`` words."""
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 400, n))


@pytest.fixture()
def no_automatic_broadcast(spark):
    """Small tables are joined as large ones would be."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("most_sent", [io.MAX_SENT_IDS, 0])
def test_dropping_near_duplicates_leaves_texts_in_place(spark, monkeypatch, no_automatic_broadcast, most_sent):
    monkeypatch.setattr(io, "MAX_SENT_IDS", most_sent)
    rows = [(1, prose(1), "en"), (2, prose(1) + " end", "en"), (3, prose(2), "de"), (4, None, None), (5, "", "en"), (6, prose(2), "de"),
            (None, prose(3), "en")]
    for repeats in ([], [(3, prose(2), "de"), (5, "", "en")]):
        kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows + repeats, DOCS), "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert ("SortMergeJoin" in plan) == (most_sent == 0)
        assert sorted(map(tuple, kept.collect()), key=str) == sorted((rows[i] for i in (0, 2, 3, 4, 6)), key=str)
