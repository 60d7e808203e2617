"""Licence statements in texts, found by diagonal voting.

Every pair of neighbouring words of a text is joined with the places where the
same pair stands in a licence template.  A statement shows as many votes on one
diagonal (place in the text minus place in the template); inserted or missing
words shift it a little, so neighbouring diagonals are merged before the votes
are held against the template's length.

A null text counts as empty.  Rows that share an id count as one document, and
exact repeats change nothing, because votes are kept as sets.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short names that count only word for word: (label, words).
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Opening sentences of the licences' own notices; these may differ in some words.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)

# A pair made of these alone says nothing about licences and casts no vote.
COMMON = frozenset("a and any as by can following form in is it of or that the this to under use with you".split())
MIN_COVER = 0.7
MAX_SHIFT = 2


def template_pairs(spark: SparkSession) -> DataFrame:
    """Word pairs of all templates: (pair, template, at, label, exact, n_pairs); its size is that of the lists above."""
    rows = []
    for number, (label, words, exact) in enumerate([(*p, True) for p in PHRASES] + [(*n, False) for n in NOTICES]):
        words = words.split()
        pairs = [(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:])) if exact or not {a, b} <= COMMON]
        rows += [(a, b, number, at, label, exact, len(pairs)) for at, a, b in pairs]
    # The last word of a text has no successor; its row carries the word count along.
    rows.append((None, None, -1, 0, None, False, 1))
    table = spark.createDataFrame(rows, "a string, b string, template int, at int, label string, exact boolean, n_pairs int")
    return table.withColumn("pair", _pair(F.col("a"), F.col("b"))).drop("a", "b")


def _pair(a, b):
    return F.when(b.isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(a, b))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its word count and its licence statements.

    ``phrases`` lists (start, label) of every exact phrase, ``notices`` lists
    (start, label, cover) of every notice of which at least ``MIN_COVER`` of the
    word pairs were found; starts count words from 0.
    """
    words = docs.select(F.col(f"`{id_column}`").alias("id"),
                        F.regexp_extract_all(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), F.lit(WORD), F.lit(0)).alias("w"))
    pairs = (words.select("id", F.posexplode_outer(F.arrays_zip(F.col("w").alias("a"), F.expr("slice(w, 2, size(w))").alias("b"))))
             .select("id", "pos", _pair(F.col("col.a"), F.col("col.b")).alias("pair")))
    votes = (pairs.join(F.broadcast(template_pairs(docs.sparkSession)), "pair")
             .groupBy("id", "template", "label", "exact", "n_pairs", (F.col("pos") - F.col("at")).alias("diagonal"))
             .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("found")))
    # A phrase needs all its votes on one diagonal.  A notice may have a lone vote on one, next to the others.
    votes = votes.filter(~F.col("exact") | (F.bit_count("found") == F.col("n_pairs")))
    near = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(near) > MAX_SHIFT)
    runs = votes.withColumn("run", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(near))
    spans = (runs.groupBy("id", "template", "label", "exact", "n_pairs", "run")
             .agg(F.min("diagonal").alias("start"), F.bit_count(F.bit_or("found")).alias("votes"))
             .withColumn("cover", F.col("votes") / F.col("n_pairs")))
    is_text, exact, notice = F.col("template") < 0, F.col("exact"), (F.col("template") >= 0) & ~F.col("exact") & (F.col("cover") >= MIN_COVER)
    return spans.groupBy("id").agg(
        F.coalesce(F.max(F.when(is_text, F.col("start") + 1)), F.lit(0)).cast("long").alias("n_words"),
        F.array_sort(F.collect_list(F.when(exact, F.struct("start", "label")))).alias("phrases"),
        F.array_sort(F.collect_list(F.when(notice, F.struct(F.greatest("start", F.lit(0)).alias("start"), "label", "cover")))).alias("notices"),
    ).withColumnRenamed("id", id_column)
