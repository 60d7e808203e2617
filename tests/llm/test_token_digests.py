"""Token digests of a small made-up documents table against the tokenizer library on whole texts."""

import hashlib

from pyspark.sql import functions as F

from transitprep.llm import byte_bpe, queries

TEXTS = [None, "", "Straße 12, it's  late\n\n\tok", "a" * 9000, "漢字 and 😀 " * 700, " " * 5000 + "end", "x1 " * 4000]


def test_token_digests(spark, scratch):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    with open(queries.rank_path(), "rb") as lines:
        whole = byte_bpe.ByteBpe(lines.read(), leaf_chars=1 << 30)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    expected = set()
    for i, text in enumerate(TEXTS):
        tokens = whole.encode(text or "")
        expected.add((i, len(tokens), digest(",".join(map(str, tokens)).encode()), digest((text or "").encode())))
    assert set(map(tuple, queries.token_digests(spark, scratch).collect())) == expected


def test_tokens_join_the_other_columns(spark):
    with open(queries.rank_path(), "rb") as lines:
        bpe = byte_bpe.ByteBpe(lines.read())
    rows = [(text, i, [i]) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, token_ids array<int>")
    coded = byte_bpe.with_tokens(docs, byte_bpe.rank_file(spark, queries.rank_path()))
    assert coded.columns == ["text", "doc_id", "token_ids"]
    assert sorted(map(tuple, coded.collect()), key=lambda r: r[1]) == [(t, i, bpe.encode(t or "")) for i, t in enumerate(TEXTS)]
    decoded = coded.select("doc_id", byte_bpe.decode(F.col("token_ids"), byte_bpe.rank_file(spark, queries.rank_path())).alias("text"))
    assert {r.doc_id: r.text.decode() for r in decoded.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
