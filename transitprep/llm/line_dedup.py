"""Removal of lines that documents share, such as menus, notices and signatures.

Every document is taken apart into its lines.  Lines are compared by a 128-bit
hash of their key: the line without white space at its ends and with A to Z in
lower case.  A line found in enough documents stays in the one with the smallest
id only; what is left of a text is put together again by position.

* Null and empty texts are one empty line.  Keys shorter than ``min_length``
  never count.  A line that one document repeats stays there each time.
* Rows without an id keep all lines and count for no other document.
* Rows that share an id are one document when the smallest id is chosen, and
  count one by one towards ``min_documents``.
* Other columns play no part and are not returned.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitprep.io import write_table
from transitprep.session import scratch_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Characters beyond ASCII that Spark's lower() would change.
_OTHER_CAPITALS = r"[\P{ASCII}&&[\p{Lu}\p{Lt}\p{Nl}\p{So}]]"
# At most this many lines can make up a larger share of all lines than one in this many.
HOT_LINES = 1000


def line_keys(text: Column) -> Column:
    """The key of every line of a text.  translate() is exact but slow, so it serves texts with other capitals only."""
    low = F.when(F.rlike(text, F.lit(_OTHER_CAPITALS)), F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(F.lower(text))
    return F.transform(F.split(low, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_documents: int = 2,
                        min_length: int = 10) -> DataFrame:
    """(id, text without repeated lines, n_lines before, n_dropped) for every row."""
    work = scratch_dir(docs.sparkSession, "line-dedup")
    # The hash of the text tells apart different texts that share an id.
    rows = (docs.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
            .withColumn("text_hash", F.xxhash64("text")))
    lines = (rows.filter("id IS NOT NULL")
             .select("id", "text_hash", F.posexplode(line_keys(F.col("text"))).alias("pos", "key")).filter(F.length("key") >= min_length)
             .select("id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))

    # Tasks add up their own lines first, so a line that is everywhere reaches the shuffle once a task.
    repeated = lines.groupBy("h1", "h2").agg(F.min("id").alias("keeper"), F.max("id").alias("last"), F.count("*").alias("n"))
    repeated = write_table(repeated.filter("keeper < last"), f"{work}/repeated")
    if min_documents > 2:
        holders = lines.join(repeated, ["h1", "h2"], "left_semi").groupBy("h1", "h2", "id", "text_hash").count()
        enough = holders.groupBy("h1", "h2").count().filter(F.col("count") >= min_documents)
        repeated = write_table(repeated.join(enough, ["h1", "h2"], "left_semi"), f"{work}/often-repeated")

    surplus = write_table(_surplus_lines(lines, repeated).groupBy("id", "text_hash").agg(F.collect_set("pos").alias("drop")),
                          f"{work}/surplus")
    joined = (rows.join(surplus, ["id", "text_hash"], "left")
              .withColumn("lines", F.split("text", "\n")))
    last = F.size("lines") - 1
    kept = F.transform(F.array_except(F.sequence(F.lit(0), last), "drop"), lambda i: F.get("lines", i))
    return joined.select(F.col("id").alias(id_column), F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(text),
                         F.size("lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"))


def _surplus_lines(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """(id, text_hash, pos) of the lines that go.

    The most frequent lines are few by definition and are looked up in every
    task.  Their rows then take a key of their own that meets no other row, which
    spreads them over all tasks of the join that serves the remaining lines.
    """
    total = repeated.agg(F.sum("n")).first()[0] or 0
    hot = repeated.filter(F.col("n") * HOT_LINES > total).select("h1", "h2", F.col("keeper").alias("hot_keeper"))
    marked = lines.join(F.broadcast(hot), ["h1", "h2"], "left")
    is_hot = F.col("hot_keeper").isNotNull()
    spread = marked.withColumns({"h1": F.when(is_hot, F.xxhash64("id", "pos")).otherwise(F.col("h1")),
                                 "h2": F.when(~is_hot, F.col("h2"))})
    keeper = F.coalesce("hot_keeper", "keeper")
    return spread.join(repeated.select("h1", "h2", "keeper"), ["h1", "h2"], "left").filter(F.col("id") != keeper).select("id", "text_hash", "pos")
