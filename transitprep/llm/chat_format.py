"""Preference examples for training: one prompt, and two completions of it with loss masks.

A chosen and a rejected conversation usually share their first turns.  The
longest common prefix is rendered once as the prompt; what follows is rendered
for each side, and the mask says which characters the model should learn, which
are those of the assistant.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def _turns(side: DataFrame, key: str, name: str) -> DataFrame:
    """Each conversation as an array of distinct turns in order; its length is bounded by one conversation."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return side.groupBy(F.col(f"`{key}`").alias("pair_id")).agg(F.array_sort(F.collect_set(turn)).alias(name))


def _shared(a: Column, b: Column) -> Column:
    """How many leading turns agree in role and text."""
    same = F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x:
                       x["a"]["role"].eqNullSafe(x["b"]["role"]) & x["a"]["text"].eqNullSafe(x["b"]["text"]))
    first = F.array_position(same, False)
    return F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")


def _rendered(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n")))


def _mask(turns: Column) -> Column:
    """(start, end) in characters of the text of every assistant turn within the rendered completion."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(acc: Column, t: Column) -> Column:
        start = acc["at"] + F.length(t["role"]) + 5
        end = start + F.length(t["text"]) + 1
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(t["role"] == LEARNED_ROLE, F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).cast("array<struct<start:int,end:int>>").alias("spans"))

    return F.aggregate(turns, begin, step, lambda acc: acc["spans"])


def preference_examples(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """Pair two tables of turns (``key``, turn, role, text) by ``key`` and render each pair.

    Turns follow their number, unnumbered ones first; turns with equal numbers
    follow role and text, and exact repeats count once.  Null roles and texts
    count as empty.  A conversation that lacks a counterpart is kept, with an
    empty completion on the other side.  The closing line break belongs to an
    assistant turn's mask, as it ends the answer.
    """
    none = F.array().cast("array<struct<turn:bigint,role:string,text:string>>")
    both = (_turns(chosen, key, "c").join(_turns(rejected, key, "r"), "pair_id", "full")
            .select("pair_id", F.coalesce("c", none).alias("c"), F.coalesce("r", none).alias("r")))
    cut = both.withColumn("n_shared", _shared(F.col("c"), F.col("r")))
    rest = {side: F.slice(F.col(side), F.col("n_shared") + 1, F.size(side)) for side in "cr"}
    tails = cut.withColumns({"c_rest": rest["c"], "r_rest": rest["r"]})
    return tails.select(
        F.col("pair_id").alias(key), F.col("n_shared").alias("n_prompt_turns"),
        F.array_join(_rendered(F.slice("c", F.lit(1), F.col("n_shared"))), "").alias("prompt"),
        F.array_join(_rendered(F.col("c_rest")), "").alias("chosen"), _mask(F.col("c_rest")).alias("chosen_mask"),
        F.array_join(_rendered(F.col("r_rest")), "").alias("rejected"), _mask(F.col("r_rest")).alias("rejected_mask"),
    )
