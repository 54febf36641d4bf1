"""Logged conversations as training text, each kept once in its longest form.

A chat log often holds a snapshot per turn: every conversation again with one turn
more. Running hashes of the turns tell which conversations are the beginning of a
longer one. These are dropped, as are copies, and the rest are rendered with the
usual markers for the start and end of a turn.

Everything is a Spark column expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.lineage import saved
from quarry.sources.tables import read_table

START, END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations that no other one continues.

    Turns are put in order by ``turn``, then role and text; exact copies of a turn
    count once. Of equal conversations the one with the smallest id stays. Null roles
    and texts are values like any other; rows without a ``conv_id`` are left out.
    """
    known = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    known = known.select("conv_id", "turn", "role", F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "t1", "t2")
    numbered = known.withColumn("n", F.row_number().over(order))
    # Turn numbers go into each hash, so the exclusive or of the first n hashes stands for n turns in order.
    said = numbered.select(
        "conv_id", "n", *(F.xxhash64(F.lit(k), "n", F.coalesce("role", F.lit("")), F.col("role").isNull(), "t1", "t2").alias(f"h{k}") for k in (1, 2))
    )
    running = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    last = F.max("n").over(Window.partitionBy("conv_id"))
    prefixes = saved(
        said.select("conv_id", "n", F.bit_xor("h1").over(running).alias("p1"), F.bit_xor("h2").over(running).alias("p2"), last.alias("n_turns"))
    )
    whole = prefixes.where("n = n_turns").groupBy("n", "p1", "p2").agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.where("n < n_turns").select("n", "p1", "p2").distinct()
    return whole.join(begun, ["n", "p1", "p2"], "left_anti").select("conv_id", F.col("n").cast("long").alias("n_turns"))


def rendered_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and the rendered ``text`` of each maximal conversation.

    A null role is written as ``user``, a null text as empty.
    """
    kept = maximal_conversations(turns)
    own = turns.select("conv_id", "turn", "role", "text").distinct().join(kept, "conv_id")
    line = F.concat(F.lit(START), F.coalesce("role", F.lit("user")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(END))
    key = F.struct("turn", "role", F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2"), line.alias("line"))
    together = own.groupBy("conv_id", "n_turns").agg(F.array_sort(F.collect_list(key)).alias("lines"))
    return together.select("conv_id", "n_turns", F.array_join("lines.line", "\n").alias("text"))


def training_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal conversation of the ``conversations`` table, rendered."""
    return rendered_conversations(read_table(spark, tables_dir, "conversations"))
