"""Collapsing logged chat snapshots and rendering whole conversations.

Chat logs often hold a conversation again and again as it grows.  Rolling
hashes over the turns show which logged conversations are the beginning of a
longer one; anti-joins on those hashes leave the maximal ones, which are then
rendered as training text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_BLOCK = 1024


def _turn() -> Column:
    """Turn number; a turn without one stands before the first."""
    return F.coalesce(F.col("turn").cast("bigint"), F.lit(-1))


def _block(turn: Column) -> Column:
    return F.floor(turn / TURNS_PER_BLOCK)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that no other one continues.

    Of equal conversations the one with the smallest id stays.  A turn's hash
    covers its number, role and text, so a prefix's hash is the exclusive-or of
    its turns' and can be built from blocks: no conversation, however long, has
    to lie in one task.  Repeated rows count once.
    """
    seeds = {"a": F.lit(1), "b": F.lit(2)}  # two hashes of 64 bits
    hashed = turns.select(
        F.col("conv_id"), _turn().alias("turn"),
        *(F.xxhash64(seed, _turn(), "role", F.col("role").isNull(), "text", F.col("text").isNull()).alias(name) for name, seed in seeds.items())
    ).distinct().withColumn("block", _block(F.col("turn")))
    totals = [F.count("*").alias("turns"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")]
    so_far = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = hashed.groupBy("conv_id", "block").agg(*totals)
    offsets = blocks.select(
        F.col("conv_id").alias("conv"), F.col("block").alias("part"),
        *(F.coalesce(f(c).over(so_far), F.lit(0)).alias(f"{c}_before")
          for f, c in ((F.sum, "turns"), (F.bit_xor, "a"), (F.bit_xor, "b"))))
    in_block = Window.partitionBy("conv_id", "block").orderBy("turn", "a", "b").rowsBetween(Window.unboundedPreceding, 0)
    rolling = hashed.select(
        "conv_id", "block", F.count("*").over(in_block).alias("turns"),
        F.bit_xor("a").over(in_block).alias("a"), F.bit_xor("b").over(in_block).alias("b"))
    prefixes = rolling.join(offsets, F.col("conv_id").eqNullSafe(F.col("conv")) & F.col("block").eqNullSafe(F.col("part"))).select(
        "conv_id", (F.col("turns") + F.col("turns_before")).alias("turns"),
        F.col("a").bitwiseXOR(F.col("a_before")).alias("a"), F.col("b").bitwiseXOR(F.col("b_before")).alias("b"))
    whole = hashed.groupBy("conv_id").agg(*totals)
    lengths = whole.select(F.col("conv_id").alias("conv"), F.col("turns").alias("length"))
    begun = prefixes.join(lengths, F.col("conv_id").eqNullSafe(F.col("conv"))).filter("turns < length").select("turns", "a", "b").distinct()
    return whole.groupBy("turns", "a", "b").agg(F.min("conv_id").alias("conv_id")).join(begun, ["turns", "a", "b"], "left_anti").select("conv_id")


def escaped(said: Column) -> Column:
    """``said`` with one backslash more inside every ``<|`` and ``|>``, so that it holds no marker.

    Taking one away from every ``<\\|`` and ``|\\>`` gives the text back.
    """
    return F.regexp_replace(F.regexp_replace(said, r"(<\\*)(?=\|)", r"$1\\"), r"(\|\\*)(?=>)", r"$1\\")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Maximal conversations as text: ``conv_id``, ``part``, ``n_turns``, ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  A part holds up to 1,024 turn numbers, so nearly every
    conversation has one part, 0.  A missing role reads ``unknown``, a missing
    text is empty.  Markers that stand in a text or role are escaped, so what
    was said cannot open or close a turn.  Each different row without a
    ``conv_id`` is a conversation of its own.  An empty table gives an empty one.
    """
    alone = F.when(F.col("conv_id").isNull(), F.struct("turn", "role", "text"))
    turns = turns.select(F.struct("conv_id", F.xxhash64(alone).alias("alone")).alias("conv_id"), "turn", "role", "text")
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept")
    said = turns.join(kept, F.col("conv_id").eqNullSafe(F.col("kept")), "left_semi")
    in_order = F.array_sort(F.collect_set(F.struct(_turn().alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
                                                   F.coalesce("text", F.lit("")).alias("text"))))
    grouped = said.groupBy("conv_id", F.greatest(F.lit(0), _block(_turn())).alias("part")).agg(in_order.alias("said"))
    line = F.transform("said", lambda t: F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>\n"), escaped(t["text"]), F.lit("<|end|>\n")))
    return grouped.select("conv_id.conv_id", "part", F.size("said").alias("n_turns"), F.array_join(line, "").alias("text"))
