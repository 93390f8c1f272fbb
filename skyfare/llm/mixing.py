"""Mixing document sources to target weights.

Each source's documents fall into blocks by hash.  A source's quota is a
number of block draws: whole passes over its blocks in a fresh permuted order
each; of the last block drawn, whole documents in hash order.  A splitting tree deals the quotas out: every
node halves its draws by a multivariate hypergeometric draw, down to one leaf
per output shard, so each shard is a fair sample of the mix with exact totals.
A shard then takes the next blocks of each source's permuted order and
shuffles its documents locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfare.llm.common import WORD_PATTERN, written

_SLOT_BITS = 16  # a block drawn in part ends between two of its 2**16 slots


@dataclass(frozen=True)
class MixSettings:
    """``weights`` repeat over the sources in code-point order, null last."""

    weights: tuple[int, ...] = (1, 2, 3)
    max_passes: int = 3
    blocks_per_source: int = 256
    shard_words: int = 1 << 22
    seed: int = 17


def source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Adds ``rank`` and ``target`` to one row per source (``source``, ``source_size``).

    The sources share the total size by weight.  No target exceeds
    ``max_passes`` times its source; the excess goes to the others by weight.
    Works on one small row per source.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weights = F.array(*map(F.lit, settings.weights))
    weighted = ranked.withColumns({
        "weight": F.element_at(weights, (F.col("rank") - 1) % len(settings.weights) + 1).cast("double"),
        "cap": F.col("source_size") * float(settings.max_passes),
        "total": F.sum("source_size").over(everything),
    })
    # In order of the level at which each source hits its cap, the common level
    # is the first one that the source it belongs to can still bear.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    levels = weighted.withColumn(
        "level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    bearable = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "rank", "level"))
    return levels.withColumn(
        "target", F.least("cap", F.min(bearable).over(everything)["level"] * F.col("weight"))
    ).select("source", "source_size", "rank", "target")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once and stands once in the plan."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _log_factorial(number: Column) -> Column:
    """Stirling's series; its error is below 0.001 from 1 on."""
    return _with(number, lambda n: F.when(n < 1, 0.0).otherwise(
        n * F.log(n) - n + 0.5 * F.log(2 * math.pi * n) + 1 / (12 * n) - 1 / (360 * n * n * n)))


def _hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``marked`` among ``total`` items are drawn, by inverse distribution.

    Eight standard deviations to either side of the mean are looked at.
    """
    zero = F.lit(0.0)

    def log_weight(x: Column) -> Column:
        return zero - _log_factorial(x) - _log_factorial(marked - x) - _log_factorial(drawn - x) - _log_factorial(
            total - marked - drawn + x)

    def pick(odds: Column) -> Column:
        reach = chance * F.aggregate(odds, zero, lambda a, x: a + x)
        return F.aggregate(
            odds, F.struct(reach.alias("left"), zero.alias("n")),
            lambda s, x: F.struct(
                (s["left"] - x).alias("left"), (s["n"] + F.when(s["left"] > x, 1.0).otherwise(0.0)).alias("n")))["n"]

    def draw(b: Column) -> Column:
        counts = F.transform(F.sequence(b["least"].cast("bigint"), b["most"].cast("bigint")), lambda x: x.cast("double"))
        odds = _with(log_weight(b["middle"]), lambda top: F.transform(counts, lambda x: F.exp(log_weight(x) - top)))
        return F.least(b["least"] + _with(odds, pick), b["most"])

    def bounds(m: Column) -> Column:
        least = F.greatest(zero, drawn - (total - marked), F.floor(m["mean"] - m["spread"]).cast("double"))
        most = F.least(drawn, marked, F.ceil(m["mean"] + m["spread"]).cast("double"))
        return F.struct(least.alias("least"), most.alias("most"),
                        F.greatest(least, F.least(most, F.floor(m["mean"]).cast("double"))).alias("middle"))

    mean = drawn * marked / total
    spread = 8 * F.sqrt(mean * (1 - marked / total) * (total - drawn) / F.greatest(total - 1, F.lit(1.0))) + 2
    moments = F.struct(mean.alias("mean"), spread.alias("spread"))
    return F.when((marked <= 0) | (drawn <= 0), 0.0).otherwise(_with(_with(moments, bounds), draw))


def _left_half(level: int, seed: int) -> Column:
    """What each source gives to a node's left half, source after source."""
    total = F.aggregate("counts", F.lit(0.0), lambda a, x: a + x["n"])

    def deal(state: Column, item: Column) -> Column:
        draw = F.xxhash64(F.lit(seed), F.lit(level), F.col("shard"), item["rank"])
        given = _hypergeometric(state["total"], item["n"], state["drawn"], F.pmod(draw, F.lit(1 << 40)) / float(1 << 40))
        return _with(given, lambda n: F.struct(
            (state["total"] - item["n"]).alias("total"), (state["drawn"] - n).alias("drawn"),
            F.concat(state["left"], F.array(n)).alias("left")))

    start = F.struct(total.alias("total"), F.floor(total / 2).cast("double").alias("drawn"),
                     F.array().cast("array<double>").alias("left"))
    return F.aggregate("counts", start, deal)["left"]


def _counts(share: Callable[[Column, Column], Column]) -> Column:
    return F.zip_with("counts", "left", lambda c, n: F.struct(c["rank"].alias("rank"), share(c, n).alias("n")))


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal the draws of each source (``rank``, ``draws``) out to 2**levels shards.

    Returns ``rank``, ``shard`` and ``draws``.  Every split halves a node's
    draws exactly; which sources they come from is a hypergeometric draw.  A
    node is one row with a number per source.
    """
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("rank", F.col("draws").cast("double").alias("n")))).alias("counts")
                       ).withColumn("shard", F.lit(0).cast("bigint"))
    for level in range(levels):
        nodes = nodes.withColumn("left", _left_half(level, seed)).select(F.inline(F.array(
            F.struct(_counts(lambda c, n: n).alias("counts"), (F.col("shard") * 2).alias("shard")),
            F.struct(_counts(lambda c, n: c["n"] - n).alias("counts"), (F.col("shard") * 2 + 1).alias("shard")))))
    return nodes.select("shard", F.inline("counts")).select("rank", "shard", F.col("n").cast("bigint").alias("draws"))


def _last_slots(sized: DataFrame, drawn: DataFrame) -> DataFrame:
    """For each source with a block drawn in part, the slot before which the draw ends.

    The end nearest to the words ``wanted``, but behind a source's first
    document, so that no source with a target is left out.  Orders at most
    2**16 short rows per source.
    """
    partial = drawn.filter("wanted < words").select("source", "block", "rank", "wanted", (F.col("before") == 0).alias("opens"))
    slots = (
        sized.select("_source", "_block", "_slot", "size")
        .join(partial, F.col("_source").eqNullSafe(F.col("source")) & (F.col("_block") == F.col("block")))
        .groupBy("rank", "wanted", "opens", "_slot").agg(F.sum("size").alias("words"))
    )
    before = F.sum("words").over(Window.partitionBy("rank").orderBy("_slot")) - F.col("words")
    fits = (F.col("before") + F.col("words") / 2 <= F.col("wanted")) | F.col("opens") & (F.col("before") == 0)
    return slots.withColumn("before", before).filter(fits).groupBy("rank").agg((F.max("_slot") + 1).alias("end"))


def plan_mix(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Each document with what the mix takes of it.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted of its
    source) and ``draws``: an array of (``shard``, ``pass``, ``words``), one
    entry each time the document is taken.  Documents are taken whole, so a
    source misses its target by up to half a document, or exceeds it by its
    only one.  Columns of these names are replaced.

    Null texts have size 0 and are drawn like others; null sources form one
    source; repeated rows are taken alike.  A source without words has target
    0.  The same documents give the same mix whatever their order.
    """
    sized = docs.withColumns({
        "size": F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint"),
        "_source": F.col(source).cast("string"),
        "_key": F.xxhash64(F.lit(settings.seed), F.col(doc_id), F.col(text)),
    }).withColumns({
        "_block": F.pmod("_key", F.lit(settings.blocks_per_source)),
        "_slot": F.shiftrightunsigned("_key", 64 - _SLOT_BITS),
    })
    blocks = written(
        sized.groupBy(F.col("_source").alias("source"), F.col("_block").alias("block")).agg(F.sum("size").alias("words")), "blocks")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), settings)
    order = Window.partitionBy("rank").orderBy("pass", F.xxhash64("pass", "block", F.lit(settings.seed)), "block")
    passes = (
        blocks.join(targets, blocks["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(settings.max_passes - 1))))
        .withColumn("before", F.sum("words").over(order) - F.col("words"))
    )
    drawn = written(
        passes.filter((F.col("words") > 0) & (F.col("before") < F.round("target")))
        .withColumns({
            "wanted": F.least(F.col("words"), F.col("target") - F.col("before")),
            "draw": F.row_number().over(order) - 1,
        }), "draws")
    words = blocks.agg(F.sum("words")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(1, words / settings.shard_words))))
    shards = split_quotas(drawn.groupBy("rank").agg(F.count("*").alias("draws")), levels, settings.seed)
    upto = F.sum("draws").over(Window.partitionBy("rank").orderBy("shard"))
    ranges = shards.withColumn("upto", upto).filter("draws > 0").select(
        "rank", "shard", F.explode(F.sequence(F.col("upto") - F.col("draws"), F.col("upto") - 1)).alias("draw"))
    end = F.when(F.col("wanted") < F.col("words"), F.coalesce("end", F.lit(0))).otherwise(1 << _SLOT_BITS)
    taken = drawn.join(ranges, ["rank", "draw"]).join(_last_slots(sized, drawn), "rank", "left").groupBy("rank", "block").agg(
        F.sort_array(F.collect_list(F.struct("pass", "shard", end.alias("end")))).alias("draws"))
    plan = written(
        blocks.join(targets, blocks["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .join(taken, ["rank", "block"], "left")
        .select(F.col("source").alias("_plan_source"), F.col("block").alias("_plan_block"), "source_size", "target",
                F.col("draws").alias("_draws")), "mix")
    return (
        sized.drop("source_size", "target", "draws")
        .join(plan, F.col("_source").eqNullSafe(F.col("_plan_source")) & (F.col("_block") == F.col("_plan_block")))
        .withColumn("draws", F.transform(
            F.filter(F.coalesce("_draws", F.array().cast(plan.schema["_draws"].dataType)), lambda d: F.col("_slot") < d["end"]),
            lambda d: F.struct(d["shard"].alias("shard"), d["pass"].alias("pass"), F.col("size").alias("words"))))
        .drop("_source", "_key", "_block", "_slot", "_plan_source", "_plan_block", "_draws")
    )


def mix_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """The mix itself: a row for each time a document is taken, shard by shard.

    Has the columns of ``docs``, with every text whole.  See :func:`plan_mix`
    for nulls, repeated rows and empty sources.
    """
    named = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("doc_id"),
                        F.col(text).alias("text"), F.col(source).alias("source"))
    taken = plan_mix(named, settings=settings).withColumn("taken", F.explode("draws"))
    return (
        taken.withColumns({"shard": F.col("taken.shard"),
                           "place": F.xxhash64(F.lit(settings.seed), "taken.pass", "doc_id", "text")})
        .repartition("shard").sortWithinPartitions("shard", "place")
        .select(*(F.col("row")[c].alias(c) for c in docs.columns))
    )
