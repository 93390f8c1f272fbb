"""Staged fares against the loaded ones: outliers, and drift of whole uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfare.operators.enrich import recomputed_total

MARKET = ("source", "destination", "class")
OUTLIER_SCORE = 3.5
_NORMAL_QUARTILE = 0.6745  # turns a median distance into a standard deviation

TEXT_COLUMNS = ("airline", *MARKET)
NUMBER_COLUMNS = ("base_fare_bdt", "tax_surcharge_bdt", "days_before_departure")
_STEPS_PER_BLOCK = 1 << 16


def _middle(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The row of each key at which half of its ``total`` is reached."""
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*keys).orderBy(value))
    return counts.withColumn("upto", upto).filter((2 * F.col("upto") >= F.col("total")) & (2 * (F.col("upto") - F.col("n")) < F.col("total")))


def lower_medians(counted: DataFrame, keys: list[str], value: str, scales: tuple[float, ...]) -> DataFrame:
    """The smallest value of each key that at least half of its values do not exceed.

    ``counted`` has a row per key and value with its number ``n``.  The values are
    narrowed down to the middle one of ever smaller ranges, ``1 / scale`` wide, so a
    key that holds most rows is never sorted as a whole.  Exact.
    """
    rest = counted.join(counted.groupBy(*keys).agg(F.sum("n").alias("total")), keys).withColumn("before", F.lit(0).cast("bigint"))
    for scale in scales:
        ranged = rest.withColumn("range", F.floor(F.col(value) * F.lit(scale)))
        sums = ranged.groupBy(*keys, "range", "total", "before").agg(F.sum("n").alias("n"))
        reached = _middle(sums, keys, "range").select(*keys, "range", (F.col("upto") - F.col("n")).alias("before"))
        rest = ranged.drop("before").join(reached, [*keys, "range"]).drop("range")
    return _middle(rest, keys, value).select(*keys, value)


def suspicious_fares(staged: DataFrame, facts: DataFrame, threshold: float = OUTLIER_SCORE) -> DataFrame:
    """Staged fares far from the past fares of their route and class.

    The distance of a fare is the logarithm of its ratio to the market's median;
    its score compares that with the median distance of all past fares.
    Returns id, fare_bdt, median_fare_bdt and score of the rows above
    ``threshold``.  Markets without past fares give no rows.
    """
    past = facts.filter("total_fare_bdt > 0").groupBy(
        F.col("source_iata").alias("source"), F.col("destination_iata").alias("destination"), "class", F.col("total_fare_bdt").alias("fare"),
    ).agg(F.count(F.lit(1)).alias("n"))
    medians = lower_medians(past, list(MARKET), "fare", (1 / 1024,)).withColumnRenamed("fare", "median_fare_bdt")

    def distance(fare: str) -> Column:
        return F.abs(F.log(F.col(fare).cast("double") / F.col("median_fare_bdt").cast("double")))

    distances = past.join(medians, list(MARKET)).groupBy(F.lit(0).alias("all"), distance("fare").alias("distance")).agg(F.sum("n").alias("n"))
    middle = lower_medians(distances, ["all"], "distance", (2.0**10, 2.0**20)).first()
    spread = middle["distance"] if middle else 0.0
    return staged.select("id", *MARKET, recomputed_total().alias("fare_bdt")).join(medians, list(MARKET)).select(
        "id", "fare_bdt", "median_fare_bdt", F.try_divide(_NORMAL_QUARTILE * distance("fare_bdt"), F.lit(spread)).alias("score"),
    ).filter(F.col("score") > threshold)


def _values(rows: DataFrame, names: dict[str, Column], kind: str, *keys: str) -> DataFrame:
    """How often each column has each value: keys, column_name, value, n."""
    pairs = F.array(*(F.struct(F.lit(name).alias("column_name"), c.cast(kind).alias("value")) for name, c in names.items()))
    return rows.select(*keys, F.inline(pairs)).groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _running(counts: DataFrame, *keys: str) -> DataFrame:
    """Adds ``upto``, the number of rows with at most this value.

    Blocks of 65,536 values are summed by themselves and start from the sum of
    the blocks before.
    """
    keys = (*keys, "column_name")
    blocks = counts.withColumn("block", F.floor(F.col("value") / _STEPS_PER_BLOCK))
    before = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.groupBy(*keys, "block").agg(F.sum("n").alias("sum")).select(
        *keys, "block", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before"))
    inside = F.sum("n").over(Window.partitionBy(*keys, "block").orderBy("value"))
    return blocks.withColumn("inside", inside).join(offsets, [*keys, "block"]).select(
        *keys, "value", "n", (F.col("inside") + F.col("before")).alias("upto"))


def upload_drift(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """How far each batch departs from the facts: batch_id, column_name, drift.

    From 0, equal shares, to 1.  For text it is the share of rows that would have
    to change their value; for numbers the greatest distance between the two
    distribution functions.  NULL without facts.
    """
    known = facts.count()
    facts = facts.withColumnsRenamed({"source_iata": "source", "destination_iata": "destination"})
    sizes = staged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("size"))
    texts = {c: F.col(c) for c in TEXT_COLUMNS}
    numbers = {c: F.col(c) * 100 for c in NUMBER_COLUMNS}  # whole hundredths

    def exact(a: Column, b: Column) -> Column:
        return a.cast("decimal(18,0)") * b.cast("decimal(18,0)")

    past = _values(facts, texts, "string").withColumnRenamed("n", "past")
    common = F.least(exact(F.col("n"), F.lit(known)), exact(F.coalesce("past", F.lit(0)), F.col("size")))
    whole = exact(F.first("size"), F.lit(known))
    text_drift = _values(staged, texts, "string", "batch_id").join(past, ["column_name", "value"], "left").join(sizes, "batch_id").groupBy(
        "batch_id", "column_name").agg(F.try_divide((whole - F.sum(common)).cast("double"), whole.cast("double")).alias("drift"))

    own = _values(staged, numbers, "bigint", "batch_id")
    # The distance is greatest at a value of the batch or just below one.
    asked = own.select("column_name", "value", F.lit(0).cast("bigint").alias("n"))
    past = _running(_values(facts, numbers, "bigint").unionByName(asked).groupBy("column_name", "value").agg(F.sum("n").alias("n"))).select(
        "column_name", "value", F.col("n").alias("past_n"), F.col("upto").alias("past_upto"))

    def apart(n: Column, past_n: Column) -> Column:
        return F.abs(n / F.col("size") - F.try_divide(past_n, F.lit(known)))

    farthest = F.max(F.greatest(apart(F.col("upto"), F.col("past_upto")),
                                apart(F.col("upto") - F.col("n"), F.col("past_upto") - F.col("past_n"))))
    number_drift = _running(own, "batch_id").join(past, ["column_name", "value"]).join(sizes, "batch_id").groupBy(
        "batch_id", "column_name").agg(farthest.alias("drift"))
    return text_drift.unionByName(number_drift)
