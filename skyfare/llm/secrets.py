"""Scanning texts for secrets: known formats and tokens that look random.

Besides assignments, access keys and long hexadecimal strings, every long run
of encoding characters with a digit is tested within its inferred encoding.  Runs
of capitals, small letters and digits tell whether it changes between them more
often than names, paths and numbers do.  A secret is a discovery of that test:
for each length band, false-discovery control over the whole corpus bounds the
share of ordinary tokens among those reported, so short tokens, which give weak
tests, need more evidence.  A discovery must also look random: chi-squared
uniformity over the alphabet, runs about the alphabet's middle, and serial
correlation must not speak against it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Known formats: pattern, and the group whose length must reach the minimum.
BASE_PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# A value behind "=" is a token of its own, whatever the name before it.
TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}={0,2}"

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Encodings from the narrowest on: characters allowed, and the alphabet in value order.
ENCODINGS = (
    ("[0-9a-f]+", DIGITS + "abcdef"),
    ("[0-9A-F]+", DIGITS + "ABCDEF"),
    ("[A-Z2-7]+", UPPER + "234567"),
    ("[A-Z0-9]+", UPPER + DIGITS),
    ("[a-z0-9]+", LOWER + DIGITS),
    ("[A-Za-z0-9]+", UPPER + LOWER + DIGITS),
    ("[A-Za-z0-9_-]+", UPPER + LOWER + DIGITS + "-_"),
)
BASE64 = UPPER + LOWER + DIGITS + "+/"

# Places where a token changes between capitals, small letters and digits.
CHANGE_PATTERN = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"

FALSE_DISCOVERY_RATE = 0.05
LEAST_RANDOMNESS = 0.001  # the share of random tokens that the tests may miss
LENGTH_BAND = 8  # characters per band of lengths; all from 128 on share the last


def _spans(text: Column, pattern: str, kind: str, order: int, group: int = 0, least: int = 0) -> Column:
    """Where the pattern's leftmost matches lie, in characters, with their text."""
    gaps = F.split(text, pattern, -1)
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
        F.transform(gaps, F.length).alias("gap"))
    empty = F.array().cast("array<struct<start:int,kind_order:int,kind:string,end:int,value:string>>")

    def place(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.coalesce(F.length(item["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"),
                        end.alias("end"), item["whole"].alias("value"))
        long_enough = F.coalesce(F.length(item["part"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    placed = F.aggregate(found, F.struct(F.lit(0).alias("at"), empty.alias("out")), place)["out"]
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the normal distribution, to about 1e-7."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = reduce(lambda a, c: (a + c) * t, (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530), F.lit(0.0))
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(token: Column) -> Column:
    """Chance that a random string of the token's encoding looks as uneven as it.

    Three times the smallest chance of the three tests, at most 1.
    """
    body = F.regexp_replace(token, "=+$", "")
    alphabet = F.lit(BASE64)
    for allowed, letters in reversed(ENCODINGS):
        alphabet = F.when(body.rlike(f"^{allowed}$"), F.lit(letters)).otherwise(alphabet)
    kinds, n = F.length(alphabet).cast("double"), F.length(body).cast("double")
    squares = F.aggregate(F.split(alphabet, ""), F.lit(0.0), lambda a, c: a + F.pow(n - F.length(F.replace(body, c, F.lit(""))), F.lit(2.0)))
    uniform = (squares * kinds / n - n - (kinds - 1)) / F.sqrt(2 * (kinds - 1) * (n - 1) / n)
    values = F.transform(F.split(body, ""), lambda c: F.instr(alphabet, c) - 0.5 - kinds / 2)
    zero = F.lit(0.0)
    sums = F.aggregate(
        values, F.struct(zero.alias("last"), zero.alias("high"), zero.alias("turns"), zero.alias("sum"), zero.alias("squares"), zero.alias("pairs")),
        lambda s, v: F.struct(
            v.alias("last"), (s["high"] + F.when(v > 0, 1.0).otherwise(0.0)).alias("high"),
            (s["turns"] + F.when(s["last"] * v < 0, 1.0).otherwise(0.0)).alias("turns"),
            (s["sum"] + v).alias("sum"), (s["squares"] + v * v).alias("squares"), (s["pairs"] + s["last"] * v).alias("pairs")))

    def combined(s: Column) -> Column:
        high, low = s["high"], n - s["high"]
        expected = 2 * high * low / n
        runs = (s["turns"] - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
        mean = s["sum"] / n
        serial = (s["pairs"] - n * mean * mean) / F.greatest(s["squares"] - n * mean * mean, F.lit(1e-9)) * F.sqrt(n)
        return F.least(F.lit(1.0), 3 * F.least(_upper_tail(uniform), 2 * _upper_tail(F.abs(runs)), 2 * _upper_tail(F.abs(serial))))

    return F.element_at(F.transform(F.array(sums), combined), 1)


def _change_rate(alphabet: str) -> float:
    """How often neighbours in a random string of the alphabet are of different kinds."""
    shares = [sum(c in kind for c in alphabet) / len(alphabet) for kind in (UPPER, LOWER, DIGITS)]
    return sum(shares) ** 2 - sum(s * s for s in shares)


def ordinariness(token: Column) -> Column:
    """Chance that an ordinary token changes between kinds of characters as often as this one.

    Ordinary ones are taken to change half as often as random strings of their
    encoding; they consist of words and numbers.
    """
    body = F.regexp_replace(token, "=+$", "")
    rate = F.lit(_change_rate(BASE64) / 2)
    for allowed, letters in reversed(ENCODINGS):
        rate = F.when(body.rlike(f"^{allowed}$"), _change_rate(letters) / 2).otherwise(rate)
    pairs = F.length(body) - 1.0
    return _upper_tail((F.regexp_count(body, F.lit(CHANGE_PATTERN)) - 0.5 - pairs * rate) / F.sqrt(pairs * rate * (1 - rate)))


def _band(token: Column) -> Column:
    return F.least(F.length(token), F.lit(128)) / F.lit(LENGTH_BAND)


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))


def discovery_limits(docs: DataFrame, text: str = "text", rate: float = FALSE_DISCOVERY_RATE) -> dict[int, float]:
    """For each length band, the :func:`ordinariness` up to which a token is no ordinary one.

    The Benjamini-Hochberg step-up rule over all tokens of the documents, on
    counts of chances in steps of a hundredth of a power of ten: one short row
    per band and step is all that is ordered, and one number per band returned.
    """
    tests = docs.select(F.explode(_tokens(F.col(text))).alias("token")).select(
        F.floor(_band(F.col("token"))).cast("int").alias("band"),
        F.ceil(F.log10(F.greatest(ordinariness(F.col("token")), F.lit(1e-30))) * 100).cast("int").alias("step"))
    counts = tests.groupBy("band", "step").agg(F.count("*").alias("n"))
    chance = F.pow(F.lit(10.0), F.col("step") / 100)
    by_step = Window.partitionBy("band").orderBy("step")
    ranked = counts.withColumns({"rank": F.sum("n").over(by_step), "tests": F.sum("n").over(Window.partitionBy("band"))})
    passed = ranked.filter(chance <= rate * F.col("rank") / F.col("tests")).groupBy("band").agg(F.max(chance).alias("limit"))
    return {row["band"]: row["limit"] for row in passed.collect()}  # at most 17 bands


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Adds the column ``into``: the spans of each text, by start, then kind.

    A span has ``kind``, ``start`` and ``end`` (characters, end exclusive).
    Kinds: assign, access, hex and random; a random token that touches another
    span is left out.  A null or empty text has none.  A column named ``into``
    is replaced; other columns, nulls and repeated rows stay as they are.
    """
    limits = discovery_limits(docs, text)
    source = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*(
        _spans(source, pattern, kind, order, group, least)
        for order, (kind, (pattern, group, least)) in enumerate(BASE_PATTERNS.items())))
    tokens = _spans(source, TOKEN_PATTERN, "random", len(BASE_PATTERNS))

    def is_random(span: Column) -> Column:
        bound = reduce(lambda rest, item: F.when(F.floor(_band(span["value"])) == item[0], F.lit(item[1])).otherwise(rest),
                       limits.items(), F.lit(0.0))
        return (ordinariness(span["value"]) <= bound) & (randomness(span["value"]) > LEAST_RANDOMNESS)

    formats, others = (name + "_" * max(map(len, docs.columns)) for name in ("_formats", "_tokens"))  # clash with no column
    found = docs.withColumns({formats: known, others: tokens})
    news = F.filter(others, lambda t: ~F.exists(formats, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])) & is_random(t))
    spans = F.transform(F.array_sort(F.concat(formats, news)), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.withColumn(into, spans).drop(formats, others)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; columns stay as they are."""
    spans = "_secrets" + "_" * max(map(len, docs.columns))  # longer than any column, so it clashes with none
    whole = F.col(text)
    done = F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), lambda s, x: F.struct(
        F.when(x["start"] >= s["at"], F.concat(s["out"], F.substring(whole, s["at"] + 1, x["start"] - s["at"]), F.lit(mark)))
        .otherwise(s["out"]).alias("out"),
        F.greatest(s["at"], x["end"]).alias("at")))
    clean = F.concat(done["out"], F.substring(whole, done["at"] + 1, F.length(whole)))
    found = find_secrets(docs, text, spans)
    return found.withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(whole)).drop(spans)
