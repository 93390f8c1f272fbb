"""Exact fare arithmetic and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_2dp(total: Column, count: Column) -> Column:
    """sum / count rounded once to two places, halves away from zero.

    ``total`` is an exact decimal sum and ``count`` a row count.  Dividing the
    decimal sum keeps 18 fractional digits, so the single rounding step is
    exact; ``round(avg(x), 2)`` would round twice (avg keeps only 6 digits).
    """
    exact = total.cast("decimal(22,2)") / count.cast("long")
    return F.round(exact, 2).cast("decimal(12,2)")


def avg_fare(col: str = "total_fare_bdt") -> Column:
    """Aggregate: the exact two-place mean of a decimal fare column."""
    return mean_2dp(F.sum(col), F.count(col))


def round_binary_half_even_2(v: Column) -> Column:
    """Round a non-negative double to two places by its exact binary value,
    ties to even, as Python's ``round(v, 2)`` does, inside the JVM.

    ``bround`` rounds the shortest decimal text of the double instead, which
    differs only when that text is itself a midpoint such as ``2.675`` (whose
    binary value is 2.67499999...).  For those values the sign of
    ``1000 * v - m`` (m the midpoint in thousandths) is found exactly: the
    product is split into a rounded part and its exact error (Dekker's
    two-product with Veltkamp splitting), and the difference to ``m`` is
    exact by Sterbenz's lemma.  All steps are plain double arithmetic.
    """
    text = v.cast("string")
    midpoint = text.rlike(r"^[0-9]+\.[0-9]{2}5$")
    m = F.regexp_replace(text, r"\.", "").try_cast("bigint").cast("double")
    p = v * F.lit(1000.0)
    c = F.lit(134217729.0) * v
    hi = c - (c - v)
    lo = v - hi
    err = (hi * F.lit(1000.0) - p) + lo * F.lit(1000.0)
    d = p - m
    resolved = (
        F.when(d > -err, (m + F.lit(5.0)) / F.lit(1000.0))
        .when(d < -err, (m - F.lit(5.0)) / F.lit(1000.0))
        .otherwise(F.bround(v, 2))
    )
    return F.when(midpoint, resolved).otherwise(F.bround(v, 2))


def percent_2dp(part: Column, whole: Column) -> Column:
    """part / whole * 100 as a double rounded to two places; 0 when whole is 0.

    The double is formed exactly as ``part / whole * 100`` and rounded by its
    exact binary value with ties to even (see
    :func:`round_binary_half_even_2`).
    """
    raw = F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
    return F.when(whole > 0, round_binary_half_even_2(raw)).otherwise(F.lit(0.0))
