"""Quality rules, storage-constraint checks, the verdict and the quality gate.

A rule is a name, a message and a predicate that names the *bad* rows.  A
predicate that evaluates to NULL flags nothing, as in SQL's ``WHERE``.  All
rules run as one projection, so a row is checked in a single pass and the
verdict depends only on the row itself: judging twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.functions.numeric import percent_2dp
from skyfare.schemas import FARE_COLUMNS, LENGTH_LIMITS, REQUIRED_COLUMNS


@dataclass(frozen=True)
class Rule:
    """A quality rule: ``predicate()`` is true for rows the rule rejects."""

    name: str
    message: str
    predicate: Callable[[], Column]

    def fires(self) -> Column:
        """True when the rule rejects the row; never NULL."""
        return F.coalesce(self.predicate(), F.lit(False))


def _c(name: str) -> Column:
    return F.col(name)


# The five fare rules, in the order their messages accumulate.
FARE_RULES: list[Rule] = [
    Rule(
        "rule_required",
        "Missing required column values",
        lambda: _c("airline").isNull() | _c("source").isNull() | _c("destination").isNull()
        | _c("base_fare_bdt").isNull() | _c("tax_surcharge_bdt").isNull()
        | _c("total_fare_bdt").isNull(),
    ),
    Rule(
        "rule_fares",
        "Negative or zero fare",
        lambda: (_c("base_fare_bdt") <= 0) | (_c("tax_surcharge_bdt") < 0)
        | (_c("total_fare_bdt") <= 0),
    ),
    Rule(
        "rule_duration",
        "Invalid duration",
        lambda: (_c("duration_hrs") <= 0) | (_c("duration_hrs") > 40),
    ),
    Rule(
        "rule_booking_window",
        "Days before departure out of range",
        lambda: (_c("days_before_departure") < 0) | (_c("days_before_departure") > 365),
    ),
    Rule(
        "rule_time_order",
        "Departure after arrival",
        lambda: _c("departure_date_time") >= _c("arrival_date_time"),
    ),
]

RULES_BY_NAME: dict[str, Rule] = {r.name: r for r in FARE_RULES}

# Columns whose NULLs the required-values rule already reports.
_RULE_REQUIRED_COLUMNS = {
    "airline", "source", "destination", "base_fare_bdt", "tax_surcharge_bdt", "total_fare_bdt",
}
# Columns checked by the storage constraints, in the order findings are listed.
CONSTRAINT_COLUMNS: list[str] = FARE_COLUMNS + ["file_name"]
_FARE_MAX = 9999999999.99  # largest decimal(12,2)


def _joined(parts: list[Column]) -> Column:
    """Concatenate the non-NULL parts; NULL when every part is NULL."""
    return F.nullif(F.concat_ws("", *parts), F.lit(""))


def rule_message(rules: list[Rule] = FARE_RULES, flags: bool = False) -> Column:
    """'; ' + message of every firing rule, in order; NULL when none fires.

    With ``flags``, each rule's verdict is read from a column named after the
    rule instead of being evaluated again.
    """
    return _joined([
        F.when(F.col(r.name) if flags else r.fires(), F.lit("; " + r.message)) for r in rules
    ])


def constraint_finding(column: str) -> Column | None:
    """True when ``column`` breaks a storage constraint; None if it has none."""
    checks = []
    if column in REQUIRED_COLUMNS and column not in _RULE_REQUIRED_COLUMNS:
        checks.append(_c(column).isNull())
    if column in LENGTH_LIMITS:
        checks.append(F.coalesce(F.length(_c(column)) > LENGTH_LIMITS[column], F.lit(False)))
    if column == "total_fare_bdt":
        checks.append(F.coalesce(
            F.abs(_c("base_fare_bdt") + _c("tax_surcharge_bdt")) > F.lit(_FARE_MAX),
            F.lit(False),
        ))
    if not checks:
        return None
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def constraint_message() -> Column:
    """'; Constraint violation: <column>' per offending column; NULL if none."""
    parts = []
    for col in CONSTRAINT_COLUMNS:
        f = constraint_finding(col)
        if f is not None:
            parts.append(F.when(f, F.lit("; Constraint violation: " + col)))
    return _joined(parts)


def apply_rules(df: DataFrame, rules: list[Rule] = FARE_RULES) -> DataFrame:
    """Add ``is_valid`` and ``validation_message`` from the fare rules alone."""
    msg = rule_message(rules)
    return df.withColumn("validation_message", msg).withColumn(
        "is_valid", F.col("validation_message").isNull()
    )


def verdict(df: DataFrame, rules: list[Rule] = FARE_RULES) -> DataFrame:
    """The full verdict: fare rules followed by the storage constraints.

    Adds one boolean per rule (``<rule name>``), ``check_constraints``,
    ``rule_message``, ``constraint_message``, ``is_valid`` (never NULL) and
    ``validation_message`` (rule messages, then constraint messages; NULL for
    a valid row).
    """
    flags = {r.name: r.fires() for r in rules}
    findings = [f for f in (constraint_finding(c) for c in CONSTRAINT_COLUMNS) if f is not None]
    any_finding = findings[0]
    for f in findings[1:]:
        any_finding = any_finding | f
    out = df.withColumns(flags).withColumn("check_constraints", any_finding)
    bad = F.col("check_constraints")
    for r in rules:
        bad = bad | F.col(r.name)
    out = out.withColumns({
        "rule_message": rule_message(rules, flags=True),
        "constraint_message": F.when(F.col("check_constraints"), constraint_message()),
        "is_valid": ~bad,
    })
    return out.withColumn(
        "validation_message",
        F.when(
            ~F.col("is_valid"),
            F.concat(
                F.coalesce(F.col("rule_message"), F.lit("")),
                F.coalesce(F.col("constraint_message"), F.lit("")),
            ),
        ),
    )


def batch_summary(checked: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Per batch: total_rows, valid_rows, invalid_count, invalid_pct, quarantined.

    invalid_pct is invalid/total*100 as a double rounded to two places (0 for
    an empty batch).  One partial-aggregated pass; only counts move.
    """
    agg = checked.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_valid")).alias("valid_rows"),
        F.count_if(~F.col("is_valid")).alias("invalid_count"),
    )
    return agg.select(
        batch_col, "total_rows", "valid_rows", "invalid_count",
        percent_2dp(F.col("invalid_count"), F.col("total_rows")).alias("invalid_pct"),
        (F.col("invalid_count") > 0).alias("quarantined"),
    )


DEFAULT_GATE_THRESHOLD = 90.0


def gate(summary: DataFrame, threshold: float = DEFAULT_GATE_THRESHOLD) -> DataFrame:
    """Add ``gate_passed``: the rounded invalid share is at most ``threshold``."""
    return summary.withColumn("gate_passed", F.col("invalid_pct") <= F.lit(threshold))


class QualityGateError(RuntimeError):
    """Raised after quarantine when a batch's invalid share is above the gate.

    ``batches`` is a DataFrame of all failing batches (``batch_id``,
    ``invalid_pct``), ``count`` their number and ``failed`` the first ten.
    """

    def __init__(self, batches: DataFrame, count: int, threshold: float):
        self.batches, self.count, self.threshold = batches, count, threshold
        self.failed = [tuple(r) for r in batches.orderBy("batch_id").take(10)]
        desc = ", ".join(f"{b}: {p}%" for b, p in self.failed)
        super().__init__(
            f"{self.count} batch(es) above the {threshold}% invalid-row gate ({desc}); "
            "their quarantine is written and their facts are not loaded"
        )


def raise_gate_failures(summary: DataFrame, threshold: float) -> None:
    """Raise :class:`QualityGateError` when any batch of ``summary`` failed."""
    failing = summary.filter(~F.col("gate_passed")).select("batch_id", "invalid_pct")
    if count := failing.count():
        raise QualityGateError(failing, count, threshold)


def rule_hits(checked: DataFrame, batch_col: str = "batch_id",
              rules: list[Rule] = FARE_RULES) -> DataFrame:
    """Per batch and rule: the number of rows the rule flags (zeros included)."""
    names = [r.name for r in rules] + ["check_constraints"]
    agg = checked.groupBy(batch_col).agg(
        *[F.count_if(F.col(n)).alias(n) for n in names]
    )
    stacked = F.stack(
        F.lit(len(names)),
        *[x for n in names for x in (F.lit(n), F.col(n))],
    )
    return agg.select(batch_col, stacked.alias("rule", "hits"))
