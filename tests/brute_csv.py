"""Plain-Python reading of a line table, as an independent check of the
Spark reader: rebuild each file, parse it with the csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd


def files_from_lines(lines: pd.DataFrame) -> dict[str, str]:
    out = {}
    for name, grp in lines.sort_values(["file_name", "line_number"]).groupby("file_name"):
        out[name] = "\n".join(re.sub("\r$", "", s) for s in grp["line"])
    return out


_DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
_INT = re.compile(r"^[+-]?[0-9]+(\.0*)?$")
_TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$")


def to_decimal(v, precision: int, scale: int):
    if v is None:
        return None
    t = v.strip()
    if not _DEC.match(t):
        return None
    try:
        d = Decimal(t).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(d) >= Decimal(10) ** (precision - scale):
        return None
    return d


def to_int(v):
    if v is None:
        return None
    t = v.strip()
    if not _INT.match(t):
        return None
    i = int(re.match(r"^[+-]?[0-9]+", t).group(0))
    return i if -(2**31) <= i < 2**31 else None


def to_wallclock(v):
    if v is None:
        return None
    t = v.strip()
    if not _TS.match(t):
        return None
    try:
        return dt.datetime.fromisoformat(t.replace("T", " "))
    except ValueError:
        return None


TYPES = {
    "duration_hrs": lambda v: to_decimal(v, 6, 2),
    "base_fare_bdt": lambda v: to_decimal(v, 12, 2),
    "tax_surcharge_bdt": lambda v: to_decimal(v, 12, 2),
    "total_fare_bdt": lambda v: to_decimal(v, 12, 2),
    "days_before_departure": to_int,
    "departure_date_time": to_wallclock,
    "arrival_date_time": to_wallclock,
}
LIMITS = {
    "airline": 100, "source": 10, "source_name": 150, "destination": 10,
    "destination_name": 150, "stopovers": 20, "aircraft_type": 100, "class": 50,
    "booking_source": 100, "seasonality": 50, "file_name": 255,
}


def typed(rec: dict) -> dict:
    out = dict(rec)
    for c, f in TYPES.items():
        out[c] = f(rec[c])
    return out


def is_valid(r: dict) -> bool:
    """All five fare rules and the storage constraints, in plain Python."""
    def lt(a, b):
        return a is not None and b is not None and a < b

    req = any(r[c] is None for c in (
        "airline", "source", "destination", "base_fare_bdt", "tax_surcharge_bdt",
        "total_fare_bdt"))
    fares = (lt(r["base_fare_bdt"], Decimal("0.005")) or lt(r["tax_surcharge_bdt"], Decimal(0))
             or lt(r["total_fare_bdt"], Decimal("0.005")))
    dur = lt(r["duration_hrs"], Decimal("0.005")) or lt(Decimal(40), r["duration_hrs"])
    days = lt(r["days_before_departure"], 0) or lt(365, r["days_before_departure"])
    order = (r["departure_date_time"] is not None and r["arrival_date_time"] is not None
             and r["departure_date_time"] >= r["arrival_date_time"])
    cons = any(r[c] is None for c in (
        "departure_date_time", "arrival_date_time", "duration_hrs", "stopovers", "class",
        "seasonality", "days_before_departure"))
    cons = cons or any(r.get(c) is not None and len(r[c]) > n for c, n in LIMITS.items())
    if r["base_fare_bdt"] is not None and r["tax_surcharge_bdt"] is not None:
        cons = cons or abs(r["base_fare_bdt"] + r["tax_surcharge_bdt"]) > Decimal("9999999999.99")
    return not (req or fares or dur or days or order or cons)
