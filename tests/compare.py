"""Multiset comparison of a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "fare_csv_lines", "fare_staging", "fact_fares", "load_runs", "kpi_airline_state",
    "kpi_route_state", "fare_quarantine", "upload_arrivals", "orders",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return ("n",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, decimal.Decimal):
        return ("x", str(v.quantize(decimal.Decimal("0.000001"))))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("x", str(decimal.Decimal(round(v, 6)).quantize(decimal.Decimal("0.000001"))))
    if isinstance(v, int):
        return ("x", str(decimal.Decimal(v).quantize(decimal.Decimal("0.000001"))))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def canon_rows(rows) -> list[tuple]:
    return sorted(tuple(canon(v) for v in r) for r in rows)


def assert_same(df: DataFrame, sql: str, tables_dir: str) -> int:
    """The Spark result equals the DuckDB result as a multiset, column by column."""
    got = canon_rows(df.collect())
    cur = duck(tables_dir).execute(sql)
    names = [d[0] for d in cur.description]
    want = canon_rows(cur.fetchall())
    assert list(df.columns) == names, (df.columns, names)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {missing}"
        )
    return len(got)
