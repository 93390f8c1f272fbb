"""Operator semantics on small hand-built frames, each checked against a
brute-force computation in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from skyfare.functions.numeric import percent_2dp
from skyfare.operators import kpis
from skyfare.operators.quality import batch_summary, gate, verdict
from skyfare.operators.replay import replay_top_route_upserts
from skyfare.operators.upsert import keyed_upsert
from skyfare.schemas import FACT_SCHEMA, KPI_AIRLINE_SCHEMA, KPI_ROUTE_SCHEMA, STAGING_SCHEMA

TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _facts(spark, rows):
    """rows: (id, airline, src, dst, total, batch, ts) -> full fact rows."""
    full = []
    for i, airline, src, dst, total, batch, ts in rows:
        d = dt.date(2024, 1 + i % 12, 1 + i % 28)
        full.append((i, airline, src, dst, d, d.month, d.year, "Economy", "Regular", False,
                     10, Decimal(total), Decimal("0.00"), Decimal(total), ts, batch))
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_mean_is_rounded_once(spark):
    rows = [(i, "A", "X", "Y", "1.01", "b", TS) for i in range(10000)]
    rows += [(10000 + i, "A", "X", "Y", "1.00", "b", TS) for i in range(10001)]
    got = kpis.avg_fare_by_airline(_facts(spark, rows)).collect()
    assert [(r[0], r[1], r[2]) for r in got] == [("A", Decimal("1.00"), 20001)]


def test_upsert_keeps_untouched_keys(spark):
    old_ts = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    old = spark.createDataFrame(
        [("A", Decimal("1.00"), 1, old_ts), ("B", Decimal("2.00"), 2, old_ts),
         ("kestrel air", Decimal("5.00"), 5, None)], KPI_AIRLINE_SCHEMA)
    new = spark.createDataFrame(
        [("B", Decimal("3.00"), 3, TS), ("C", Decimal("4.00"), 4, TS),
         ("Kestrel Air", Decimal("6.00"), 6, TS)], KPI_AIRLINE_SCHEMA)
    got = {r[0]: (r[1], r[2], r[3]) for r in keyed_upsert(old, new, ["airline"]).collect()}
    assert got["A"] == (Decimal("1.00"), 1, old_ts.replace(tzinfo=None))
    assert got["B"][:2] == (Decimal("3.00"), 3) and got["C"][:2] == (Decimal("4.00"), 4)
    assert got["kestrel air"] == (Decimal("5.00"), 5, None)
    assert got["Kestrel Air"][:2] == (Decimal("6.00"), 6)
    assert len(got) == 5


def test_percent_rounds_like_python(spark):
    pairs = [(9, 10), (90004, 100000), (90006, 100000), (97, 800), (1, 3), (2, 3), (0, 0),
             (1, 8), (267, 10000), (5, 400)]
    pairs += [(random.Random(i).randint(0, 5000), 5000) for i in range(200)]
    pairs += [(p, w) for w in range(1, 400) for p in range(0, w + 1, 3)]
    pairs += [(107, 4000), (2675, 100000), (1, 200), (3, 40), (12125, 100000)]
    rnd = random.Random(2)
    for _ in range(20000):
        w = rnd.randint(1, 10 ** rnd.randint(1, 9))
        pairs.append((rnd.randint(0, w), w))
    df = spark.createDataFrame(pairs, "part long, whole long")
    got = [r[0] for r in df.select(percent_2dp(F.col("part"), F.col("whole"))).collect()]
    want = [0.0 if w == 0 else round(p / w * 100, 2) for p, w in pairs]
    assert got == want


def _staged(spark, n_bad, n_total, batch="b"):
    base = [None] * len(STAGING_SCHEMA.fields)
    names = STAGING_SCHEMA.fieldNames()
    rows = []
    for i in range(n_total):
        r = list(base)
        r[names.index("id")] = i + 1
        r[names.index("batch_id")] = batch
        r[names.index("file_name")] = "f.csv"
        r[names.index("source_row_number")] = i + 1
        rows.append(tuple(r))
    # Rows without any fare fail the required-values rule; the rest pass by
    # carrying every required value.
    good = {
        "airline": "A", "source": "X", "destination": "Y", "stopovers": "Direct",
        "class": "Economy", "seasonality": "Regular", "days_before_departure": 3,
        "departure_date_time": dt.datetime(2025, 1, 1, 10), "arrival_date_time":
        dt.datetime(2025, 1, 1, 11), "duration_hrs": Decimal("1.00"),
        "base_fare_bdt": Decimal("10.00"), "tax_surcharge_bdt": Decimal("1.00"),
        "total_fare_bdt": Decimal("11.00"),
    }
    out = []
    for i, r in enumerate(rows):
        r = list(r)
        for k, v in good.items():
            r[names.index(k)] = v
        if i < n_bad:
            r[names.index("base_fare_bdt")] = None
        out.append(tuple(r))
    return spark.createDataFrame(out, STAGING_SCHEMA)


def test_gate_boundaries(spark):
    ok = gate(batch_summary(verdict(_staged(spark, 90004, 100000, "pass")))).first()
    assert (ok["invalid_pct"], ok["gate_passed"]) == (90.0, True)
    bad = gate(batch_summary(verdict(_staged(spark, 90006, 100000, "fail")))).first()
    assert (bad["invalid_pct"], bad["gate_passed"]) == (90.01, False)
    nine = gate(batch_summary(verdict(_staged(spark, 9, 10)))).first()
    assert (nine["invalid_pct"], nine["gate_passed"]) == (90.0, True)


def _cents_mean(values):
    s = sum(values)
    return (s / len(values)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_replay_matches_step_by_step_upserts(spark):
    rnd = random.Random(7)
    routes = [("R%d" % i, "D%d" % (i % 3)) for i in range(30)]
    rows, batches = [], ["b%02d" % i for i in range(8)] + [None]
    for i in range(900):
        b = rnd.choice(batches)
        src, dst = rnd.choice(routes[: 8 + (i % 22)])
        ts = None if b is None else TS + dt.timedelta(hours=batches.index(b) * (1 if i % 5 else -1))
        rows.append((i, "A", src, dst, "%d.%02d" % (rnd.randint(1, 999), rnd.randint(0, 99)), b, ts))
    facts = _facts(spark, rows)
    start = spark.createDataFrame(
        [("Q1", "Q2", "Q1 to Q2", 5, Decimal("1.00"), TS), ("R0", "D0", "R0 to D0", 1,
                                                              Decimal("2.00"), TS)],
        KPI_ROUTE_SCHEMA)
    got = {(r[0], r[1]): (r[3], r[4], r[5]) for r in
           replay_top_route_upserts(facts, start, k=5).collect()}
    # Brute force: order batches, upsert the top 5 of each prefix.
    first = {}
    for _, _, _, _, _, b, ts in rows:
        if ts is not None:
            first[b] = min(first.get(b, ts), ts)
    order = sorted({r[5] for r in rows}, key=lambda b: (
        first.get(b) is not None, first.get(b) or TS, b is not None, b or ""))
    table = {("Q1", "Q2"): (5, Decimal("1.00"), 0), ("R0", "D0"): (1, Decimal("2.00"), 0)}
    for step, _ in enumerate(order, start=1):
        seen = set(order[:step])
        agg = {}
        for _, _, src, dst, total, b, _ in rows:
            if b in seen:
                agg.setdefault((src, dst), []).append(Decimal(total))
        ranked = sorted(agg.items(), key=lambda kv: (-len(kv[1]), kv[0][0], kv[0][1]))[:5]
        for key, vals in ranked:
            table[key] = (len(vals), _cents_mean(vals), step)
    assert got == table


def test_quantiles_and_distinct_counts_are_close(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(20000):
        src = "HOT" if i % 3 == 0 else "R%d" % (i % 7)
        rows.append((i, "A%d" % (i % 4), src, "D", "%d.00" % rnd.randint(100, 90000), "b", TS))
    facts = _facts(spark, rows)
    got = {(r[0], r[1]): r for r in kpis.route_fare_quantiles(facts).collect()}
    by_route = {}
    for _, _, src, dst, total, _, _ in rows:
        by_route.setdefault((src, dst), []).append(float(total))
    for key, vals in by_route.items():
        vals.sort()
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = vals[math.ceil(q * len(vals)) - 1]
            assert abs(got[key][col] - exact) <= 0.01 * exact
        assert got[key]["facts"] == len(vals)
    est = {r[0]: r[1] for r in kpis.approx_distinct_flights(facts).collect()}
    for a in ("A0", "A1", "A2", "A3"):
        exact = len({(r[2], r[3], dt.date(2024, 1 + r[0] % 12, 1 + r[0] % 28))
                     for r in rows if r[1] == a})
        assert abs(est[a] - exact) <= 0.05 * exact


def test_fare_state_merges_in_any_order(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["A", "B", "C "]), "X", "Y", "%d.%02d" % (rnd.randint(1, 500),
             rnd.randint(0, 99)), "b%d" % (i % 4), TS) for i in range(400)]
    facts = _facts(spark, rows)
    parts = [kpis.airline_fare_state(facts.filter(F.col("batch_id") == f"b{i}")) for i in range(4)]
    whole = kpis.finish_fare_state(kpis.airline_fare_state(facts))
    orders = [
        kpis.merge_fare_state(*parts),
        kpis.merge_fare_state(parts[3], parts[1], parts[0], parts[2]),
        kpis.merge_fare_state(kpis.merge_fare_state(parts[0], parts[2]),
                              kpis.merge_fare_state(parts[3], parts[1])),
    ]
    want = sorted(map(tuple, whole.collect()))
    for merged in orders:
        assert sorted(map(tuple, kpis.finish_fare_state(merged).collect())) == want
