"""Operators and approximate queries with no SQL form, checked against brute force on built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from almanac.operators.profile import profile_columns
from almanac.operators.ranking import global_rank
from almanac.operators.sessions import sessionize
from almanac.plans import names, rentals
from almanac.sources.tables import GAMES_SCHEMA, read_table


def _brute_rank(values, method, weights=None):
    weights = weights or [1] * len(values)
    present = [(v, w) for v, w in zip(values, weights) if v is not None]
    total = sum(w for _, w in present)
    out = []
    for v in values:
        if v is None:
            out.append(1 + (total if method != "dense" else len({x for x, _ in present})))
        elif method == "dense":
            out.append(1 + len({x for x, _ in present if x > v}))
        else:
            out.append(1 + sum(w for x, w in present if x > v))
    return out


def test_global_rank_matches_brute_force(spark):
    rng = random.Random(7)
    values = [rng.choice([None, *range(40)]) for _ in range(400)] + [5] * 60  # ties and a hot value
    weights = [rng.randint(1, 4) for _ in values]
    df = spark.createDataFrame(
        [(i, v, w) for i, (v, w) in enumerate(zip(values, weights))], "id long, v long, w long"
    )
    for method in ("rank", "dense", "weighted"):
        kw = {"weight": "w"} if method == "weighted" else {}
        got = dict(
            global_rank(df, "v", "r", method=method, buckets=8, **kw).select("id", "r").collect()
        )
        want = _brute_rank(values, method, weights if method == "weighted" else None)
        if method == "dense":
            # nulls rank after every distinct non-null value
            want = [w if v is not None else 1 + len({x for x in values if x is not None}) for v, w in zip(values, want)]
        assert [got[i] for i in range(len(values))] == want, method


def _brute_sessions(events, gap):
    out = []
    by = {}
    for e, t in events:
        if t is not None:
            by.setdefault(e, []).append(t)
    for e, ts in by.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((e, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((e, start, prev, n))
    return sorted(out)


def test_sessionize_matches_brute_force(spark):
    base = dt.datetime(2005, 7, 1, 22, 0, 0)
    rng = random.Random(3)
    events = []
    for entity in range(6):
        t = base
        for _ in range(40):
            t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 90, 600]))
            events.append((entity, t))
    # a chain of short gaps that crosses several midnights, and events with no time
    t = dt.datetime(2005, 7, 1, 23, 50)
    for _ in range(200):
        events.append((99, t))
        t += dt.timedelta(minutes=20)
    events += [(7, None), (7, base), (7, base)]  # repeated event at the same instant
    df = spark.createDataFrame(events, "e long, t timestamp_ntz")
    got = sorted(
        (r.e, r.session_start, r.session_end, r.events) for r in sessionize(df, "e", "t", 1800).collect()
    )
    assert got == _brute_sessions(events, dt.timedelta(minutes=30))


def test_total_quantiles_within_rank_error(spark):
    rng = random.Random(11)
    rows = [(f"n{i}", rng.choice("FM"), 2000, rng.randint(5, 5000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string, gender string, year int, count long")
    got = {r.q: r.value for r in names.total_quantiles(df, accuracy=1000).collect()}
    totals = sorted(c for *_, c in rows)
    n = len(totals)
    for q, v in got.items():
        below = sum(1 for x in totals if x < v)
        at_most = sum(1 for x in totals if x <= v)
        target = q * n
        # the returned value's rank range must come within the sketch's error of q * n
        assert below - n / 1000 - 1 <= target <= at_most + n / 1000 + 1, (q, v)


def test_payment_amount_quantiles_within_rank_error(spark):
    rng = random.Random(5)
    amounts = [round(rng.uniform(0, 12), 2) for _ in range(2000)]
    df = spark.createDataFrame([(float(a),) for a in amounts], "amount double").select(
        F.col("amount").cast("decimal(10,2)").alias("amount")
    )
    got = {r.q: float(r.value) for r in rentals.payment_amount_quantiles(df, accuracy=1000).collect()}
    ordered = sorted(amounts)
    n = len(ordered)
    for q, v in got.items():
        below = sum(1 for x in ordered if x < v - 1e-9)
        at_most = sum(1 for x in ordered if x <= v + 1e-9)
        assert below - n / 1000 - 1 <= q * n <= at_most + n / 1000 + 1, (q, v)


def test_monthly_customers_approx_within_relative_error(spark):
    rows = []
    for month, customers in ((1, 5000), (2, 12000), (3, 1)):
        for c in range(customers):
            t = dt.datetime(2005, month, 1 + c % 27, 10, 0)
            rows.append((c, t))
            if c % 7 == 0:
                rows.append((c, t))  # repeated rental of the same customer
    df = spark.createDataFrame(rows, "customer_id long, rental_date timestamp_ntz")
    got = {r.year_month: r.customers for r in rentals.monthly_customers_approx(df).collect()}
    exact = {"2005-01": 5000, "2005-02": 12000, "2005-03": 1}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(1, 0.04 * v), (k, got[k])


def test_heavy_hitters_against_exact_counts(spark):
    rentals_rows = [(i, 1 if i < 60 else 2 if i < 70 else 100 + i) for i in range(300)]
    inv = [(iid, iid if iid < 3 else iid) for iid in range(500)]
    r = spark.createDataFrame(rentals_rows, "rental_id long, inventory_id long")
    i = spark.createDataFrame(inv, "inventory_id long, film_id long")
    got = {row.film_id: row.rentals for row in rentals.films_heavy_hitters(r, i, share=0.02).collect()}
    counts = {}
    for _, iid in rentals_rows:
        counts[iid] = counts.get(iid, 0) + 1
    want = {f: c for f, c in counts.items() if c >= 0.02 * len(rentals_rows)}
    assert got == want


def test_approximate_profile_keeps_exact_nulls_and_extremes(spark):
    rows = [(i % 997 if i % 13 else None, f"s{i % 50}") for i in range(6000)]
    df = spark.createDataFrame(rows, "a long, b string")
    exact = {r.column_name: r for r in profile_columns(df).collect()}
    approx = {r.column_name: r for r in profile_columns(df, approx_distinct_rsd=0.01).collect()}
    for col in ("a", "b"):
        assert approx[col].missing_values == exact[col].missing_values
        assert (approx[col].min_value, approx[col].max_value) == (exact[col].min_value, exact[col].max_value)
        assert abs(approx[col].distinct_values - exact[col].distinct_values) <= 0.04 * exact[col].distinct_values


def test_schema_of_games_reader_is_typed(spark, sf0001):
    df = read_table(spark, sf0001, "game_sales", GAMES_SCHEMA)
    assert isinstance(df.schema["total_shipped"].dataType, (T.DoubleType, T.DecimalType, T.FloatType))
