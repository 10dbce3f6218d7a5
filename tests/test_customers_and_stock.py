"""Survival, baskets, suggestions, transfers and forecasts on small built tables and withheld weeks."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from almanac.operators.numbering import number_keys
from almanac.plans.loyalty import customer_survival, film_baskets, recommend_films
from almanac.plans.markets import repair_sales, sales_cube
from almanac.plans.stock import forecast_demand, loan_conflicts, stock_transfers, weekly_demand
from almanac.sources.tables import current_rentals

START = dt.datetime(2022, 1, 3)
RENTAL = "rental_id long, customer_id long, inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz"


def rented(spark, rows: list[tuple[int, int, float]]):
    """Rentals from (customer, copy, days after the start)."""
    full = [(i, c, copy, START + dt.timedelta(days=days), None) for i, (c, copy, days) in enumerate(rows)]
    return spark.createDataFrame(full, RENTAL)


def test_survival_counts_current_customers_until_their_last_rental(spark):
    rows = [(1, 1, 0), (1, 1, 10.9), (2, 1, 0), (2, 1, 10), (3, 1, 0), (3, 1, 30), (4, 1, 5), (5, 1, 170), (5, 1, 200), (6, 1, 0), (6, 1, 20), (7, 1, 19.99)]
    got = [tuple(r) for r in customer_survival(rented(spark, rows)).orderBy("days").collect()]
    # The latest rental is on day 200: whoever last rented before day 20 is lost.
    assert [g[:3] for g in got] == [(0, 7, 2), (10, 5, 2)]
    assert [g[3] for g in got] == pytest.approx([5 / 7, 5 / 7 * 3 / 5])
    assert customer_survival(rented(spark, [])).count() == 0


def test_suggestions_stay_within_a_group_and_are_new(spark):
    rnd = random.Random(5)
    rows, owned = [], defaultdict(set)
    for customer in range(200):
        group = customer % 4
        for _ in range(12):
            film = group * 40 + rnd.randrange(40)
            owned[customer].add(film)
            rows.append((customer, film, rnd.random() * 100))
    rows += [(999, film, 1) for film in range(155)]  # an account that knows nearly every film
    inventory = spark.range(161).select(F.col("id").alias("inventory_id"), F.col("id").alias("film_id"))
    got = recommend_films(rented(spark, rows), inventory).collect()
    lists = defaultdict(list)
    for r in sorted(got, key=lambda r: r.position):
        lists[r.customer_id].append(r)
    assert all([r.position for r in rows] == list(range(1, len(rows) + 1)) for rows in lists.values())
    assert all(a.score >= b.score for rows in lists.values() for a, b in zip(rows, rows[1:]))
    assert len(lists[999]) == 6 and {r.film_id for r in lists[999]} == set(range(155, 161))
    assert all(len(lists[c]) == 10 and not owned[c] & {r.film_id for r in lists[c]} for c in owned)
    own = [r.film_id // 40 == c % 4 for c in owned for r in lists[c]]
    assert sum(own) / len(own) > 0.9
    assert recommend_films(rented(spark, []), inventory).count() == 0


def test_suggestions_find_as_many_last_rentals_as_the_most_rented_films(spark, data_root):
    base = data_root / "sf0.1"
    inventory = spark.read.parquet(str(base / "inventory.parquet"))
    rentals = current_rentals(spark.read.parquet(str(base / "rental.parquet"))).join(inventory.select("inventory_id"), "inventory_id", "left_semi")
    last = rentals.groupBy("customer_id").agg(F.max_by("rental_id", F.struct("rental_date", "rental_id")).alias("rental_id"))
    films = inventory.select("inventory_id", "film_id")
    withheld = {r.customer_id: r.film_id for r in rentals.join(last.select("rental_id"), "rental_id").join(films, "inventory_id").collect()}
    rest = rentals.join(last.select("rental_id"), "rental_id", "left_anti")
    owned = defaultdict(set)
    for r in rest.join(films, "inventory_id").select("customer_id", "film_id").distinct().collect():
        owned[r.customer_id].add(r.film_id)
    popular = [f for f, _ in Counter(f for known in owned.values() for f in known).most_common()]
    suggested = defaultdict(set)
    for r in recommend_films(rest, inventory).collect():
        suggested[r.customer_id].add(r.film_id)
    new = [c for c, film in withheld.items() if film not in owned[c] and owned[c]]
    found = sum(withheld[c] in suggested[c] for c in new)
    plain = 0
    for c in new:
        unknown = (f for f in popular if f not in owned[c])
        plain += withheld[c] in {next(unknown, None) for _ in range(10)}
    assert len(new) > 1000 and found >= 0.9 * plain


def test_forecast_beats_last_year_on_withheld_weeks(spark, data_root):
    tables = {t: spark.read.parquet(str(data_root / "sf0.1" / f"{t}.parquet")) for t in ("rental", "inventory", "film_category", "category")}
    demand = weekly_demand(current_rentals(tables.pop("rental")), **tables).collect()
    running = max(r.week_start for r in demand)
    start = running - dt.timedelta(weeks=13)
    rows = spark.createDataFrame(demand)
    forecast = forecast_demand(rows, spark.createDataFrame([(start,)], "start date")).collect()
    sold = {(r.week_start, r.store_id, r.category_name): r.rentals for r in demand}
    parts = [r for r in forecast if r.store_id is not None and r.category_name is not None]
    year = dt.timedelta(weeks=52)
    error = sum(abs(r.rentals - sold.get((r.week_start, r.store_id, r.category_name), 0)) for r in parts)
    plain = sum(
        abs(sold.get((r.week_start - year, r.store_id, r.category_name), 0) - sold.get((r.week_start, r.store_id, r.category_name), 0)) for r in parts
    )
    assert error < 0.9 * plain and len({r.week_start for r in parts}) == 13 and min(r.week_start for r in parts) == start
    for total in (r for r in forecast if r.store_id is None or r.category_name is None):
        of = [r.rentals for r in parts if r.week_start == total.week_start and total.store_id in (None, r.store_id) and total.category_name in (None, r.category_name)]
        assert total.rentals == pytest.approx(sum(of))


def test_forecast_without_a_past_year_repeats_the_recent_mean(spark):
    rows = spark.createDataFrame([(START.date() - dt.timedelta(weeks=w), 1, "Drama", 26) for w in (1, 2)], "week_start date, store_id long, category_name string, rentals long")
    start = spark.createDataFrame([(START.date(),)], "start date")
    got = forecast_demand(rows, start).collect()
    assert len(got) == 13 * 4 and {r.rentals for r in got} == {4.0}
    assert forecast_demand(rows.where("false"), start).count() == 0


def test_transfers_follow_demand_and_keep_all_copies(spark):
    inventory = spark.createDataFrame([(i, 1, 1) for i in range(5)] + [(9, 2, 3)], "inventory_id long, film_id long, store_id long")
    renter = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "customer_id long, store_id long")
    rows = [(2, 0, 400), (3, 1, 400), (1, 2, 400), (1, 2, 1), (8, 2, 400), (2, 99, 400)]  # one is over a year old, two are unknown
    got = sorted(tuple(r) for r in stock_transfers(rented(spark, rows), inventory, renter).collect())
    assert got == [(1, 1, 5, 1, 2, -3), (1, 2, 0, 1, 2, 2), (1, 3, 0, 1, 1, 1), (2, 3, 1, 0, 1, 0)]


def test_loan_conflicts_need_a_next_rental(spark):
    day = lambda n: START + dt.timedelta(days=n)
    rows = [(1, 1, 7, day(0), day(3)), (2, 1, 7, day(3), day(9)), (3, 1, 7, day(8), None), (4, 1, 7, day(12), None), (5, 1, 8, day(0), None)]
    got = {(r.rental_id, r.next_rental_id, r.reason) for r in loan_conflicts(spark.createDataFrame(rows, RENTAL)).collect()}
    assert got == {(2, 3, "overlap"), (3, 4, "no_return")}


def test_market_figures(spark):
    schema = "id long, name string, platform string, publisher string, year int, market string, units double"
    rows = [(1, "A", "PC", None, None, "EU", 0.1), (2, "A", "PC", None, None, "JP", None), (3, "B", "PC", "P", 2000, "EU", None),
            (4, "B", "PC", "P", 2000, "JP", None), (5, "C", "PC", "P", 2000, "EU", 0.2), (6, "D", "PC", "P", 2000, "EU", None)]
    sales = spark.createDataFrame(rows, schema)
    games = spark.createDataFrame(
        [("A", "PC", None, None, 0.3), ("A", "PC", None, None, 0.3), ("B", "PC", "P", 2000, 1.0), ("C", "PC", "P", 2000, 0.2)],
        "name string, platform string, publisher string, year int, total_shipped double",
    )
    got = {r.id: (r.units, r.filled, r.adds_up) for r in repair_sales(sales, games).collect()}
    assert got == {1: (0.1, False, True), 2: (0.2, True, True), 3: (None, False, False), 4: (None, False, False), 5: (0.2, False, True), 6: (None, False, None)}
    cube = {tuple(r)[:6]: tuple(r)[6:] for r in sales_cube(sales).collect()}
    assert cube[None, None, None, True, True, True] == (6, 0.3)
    assert cube[None, None, None, True, True, False] == (2, 0.1) and cube["EU", None, "P", False, True, False] == (3, 0.2)
    assert sales_cube(sales.where("false")).count() == 0


def test_numbers_have_no_gaps(spark):
    keys = [f"k{i}" for i in range(3000)] + ["k1", None]
    got = number_keys(spark.createDataFrame([(k,) for k in keys], "k string"), "k", "n").collect()
    assert sorted(r.n for r in got) == list(range(3001)) and {r.k for r in got} == set(keys)
