"""Added analyses on hand-built rows with boundary cases: fees, balances, momentum, share shifts, developers, ratings, availability."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from almanac.plans import games, names, rentals


def test_late_fees_count_calendar_days_beyond_duration(spark):
    t = dt.datetime(2005, 6, 1, 23, 59)
    rows = [
        (1, t, 10, 5, t + dt.timedelta(days=3, minutes=2)),  # four calendar days on a three-day film
        (2, t, 10, 5, t + dt.timedelta(days=3)),  # three calendar days: not late
        (3, t, 11, 5, dt.datetime(2005, 7, 2, 8, 0)),  # returned in July, 31 days on a one-day film
        (4, t, 11, 6, None),  # not returned yet: owes nothing
        (5, t, 99, 6, t + dt.timedelta(days=30)),  # unknown copy: dropped
    ]
    r = spark.createDataFrame(
        rows, "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, return_date timestamp_ntz"
    )
    inv = spark.createDataFrame([(10, 100), (11, 101)], "inventory_id long, film_id long")
    film = spark.createDataFrame([(100, 3), (101, 1)], "film_id long, rental_duration int")
    got = sorted(tuple(x) for x in rentals.late_fees(r, inv, film, fee_per_day=1.5).collect())
    assert got == [(5, "2005-06", 1, 1, Decimal("1.50")), (5, "2005-07", 1, 30, Decimal("45.00"))]


def test_momentum_counts_missing_periods_as_zero_and_breaks_ties_by_name(spark):
    rows = []
    for year in range(2005, 2015):
        rows.append((len(rows), "Ava", year, "F", 10 if year > 2009 else 1))
        rows.append((len(rows), "Bea", year, "F", 10 if year > 2009 else 1))  # ties with Ava
    rows.append((len(rows), "Cat", 2012, "F", 3))  # absent from the prior period
    rows.append((len(rows), "Old", 1990, "F", 1000))  # outside both periods
    rows.append((len(rows), "Max", 2014, "M", 7))
    rows.append((len(rows), "Max", 2014, None, 7))  # no sex: ignored
    df = spark.createDataFrame(rows, "id long, name string, year int, gender string, count long")
    got = sorted(tuple(x) for x in names.popularity_momentum(df, years=5, k=2).collect())
    assert got == [
        ("F", 1, "Ava", 50, 5, 45),
        ("F", 2, "Bea", 50, 5, 45),
        ("M", 1, "Max", 7, 0, 7),
    ]


def test_developer_track_record_edges(spark):
    rows = [
        # rank, name, platform, publisher, developer, critic, user, units, year
        (1, "A", "PC", "P", "Dev1", 9.0, None, 2.0, 2000),
        (2, "B", "PC", "P", "Dev2", 7.0, None, 1.0, 2000),  # year mean is 8.0
        (3, "C", "PC", "P", "Dev1", None, None, 0.5, 2000),  # no critic score: not judged
        (4, "D", "PC", "P", "Dev1", 6.0, None, 0.5, None),  # no year: not judged
        (5, "E", "PC", "P", None, 10.0, None, 9.0, 2001),  # no developer: left out
        (6, "F", "PC", "P", "Dev3", None, None, 0.1, 2001),  # never judged: null share
    ]
    df = spark.createDataFrame(
        rows,
        "rank long, name string, platform string, publisher string, developer string, "
        "critic_score double, user_score double, total_shipped double, year int",
    )
    got = {r.developer: tuple(r)[1:] for r in games.developer_track_record(df).collect()}
    assert got == {
        "Dev1": (3, 3.0, 7.5, 1.0),
        "Dev2": (1, 1.0, 7.0, 0.0),
        "Dev3": (1, 0.1, None, None),
    }


def test_rating_mix_shares_and_list_price_revenue(spark):
    t = dt.datetime(2005, 6, 3, 10, 0)
    r = spark.createDataFrame(
        [(1, t, 10), (2, t, 10), (3, t, 11), (4, dt.datetime(2005, 7, 1, 0, 0), 11), (5, t, 99)],
        "rental_id long, rental_date timestamp_ntz, inventory_id long",
    )
    inv = spark.createDataFrame([(10, 100), (11, 101)], "inventory_id long, film_id long")
    film = spark.createDataFrame(
        [(100, "PG", Decimal("0.99")), (101, "R", Decimal("4.99"))], "film_id long, rating string, rental_rate decimal(4,2)"
    )
    got = sorted(tuple(x) for x in rentals.film_rating_mix(r, inv, film).collect())
    assert got == [
        ("2005-06", "PG", 2, Decimal("1.98"), 2 * 100.0 / 3),
        ("2005-06", "R", 1, Decimal("4.99"), 100.0 / 3),
        ("2005-07", "R", 1, Decimal("4.99"), 100.0),
    ]


def test_sex_share_shift_needs_both_periods_and_a_large_move(spark):
    rows = []
    for year in range(1995, 2015):
        recent = year > 2004
        rows.append((len(rows), "Flip", year, "F", 9 if recent else 1))
        rows.append((len(rows), "Flip", year, "M", 1 if recent else 9))  # share 0.1 -> 0.9
        rows.append((len(rows), "Calm", year, "F", 5))
        rows.append((len(rows), "Calm", year, "M", 5))
    rows.append((len(rows), "New", 2010, "F", 4))  # no births in the prior period
    rows.append((len(rows), "Flip", 1950, "M", 10_000))  # outside both periods
    df = spark.createDataFrame(rows, "id long, name string, year int, gender string, count long")
    got = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in names.sex_share_shift(df).collect()]
    assert got == [("Flip", 0.1, 0.9, 0.8)]


def test_store_film_availability_counts_loans_at_day_end(spark):
    d = dt.datetime

    r = spark.createDataFrame(
        [
            (1, d(2005, 6, 1, 10), 10, d(2005, 6, 3, 9)),  # out from the 1st, back on the 3rd
            (2, d(2005, 6, 1, 12), 11, d(2005, 6, 1, 18)),  # back the same day: net zero on the 1st
            (3, d(2005, 6, 2, 8), 11, None),  # never returned
            (4, d(2005, 6, 2, 9), 12, d(2005, 6, 1, 9)),  # return stamped before the rental: ends that day
            (5, d(2005, 6, 2, 9), 99, None),  # unknown copy: dropped
        ],
        "rental_id long, rental_date timestamp_ntz, inventory_id long, return_date timestamp_ntz",
    )
    inv = spark.createDataFrame([(10, 1, 100), (11, 1, 100), (12, 2, 100)], "inventory_id long, store_id long, film_id long")
    got = sorted(tuple(x) for x in rentals.store_film_availability(r, inv).collect())
    assert got == [
        (1, 100, dt.date(2005, 6, 1), 1, 2, 1),
        (1, 100, dt.date(2005, 6, 2), 2, 2, 0),
        (1, 100, dt.date(2005, 6, 3), 1, 2, 1),
        (2, 100, dt.date(2005, 6, 2), 0, 1, 1),
    ]


def test_customer_balance_sets_payments_against_rates_and_late_fees(spark):
    t = dt.datetime(2005, 6, 1, 23, 59)
    day = dt.timedelta(days=1)
    r = spark.createDataFrame(
        [
            (1, t, 10, 5, t + 3 * day + dt.timedelta(minutes=2)),  # four calendar days on a three-day film: one late day
            (2, t + day, 11, 5, None),  # still open: rate due, no late fee yet
            (3, t + 2 * day, 99, 5, t + 10 * day),  # unknown copy: counted, costs nothing
            (4, t + 5 * day, 11, 5, t),  # return stamped before the rental: not late
            (5, t, 10, 7, t + day),  # on time, never paid
            (6, t, 10, None, t + 20 * day),  # no customer: left out
        ],
        "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, return_date timestamp_ntz",
    )
    p = spark.createDataFrame(
        [
            (1, 5, 1, Decimal("2.99")),
            (2, 5, 1, Decimal("1.00")),  # late fee paid on its own
            (3, 5, None, Decimal("-0.50")),  # manual adjustment naming no rental
            (4, 6, None, Decimal("4.99")),  # a customer with payments only
            (5, None, 5, Decimal("9.99")),  # no customer: left out
        ],
        "payment_id long, customer_id long, rental_id long, amount decimal(10,2)",
    )
    inv = spark.createDataFrame([(10, 100), (11, 101)], "inventory_id long, film_id long")
    film = spark.createDataFrame(
        [(100, 3, Decimal("2.99")), (101, 1, Decimal("0.99"))], "film_id long, rental_duration int, rental_rate decimal(4,2)"
    )
    got = sorted(tuple(x) for x in rentals.customer_balance(r, p, inv, film, fee_per_day=1.5).collect())
    assert got == [
        (5, 4, t + 5 * day, Decimal("4.97"), Decimal("1.50"), Decimal("3.49"), Decimal("-2.98")),
        (6, 0, None, Decimal("0.00"), Decimal("0.00"), Decimal("4.99"), Decimal("4.99")),
        (7, 1, t, Decimal("2.99"), Decimal("0.00"), Decimal("0.00"), Decimal("-2.99")),
    ]
