"""Hand-made inputs with hand-computed answers for the analyses' corner cases.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from almanac.operators.distribution import equal_width_histogram
from almanac.operators.profile import profile_columns
from almanac.plans import games, names, rentals

NAMES = "id bigint, name string, year int, gender string, count bigint"
GAMES = (
    "rank bigint, name string, platform string, publisher string, developer string, "
    "critic_score double, user_score double, total_shipped double, year int"
)
RENTAL = "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint"
PAYMENT = "payment_id bigint, customer_id bigint, staff_id bigint, amount decimal(10,2), payment_date timestamp_ntz, rental_id bigint"
RENTER = "customer_id bigint, first_name string, last_name string"


def ts(*a):
    return dt.datetime(*a)


def test_profile_counts_and_text(spark):
    df = spark.createDataFrame([(2, None), (10, None), (None, None)], "a int, b string")
    rows = {r.column_name: r for r in profile_columns(df).collect()}
    assert (rows["a"].missing_values, rows["a"].distinct_values, rows["a"].min_value, rows["a"].max_value) == (1, 2, "2", "10")
    assert (rows["b"].missing_values, rows["b"].distinct_values, rows["b"].min_value, rows["b"].max_value) == (3, 0, None, None)
    pct = {r.column_name: r.missing_pct for r in profile_columns(df, missing_pct=True).collect()}
    assert pct["a"] == 33.33


def test_profile_text_forms(spark):
    df = spark.createDataFrame(
        [(Decimal("1.50"), ts(2020, 1, 2, 3, 4, 5), True, 0.1, ["x"])],
        "d decimal(4,2), t timestamp_ntz, b boolean, x double, arr array<string>",
    )
    rows = {r.column_name: r for r in profile_columns(df).collect()}
    assert rows["d"].min_value == "1.50"
    assert rows["t"].max_value == "2020-01-02 03:04:05"
    assert rows["b"].min_value == "true"
    assert rows["x"].min_value == "0.1"
    assert rows["arr"].min_value is None


def test_persistence_and_zero_base(spark):
    rows = [
        (1, "A", 1880, "F", 0), (2, "A", 1881, "F", 10),
        (3, "B", 1880, "F", 5),
        (4, "C", 1880, "M", 4), (5, "C", 1881, "M", 4),
    ]
    out = names.persistent_trend(spark.createDataFrame(rows, NAMES), early=(1880, 1880), late=(1881, 1881))
    got = {(r.name, r.gender): (r.trend_ratio, r.trend_status) for r in out.collect()}
    assert got == {("A", "F"): (None, "➖ Stable"), ("C", "M"): (1.0, "➖ Stable")}


def test_rare_totals_bound_is_strict(spark):
    rows = [(1, "A", 2000, "F", 499), (2, "B", 2000, "F", 500), (3, "C", 2000, None, None)]
    out = names.rare_totals(spark.createDataFrame(rows, NAMES)).collect()
    assert [(r.name, r.total_count) for r in out] == [("A", 499)]


def test_histogram_last_bin_holds_the_maximum(spark):
    df = spark.createDataFrame([(0,), (5,), (10,)], "v int")
    out = equal_width_histogram(df, "v", bins=2).orderBy("bin").collect()
    assert [(r.bin, r.lower, r.upper, r.frequency) for r in out] == [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]


def test_histogram_constant_values_and_empty_input(spark):
    one = equal_width_histogram(spark.createDataFrame([(7,), (7,)], "v int"), "v", bins=2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r.frequency) for r in one] == [(6.5, 7.0, 0), (7.0, 7.5, 2)]
    empty = equal_width_histogram(spark.createDataFrame([], "v int"), "v", bins=2)
    assert empty.count() == 0


def test_tier_edges(spark):
    rows = [(i, f"N{i}", 2000, "F", t) for i, t in enumerate([10, 20, 30, 40, 50])]
    out = {r.total_count: r.popularity_type for r in names.popularity_tiers(spark.createDataFrame(rows, NAMES)).collect()}
    assert out == {10: "Trendy", 20: "Trendy", 30: "Semi-trendy", 40: "Semi-classic", 50: "Classic"}


def test_rank_is_global_then_filtered(spark):
    rows = [(1, "A", 2000, "M", 100), (2, "B", 2000, "F", 90), (3, "C", 2000, "M", 80), (4, "D", 2000, "F", 70)]
    out = names.top_with_global_rank(spark.createDataFrame(rows, NAMES)).collect()
    assert [(r.name, r.rank_name) for r in out] == [("B", 2), ("D", 4)]


def test_suffix_ignores_ascii_case_only(spark):
    rows = [(1, "Ana", 2014, "F", 9), (2, "EVA", 2014, "F", 8), (3, "Zoe", 2014, "F", 7), (4, "Ana ", 2014, "F", 6)]
    out = names.top_by_suffix(spark.createDataFrame(rows, NAMES)).collect()
    assert [r.name for r in out] == ["Ana", "EVA"]


def test_tied_leader_takes_smallest_name(spark):
    rows = [(1, "Bob", 2000, "M", 5), (2, "Al", 2000, "M", 5), (3, "Cy", 2000, "M", None)]
    out = names.yearly_leader(spark.createDataFrame(rows, NAMES)).collect()
    assert [(r.name, r["count"]) for r in out] == [("Al", 5)]


def test_repeated_platform_counts_rows(spark):
    rows = [(1, "G", "P", "X", "D", 5.0, None, 1.0, 2000), (2, "G", "P", "X", "D", 7.0, None, 2.0, 2001)]
    out = games.best_sellers(spark.createDataFrame(rows, GAMES)).collect()
    assert (out[0].nbr_platforms, out[0].first_year, out[0].min_critic_score) == (2, 2000, 5.0)


def test_tied_leaders_multiply_rows(spark):
    rows = [(1, "T1", "P1", "A", "D", None, None, 1.0, 2000), (2, "T2", "P2", "B", "D", None, None, 1.0, 2000)]
    out = games.yearly_leaders(spark.createDataFrame(rows, GAMES)).collect()
    assert len(out) == 4
    assert {(r.publisher1, r.publisher2) for r in out} == {("B", None)}


def test_yearly_stats_rounds_half_away_from_zero(spark):
    rows = [(1, "G", "P", "X", "D", 1.0, None, 1.0, 2000), (2, "H", "P", "X", "D", 1.1, None, 1.0, 2000),
            (3, "I", "P", "X", "D", 1.0, None, 1.0, 2000), (4, "J", "P", "X", "D", 1.1, None, 1.0, 2000)]
    # mean 1.05 exactly: halves go away from zero, so 1.05 (not 1.0 or 1.04)
    out = games.yearly_stats(spark.createDataFrame(rows, GAMES)).collect()
    assert out[0].avg_critic_score == 1.05 and out[0].avg_user_score is None


def test_namesakes_merge(spark):
    renter = spark.createDataFrame([(1, "ANN", "LEE"), (2, "ANN", "LEE")], RENTER)
    r = [(i, ts(2020, 1, 2 + i), 1, 1 if i < 2 else 2) for i in range(5)]
    out = rentals.monthly_customer_rank(spark.createDataFrame(r, RENTAL), renter).collect()
    assert [(r.customer_name, r.total_rentals, r.total_rentals_in_month) for r in out] == [("ANN LEE", 5, 5)]


def test_weighted_category_mean(spark):
    r = spark.createDataFrame([(i, ts(2020, 1, 1), 1 if i < 3 else 2, 1) for i in range(4)], RENTAL)
    inv = spark.createDataFrame([(1, 10), (2, 20)], "inventory_id bigint, film_id bigint")
    film = spark.createDataFrame([(10, Decimal("1.00")), (20, Decimal("5.00"))], "film_id bigint, rental_rate decimal(4,2)")
    fc = spark.createDataFrame([(10, 1), (20, 1)], "film_id bigint, category_id bigint")
    cat = spark.createDataFrame([(1, "Drama")], "category_id bigint, name string")
    out = rentals.category_revenue(r, inv, film, fc, cat).collect()[0]
    assert (out.total_rentals_category, out.total_revenue, out.average_revenue_per_rental) == (4, Decimal("8.00"), 2.0)


def test_month_gap_change_and_running_total(spark):
    staff = spark.createDataFrame([(1, "S", "T")], "staff_id bigint, first_name string, last_name string")
    pays = [(1, Decimal("100.00"), ts(2020, 1, 5)), (2, Decimal("150.00"), ts(2020, 3, 5)),
            (3, Decimal("0.00"), ts(2020, 4, 5)), (4, Decimal("20.00"), ts(2020, 5, 5)), (5, Decimal("9.00"), None)]
    p = spark.createDataFrame([(i, 1, 1, a, d, None) for i, a, d in pays], PAYMENT)
    out = rentals.staff_performance(p, staff).orderBy("year_month_payment").collect()
    assert [r.revenue_change_pct for r in out] == [None, 50.0, -100.0, None]
    assert [r.cumulative_revenue for r in out] == [Decimal(x) for x in ["100.00", "250.00", "250.00", "270.00"]]


def test_weighted_rank_and_tiers(spark):
    counts = {1: 5, 2: 3, 3: 3, 4: 1, 5: 19, 6: 20, 7: 40, 8: 41}
    r, k = [], 0
    for cust, n in counts.items():
        for _ in range(n):
            k += 1
            r.append((k, ts(2020, 1, 1) + dt.timedelta(hours=k), 1, cust))
    renter = spark.createDataFrame([(c, f"F{c}", "L") for c in counts], RENTER)
    out = {r.customer_name: r for r in rentals.customer_loyalty(spark.createDataFrame(r, RENTAL), renter).collect()}
    ranks = {n: out[f"F{c} L"].rank_by_rentals for c, n in counts.items()}
    bigger = sorted(counts.values(), reverse=True)
    for n, rank in ranks.items():
        assert rank == 1 + sum(v for v in bigger if v > n)
    tiers = {counts[c]: out[f"F{c} L"].loyalty_category for c in (5, 6, 7, 8)}
    assert tiers == {19: "Occasionnel", 20: "Régulier", 40: "Régulier", 41: "VIP"}


def test_short_month_counts_zero_whole_months(spark):
    r = spark.createDataFrame([(1, ts(2021, 1, 31), 1, 1), (2, ts(2021, 2, 28), 1, 1)], RENTAL)
    renter = spark.createDataFrame([(1, "A", "B")], RENTER)
    out = rentals.customer_loyalty(r, renter).collect()[0]
    assert out.avg_rentals_per_month == 2.0


def test_customer_value_closed_form(spark):
    r = spark.createDataFrame([(1, ts(2020, 1, 1), 1, 1), (2, ts(2020, 2, 1), 1, 1)], RENTAL)
    p = spark.createDataFrame(
        [(1, 1, 1, Decimal("1.00"), ts(2020, 7, 1), None), (2, 1, 1, Decimal("2.00"), ts(2020, 4, 1), None),
         (3, 1, 1, Decimal("3.00"), ts(2020, 1, 1), None)],
        PAYMENT,
    )
    renter = spark.createDataFrame([(1, "A", "B"), (2, "NO", "FACTS")], RENTER)
    out = rentals.customer_value(r, p, renter).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.total_rentals, row.total_payments, row.avg_payment_per_rental) == (6, Decimal("12.00"), 2.0)
    # T = Jul 1: recent is [Apr 1, Jul 1] (2 + 1 paid), prior is [Jan 1, Apr 1) (3 paid); each times 2 rentals
    assert (row.last_3_months_payments, row.last_last_3_months_payments) == (Decimal("6.00"), Decimal("6.00"))
    assert row.payment_growth_pct == 0.0


def test_value_tier_edges(spark):
    r = spark.createDataFrame([(1, ts(2020, 1, 1), 1, 1), (2, ts(2020, 1, 1), 1, 2)], RENTAL)
    p = spark.createDataFrame(
        [(1, 1, 1, Decimal("3000.00"), ts(2020, 1, 1), None), (2, 2, 1, Decimal("4000.00"), ts(2020, 1, 1), None)],
        PAYMENT,
    )
    renter = spark.createDataFrame([(1, "A", "B"), (2, "C", "D")], RENTER)
    got = {r.customer_name: r.customer_category for r in rentals.customer_value(r, p, renter).collect()}
    assert got == {"A B": "Occasionnel", "C D": "Régulier"}


def test_recency_cap(spark):
    t = ts(2024, 12, 15)
    dates = [t, ts(2024, 7, 15), ts(2024, 6, 15), ts(2022, 6, 15), None]
    p = spark.createDataFrame([(i, 1, 1, Decimal("1.00"), d, None) for i, d in enumerate(dates)], PAYMENT)
    got = sorted((r.periods is None, r.periods, r.payment_count) for r in rentals.payment_recency(p).collect())
    assert [(b, c) for _, b, c in got] == [(1, 1), (6, 1), (7, 2), (None, 1)]


def test_band_edges_and_missing_cast(spark):
    base = ts(2020, 1, 1, 12)
    r = spark.createDataFrame([(1, base, 1, 1)], RENTAL)
    offsets = [-1, 0, 86400, 86401]
    p = spark.createDataFrame(
        [(i, 1, 1, Decimal("1.00"), base + dt.timedelta(seconds=s), None) for i, s in enumerate(offsets)], PAYMENT
    )
    inv = spark.createDataFrame([(1, 10)], "inventory_id bigint, film_id bigint")
    film = spark.createDataFrame([(10, "F", Decimal("10.00"))], "film_id bigint, title string, replacement_cost decimal(5,2)")
    actor = spark.createDataFrame([], "actor_id bigint, first_name string, last_name string")
    fa = spark.createDataFrame([], "actor_id bigint, film_id bigint")
    out = rentals.film_profitability(r, p, inv, film, actor, fa).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.total_rentals, row.total_replacement_cost, row.top_actor_name) == (2, Decimal("20.00"), None)
