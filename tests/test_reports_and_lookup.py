"""Stored reports hold every result in full, a title is looked up exactly, and years without sales have no shares."""

from __future__ import annotations

from almanac.plans import games, names
from almanac.plans.reports import games_report, names_report, rentals_report
from almanac.sources.store import TableStore
from almanac.sources.tables import GAMES_SCHEMA


def release(name: str, units: float = 1.0, year: int | None = 2000, publisher: str = "P") -> tuple:
    return (1, name, "PC", publisher, None, None, None, units, year)


def test_title_lookup_compares_exactly(spark):
    titles = ["Pokémon", "Pokémon", "pokémon", "Pokemon", "Pokémon ", " Pokémon", "Pokémon II", ""]
    rows = spark.createDataFrame([release(t) for t in titles], GAMES_SCHEMA)
    assert [tuple(r) for r in games.title_lookup(rows, "Pokémon").collect()] == [release("Pokémon")] * 2
    assert games.title_lookup(rows, "").count() == 1 and games.title_lookup(rows, "None").count() == 0


def test_years_without_sales_or_births_have_no_shares(spark):
    rows = spark.createDataFrame([release("A", 0.0), release("B", 3.0, 2001), release("C", 1.0, 2001, "Q")], GAMES_SCHEMA)
    assert {(r.year, r.publisher): r.share_pct for r in games.publisher_yearly_share(rows).collect()} == {(2000, "P"): None, (2001, "P"): 75.0, (2001, "Q"): 25.0}
    births = spark.createDataFrame([(1, "Ann", 1990, "F", 0), (2, "Bo", 1991, "F", 5)], "id long, name string, year int, gender string, count long")
    assert {r.year: r.top10_share for r in names.yearly_diversity(births).collect()} == {1990: None, 1991: 100.0}


def test_reports_count_the_rows_they_store(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    raw_names, raw_games = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("baby_names", "game_sales"))
    reports = {
        "n": (names_report(spark, raw_names, store, "n"), 10), "g": (games_report(spark, raw_games, store, "g"), 6),
        "r": (rentals_report(spark, sf0001, store, "r"), 7),
    }
    counts = {}
    for prefix, (report, results) in reports.items():
        rows = report.collect()
        assert len(rows) == results
        for row in rows:
            assert row.row_count == store.read(f"{prefix}_{row.result}").count()
            counts[row.result] = row.row_count
    assert counts["names_rare_totals"] == names.rare_totals(raw_names).count() > 0
    assert counts["games_yearly_stats"] == games.yearly_stats(raw_games).count() > 0
    assert counts["rentals_category_revenue"] == 16
