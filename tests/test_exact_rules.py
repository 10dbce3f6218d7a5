"""Ties between sums, years outside the usual span, late payments, time zones and missing tables."""

from __future__ import annotations

import datetime as dt

import pytest

from almanac.functions.expressions import whole_months
from almanac.plans import games, rentals
from almanac.plans.ingest import merge_latest
from almanac.sources.store import TableStore
from almanac.sources.tables import GAMES_SCHEMA


def _sales(spark, rows):
    full = [(i, name, "PC", publisher, "Dev", score, None, units, 1998) for i, (name, publisher, score, units) in enumerate(rows)]
    return spark.createDataFrame(full, GAMES_SCHEMA)


def test_equal_sums_tie(spark):
    """0.1 + 0.2 equals 0.3, although their doubles differ."""
    df = _sales(spark, [("B", "X", None, 0.1), ("B", "X", None, 0.2), ("A", "Y", None, 0.3)])
    assert [r.name for r in games.best_sellers(df).collect()] == ["A", "B"]
    assert [r.most_popular_game for r in games.yearly_leaders(df).collect()] == ["A", "B"]
    assert {r.rank_in_year for r in games.publisher_yearly_share(df).collect()} == {1}


def test_equal_scores_are_not_above_their_mean(spark):
    df = _sales(spark, [("A", "X", 6.1, 1.0)] * 3)
    assert games.developer_track_record(df).first().above_year_avg_share == 0


def test_concentration_of_a_single_publisher(spark):
    row = games.publisher_concentration(_sales(spark, [("A", "X", None, 0.5), ("B", "X", None, 1.0)])).first()
    assert (row.publishers, row.units, row.concentration, row.top4_share_pct) == (1, 1.5, 10000, 100)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_months_and_hours_ignore_the_time_zone(spark, zone):
    """02:30 on 10 March 2024 doesn't exist in New York; stored values have no zone."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2024-02-10 02:45:00' AS a, TIMESTAMP_NTZ'2024-03-10 02:30:00' AS b, 1L AS inventory_id")
        assert df.select(whole_months("a", "b").alias("m")).first().m == 0
        stock = spark.createDataFrame([(1, 5)], "inventory_id long, store_id long")
        row = rentals.store_weekday_hours(df.withColumnRenamed("b", "rental_date"), stock).first()
        assert (row.store_id, row.weekday, row.hour, row.rentals) == (5, 7, 2, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_broken_commit_is_no_missing_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert not store.exists("t")
    spark.range(1).write.parquet(f"{tmp_path}/t/_commits/v=0")  # no column named record
    assert store.exists("t")
    with pytest.raises(Exception, match="record"):
        merge_latest(store, "t", spark.range(1), ["id"], "id", ["id"])
