"""Game sales analyses over ``game_sales`` (one row per release of a title on a platform).

Rows are taken as given: repeated rows count again unless an analysis says otherwise. Titles,
platforms and publishers are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.expressions import half_up_ratio, safe_ratio
from almanac.operators.profile import profile_columns
from almanac.operators.ranking import rank_within
from almanac.operators.scalars import attach
from almanac.sources.tables import GAMES_SCHEMA, read_table

SERIES = ["nbr_games_released", "avg_critic_score", "avg_user_score"]


def title_lookup(df: DataFrame, title: str) -> DataFrame:
    """Every release whose name equals ``title`` exactly."""
    return df.where(F.col("name") == title)


def _units(column: str = "total_shipped"):
    """Units summed exactly, so that equal totals tie whatever order their parts were added in."""
    return F.sum(F.col(column).cast("decimal(28,10)"))


def best_sellers(df: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` titles by units over all their releases, with first year and critic range.

    ``nbr_platforms`` counts releases (rows), not distinct platforms.
    """
    per_title = df.groupBy("name").agg(
        F.min("year").alias("first_year"),
        F.count(F.lit(1)).alias("nbr_platforms"),
        _units().alias("sum_total_shipped"),
        F.min("critic_score").alias("min_critic_score"),
        F.max("critic_score").alias("max_critic_score"),
    )
    top = per_title.orderBy(F.col("sum_total_shipped").desc(), F.col("name").asc()).limit(k)
    return top.withColumn("sum_total_shipped", F.col("sum_total_shipped").cast("double"))


def _tenths(score: str):
    # scores carry one decimal: as whole tenths their sums and means are exact
    return F.round(F.col(score) * 10).cast("long")


def yearly_stats(df: DataFrame) -> DataFrame:
    """Per year (null year included): releases, distinct platforms and publishers, mean scores.

    Means are rounded to 2 decimals with halves away from zero from exact sums of tenths.
    """
    per_year = df.groupBy("year").agg(
        F.count(F.lit(1)).alias("nbr_games_released"),
        F.count_distinct("platform").alias("nbr_platforms"),
        F.count_distinct("publisher").alias("nbr_publisher"),
        F.sum(_tenths("critic_score")).alias("_cs"),
        F.count("critic_score").alias("_cn"),
        F.sum(_tenths("user_score")).alias("_us"),
        F.count("user_score").alias("_un"),
    )
    # mean = sum_tenths / (10 n); in hundredths that is sum_tenths * 10 / n
    return per_year.select(
        "year",
        "nbr_games_released",
        "nbr_platforms",
        "nbr_publisher",
        half_up_ratio(F.col("_cs"), F.col("_cn") * 10).alias("avg_critic_score"),
        half_up_ratio(F.col("_us"), F.col("_un") * 10).alias("avg_user_score"),
    )


def yearly_stats_range(df: DataFrame, after: int = 1995, before: int = 2015) -> DataFrame:
    """``yearly_stats`` for the years strictly between ``after`` and ``before``.

    The year filter sits below the aggregate, so it reaches the Parquet scan.
    """
    return yearly_stats(df.where((F.col("year") > after) & (F.col("year") < before)))


def score_series(df: DataFrame) -> DataFrame:
    """Long-format series (year, series, value) of releases and mean scores per year."""
    stats = yearly_stats(df).select("year", *[F.col(c).cast("double").alias(c) for c in SERIES])
    return stats.unpivot("year", SERIES, "series", "value")


def yearly_leaders(df: DataFrame) -> DataFrame:
    """Per year: releases, units, leading platforms, the two leading publishers, best titles.

    Ties for the leading platform or title multiply rows. Publishers (null is a group) are
    ranked with gaps by units; publisher1 is the greatest non-null name of rank 1 and
    publisher2 the greatest non-null name of rank exactly 2.
    """
    rows = df.where(F.col("year").isNotNull())
    totals = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("total_games"), _units().cast("double").alias("total_sales")
    )
    platforms = rank_within(
        rows.groupBy("year", "platform").agg(F.count(F.lit(1)).alias("_n")), ["year"], [F.col("_n").desc()], "_r"
    ).where(F.col("_r") == 1).select("year", F.col("platform").alias("most_popular_platform"))
    titles = rank_within(
        rows.groupBy("year", "name").agg(_units().alias("_u")), ["year"], [F.col("_u").desc()], "_r"
    ).where(F.col("_r") == 1).select("year", F.col("name").alias("most_popular_game"))
    pubs = rank_within(
        rows.groupBy("year", "publisher").agg(_units().alias("_u")), ["year"], [F.col("_u").desc()], "_r"
    ).where(F.col("_r") <= 2)
    pub_cols = pubs.groupBy("year").agg(
        F.max(F.when(F.col("_r") == 1, F.col("publisher"))).alias("publisher1"),
        F.max(F.when(F.col("_r") == 2, F.col("publisher"))).alias("publisher2"),
    )
    out = totals.join(platforms, "year").join(pub_cols, "year", "left").join(titles, "year")
    return out.select(
        "year",
        "total_games",
        "total_sales",
        "most_popular_platform",
        "publisher1",
        "publisher2",
        "most_popular_game",
    ).orderBy("year", "most_popular_platform", "most_popular_game")


def platform_lifecycle(df: DataFrame) -> DataFrame:
    """Per platform: first and last year, releases, units and the busiest year."""
    overall = df.groupBy("platform").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("releases"),
        F.sum("total_shipped").alias("units"),
    )
    per_year = df.where(F.col("year").isNotNull()).groupBy("platform", "year").agg(F.count(F.lit(1)).alias("n"))
    peak = per_year.groupBy("platform").agg(F.max(F.struct(F.col("n"), (-F.col("year")).alias("neg"))).alias("_p"))
    out = overall.join(peak, "platform", "left")
    return out.select(
        "platform",
        "first_year",
        "last_year",
        "releases",
        "units",
        (-F.col("_p.neg")).cast("int").alias("peak_year"),
        F.col("_p.n").cast("long").alias("peak_releases"),
    )


def publisher_yearly_share(df: DataFrame) -> DataFrame:
    """Each publisher's share of the year's units and its rank in the year; a year without units has no shares."""
    rows = df.where(F.col("year").isNotNull() & F.col("publisher").isNotNull())
    per = rows.groupBy("year", "publisher").agg(_units().alias("_u"))
    year_units = F.sum("_u").over(Window.partitionBy("year")).cast("double")
    units = F.col("_u").cast("double")
    per = per.select("year", "publisher", units.alias("units"), safe_ratio(units * 100.0, year_units).alias("share_pct"), "_u")
    return rank_within(per, ["year"], [F.col("_u").desc()], "rank_in_year").drop("_u")


def publisher_concentration(df: DataFrame) -> DataFrame:
    """Per year: publishers, units, the sum of squared shares times 10000, and the top four's share.

    A concentration of 10000 means a single publisher. Rows without a year or publisher are left
    out; years without units have neither figure. Only one row per year and publisher is ranked.
    """
    rows = df.where(F.col("year").isNotNull() & F.col("publisher").isNotNull())
    per = rows.groupBy("year", "publisher").agg(_units().alias("u"))
    ordered = per.withColumn("place", F.row_number().over(Window.partitionBy("year").orderBy(F.col("u").desc(), "publisher")))
    years = ordered.withColumn("u", F.col("u").cast("double")).groupBy("year").agg(
        F.count(F.lit(1)).alias("publishers"),
        F.sum("u").alias("units"),
        F.sum(F.col("u") * F.col("u")).alias("squares"),
        F.sum(F.when(F.col("place") <= 4, F.col("u"))).alias("top"),
    )
    return years.select(
        "year", "publishers", "units",
        F.try_divide(F.col("squares") * 10000, F.col("units") * F.col("units")).alias("concentration"),
        F.try_divide(F.col("top") * 100, F.col("units")).alias("top4_share_pct"),
    )


def multi_platform_titles(df: DataFrame) -> DataFrame:
    """Titles on two or more distinct platforms, with releases, units and release span.

    Aggregates per (title, platform) first so the distinct count is a plain count.
    """
    per_platform = df.groupBy("name", "platform").agg(
        F.count(F.lit(1)).alias("r"),
        F.sum("total_shipped").alias("u"),
        F.min("year").alias("fy"),
        F.max("year").alias("ly"),
    )
    per_title = per_platform.groupBy("name").agg(
        F.count(F.lit(1)).alias("platforms"),
        F.sum("r").alias("releases"),
        F.sum("u").alias("units"),
        F.min("fy").alias("first_year"),
        F.max("ly").alias("last_year"),
    )
    return per_title.where(F.col("platforms") >= 2)


def score_gap_by_publisher(df: DataFrame) -> DataFrame:
    """Per publisher: releases with both scores, mean scores and mean user-minus-critic gap."""
    both = df.where(F.col("critic_score").isNotNull() & F.col("user_score").isNotNull())
    return both.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("scored_releases"),
        F.avg("critic_score").alias("avg_critic"),
        F.avg("user_score").alias("avg_user"),
        F.avg(F.col("user_score") - F.col("critic_score")).alias("avg_gap"),
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Column profile with missing values as a percentage of rows."""
    return profile_columns(df, missing_pct=True)


def developer_track_record(df: DataFrame) -> DataFrame:
    """Per developer: releases, units, mean critic score and how often they beat their year.

    ``above_year_avg_share`` is the share of a developer's scored releases (with a critic score
    and a year) whose critic score is above the mean critic score of all releases of that
    year; it is null when the developer has no such release. Releases without a developer are
    left out. The yearly means come from a grouped aggregate with one row per year, joined
    back on the year. Columns: developer, releases, units, avg_critic_score,
    above_year_avg_share.
    """
    scored = df.where(F.col("critic_score").isNotNull() & F.col("year").isNotNull())
    score = F.col("critic_score").cast("decimal(12,6)")
    year_total = scored.groupBy("year").agg(F.sum(score).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    rows = df.where(F.col("developer").isNotNull()).join(year_total, "year", "left")
    # score > sum / n without dividing: a mean of equal scores is not below them by a rounding error
    beats = (score * F.col("_n") > F.col("_sum")).cast("int")
    per = rows.groupBy("developer").agg(
        F.count(F.lit(1)).alias("releases"),
        F.sum("total_shipped").alias("units"),
        F.avg("critic_score").alias("avg_critic_score"),
        F.sum(beats).alias("_beats"),
        F.count(beats).alias("_scored"),
    )
    share = F.when(F.col("_scored") > 0, F.col("_beats") / F.col("_scored"))
    return per.select(
        "developer", "releases", "units", "avg_critic_score", share.cast("double").alias("above_year_avg_share")
    )


def market_shares(sales: DataFrame) -> DataFrame:
    """Each publisher's share of units per market, beside its share of all markets together.

    Takes (market, publisher, units). Rows without a publisher or without units are left out.
    """
    known = sales.where(F.col("publisher").isNotNull() & F.col("units").isNotNull())
    per = known.groupBy("market", "publisher").agg(_units("units").alias("_units"))
    per = rank_within(per, ["market"], [F.col("_units").desc()], "rank_in_market")
    over = lambda *groups: F.sum("_units").over(Window.partitionBy(*groups))
    per = per.withColumns({"_market": over("market"), "_publisher": over("publisher")})
    everything = per.agg(F.sum("_units").alias("_all"))
    return attach(per, everything).select(
        "market", "publisher", F.col("_units").cast("double").alias("units"),
        (safe_ratio("_units", "_market") * 100).alias("share_pct"),
        (safe_ratio("_publisher", "_all") * 100).alias("overall_share_pct"),
        "rank_in_market",
    )


# ---------------------------------------------------------------- runners on a table folder


def publisher_concentration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return publisher_concentration(read_table(spark, base_dir, "game_sales", GAMES_SCHEMA))


def _games(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "game_sales", GAMES_SCHEMA)


def title_lookup_job(spark: SparkSession, base_dir: str, title: str | None = None) -> DataFrame:
    """All releases of ``title``; by default the title of the best-selling release."""
    games = _games(spark, base_dir)
    if title is None:
        top = games.orderBy(F.col("total_shipped").desc(), F.col("name")).select("name").limit(1)
        return games.join(top, "name", "left_semi").select(*games.columns)
    return title_lookup(games, title)


def best_sellers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_sellers(_games(spark, base_dir))


def yearly_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_stats(_games(spark, base_dir))


def yearly_stats_range_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_stats_range(_games(spark, base_dir))


def score_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_series(_games(spark, base_dir))


def yearly_leaders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_leaders(_games(spark, base_dir))


def platform_lifecycle_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return platform_lifecycle(_games(spark, base_dir))


def publisher_yearly_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return publisher_yearly_share(_games(spark, base_dir))


def multi_platform_titles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return multi_platform_titles(_games(spark, base_dir))


def score_gap_by_publisher_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_gap_by_publisher(_games(spark, base_dir))


def missing_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_profile(_games(spark, base_dir))


def developer_track_record_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return developer_track_record(_games(spark, base_dir))


def market_shares_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_shares(read_table(spark, base_dir, "market_sales"))
