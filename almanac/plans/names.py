"""Name popularity analyses over ``baby_names`` (id, name, year, gender, count).

A key is a (name, gender) pair compared exactly: case and blanks matter, and unless an
analysis says otherwise a null gender forms its own key. Every function takes the table as
given (re-sent rows count again) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.expressions import ascii_lower, safe_ratio
from almanac.operators.distribution import equal_width_histogram, gaussian_density
from almanac.operators.ranking import global_rank, rank_large_groups, top_n_per_group
from almanac.operators.scalars import attach
from almanac.sources.tables import read_table

INCREASING = "📈 Increasing"
DECREASING = "📉 Decreasing"
STABLE = "➖ Stable"


def _sexed(df: DataFrame) -> DataFrame:
    """Rows with gender exactly F or M and a known count."""
    return df.where(F.col("gender").isin("F", "M") & F.col("count").isNotNull())


def key_totals(df: DataFrame) -> DataFrame:
    """name, gender, total_count: sum of count per key, nulls skipped (null if all null)."""
    return df.groupBy("name", "gender").agg(F.sum(F.col("count")).cast("long").alias("total_count"))


def persistent_trend(
    df: DataFrame,
    early: tuple[int, int] = (1880, 1900),
    late: tuple[int, int] = (1994, 2014),
    divisor: float = 20.0,
    up: float = 1.1,
    down: float = 0.9,
) -> DataFrame:
    """Keys present in every year of the table, with the late-to-early usage ratio.

    Aggregates per key and year first, then per key, so "number of distinct years" is a plain
    row count and no distinct-aggregate expansion is needed. The table's own year count is a
    scalar subquery.
    """
    all_years = df.agg(F.count_distinct("year").alias("_all_years"))
    year = F.col("year")
    per_year = (
        df.where(F.col("gender").isNotNull())
        .groupBy("name", "gender", "year")
        .agg(F.sum(F.col("count")).alias("c"))
    )
    in_early = year.between(early[0], early[1])
    in_late = year.between(late[0], late[1])
    keys = per_year.groupBy("name", "gender").agg(
        F.sum("c").cast("long").alias("total_count"),
        F.coalesce(F.sum(F.when(in_early, F.col("c"))), F.lit(0)).alias("early_sum"),
        F.coalesce(F.sum(F.when(in_late, F.col("c"))), F.lit(0)).alias("late_sum"),
        F.count(F.lit(1)).alias("years"),
    )
    d = F.lit(float(divisor))
    ratio = F.when(
        F.col("early_sum") != 0,
        (F.col("late_sum").cast("double") / d) / (F.col("early_sum").cast("double") / d),
    )
    status = F.when(F.col("trend_ratio") > up, INCREASING).when(F.col("trend_ratio") < down, DECREASING).otherwise(STABLE)
    return (
        attach(keys, all_years)
        .where(F.col("years") == F.col("_all_years"))
        .withColumn("trend_ratio", ratio)
        .withColumn("trend_status", status)
        .select("name", "gender", "total_count", "trend_ratio", "trend_status")
        .orderBy(F.col("total_count").desc_nulls_last(), "name", "gender")
    )


def rare_totals(df: DataFrame, below: int = 500) -> DataFrame:
    """Keys whose all-time total is strictly under ``below``; keys with only null counts drop."""
    return key_totals(df).where(F.col("total_count") < below)


def total_histogram(df: DataFrame, below: int = 500, bins: int = 50) -> DataFrame:
    """Equal-width histogram of the rare keys' totals, empty bins included."""
    return equal_width_histogram(rare_totals(df, below), "total_count", bins)


def total_density(df: DataFrame, below: int = 500, grid: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density of the rare keys' totals on ``grid`` points."""
    return gaussian_density(rare_totals(df, below), "total_count", grid, bins)


def popularity_tiers(df: DataFrame) -> DataFrame:
    """Every key in one of four tiers cut at the midpoints of the mean and the extremes.

    Classic above (avg+max)/2, Semi-classic above avg, Semi-trendy above (avg+min)/2, else
    Trendy (null totals included). avg, min and max are over non-null key totals.
    """
    totals = key_totals(df)
    stats = totals.agg(
        F.avg("total_count").alias("a"), F.min("total_count").alias("lo"), F.max("total_count").alias("hi")
    )
    avg, lo, hi = F.col("a"), F.col("lo").cast("double"), F.col("hi").cast("double")
    t = F.col("total_count").cast("double")
    tier = (
        F.when(t > (avg + hi) / 2, "Classic")
        .when(t > avg, "Semi-classic")
        .when(t > (avg + lo) / 2, "Semi-trendy")
        .otherwise("Trendy")
    )
    return (
        attach(totals, stats)
        .withColumn("popularity_type", tier)
        .select("name", "gender", "total_count", "popularity_type")
        .orderBy("popularity_type", "name", "gender")
    )


def top_with_global_rank(df: DataFrame, gender: str = "F", k: int = 15) -> DataFrame:
    """The top ``k`` keys of one gender with their tier and their rank among all keys."""
    tiers = popularity_tiers(df)
    ranked = global_rank(tiers, "total_count", "rank_name", descending=True, method="rank")
    return (
        ranked.where(F.col("gender") == gender)
        .orderBy(F.col("total_count").desc_nulls_last(), F.col("name").asc())
        .limit(k)
        .select("name", "gender", "total_count", "popularity_type", "rank_name")
    )


def top_by_suffix(df: DataFrame, gender: str = "F", year: int = 2014, suffix: str = "a", k: int = 10) -> DataFrame:
    """Top ``k`` rows of one gender and year whose name ends with ``suffix``, ASCII case ignored."""
    folded = suffix.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    ends = ascii_lower(F.col("name")).endswith(folded)
    return (
        df.where((F.col("gender") == gender) & (F.col("year") == year) & ends)
        .orderBy(F.col("count").desc_nulls_last(), F.col("name").asc())
        .limit(k)
        .select("name", "gender", "count")
    )


def yearly_leader(df: DataFrame, gender: str = "M") -> DataFrame:
    """One row per year: the row of that gender with the largest count, smallest name on ties."""
    rows = df.where((F.col("gender") == gender) & F.col("count").isNotNull())
    top = top_n_per_group(rows, ["year"], [F.col("count").desc(), F.col("name").asc()], 1, "_pos")
    return top.select("name", "gender", "count", "year").orderBy(F.col("year").desc())


def years_as_leader(df: DataFrame, gender: str = "M") -> DataFrame:
    """Number of years each name leads its gender."""
    leaders = yearly_leader(df, gender)
    return (
        leaders.groupBy("name")
        .agg(F.count(F.lit(1)).alias("total_year"))
        .orderBy(F.col("total_year").desc(), "name")
    )


def longest_lead(df: DataFrame) -> DataFrame:
    """Per name that ever led its sex: its longest unbroken run of years as leader.

    A year with another leader, or with none, ends a run. Of equally long runs the earliest counts.
    """
    order = [F.col("count").desc(), F.col("name").asc()]
    leaders = top_n_per_group(_sexed(df), ["gender", "year"], order, 1).select("gender", "name", "year")
    # consecutive years minus their row number are constant within a run
    place = F.row_number().over(Window.partitionBy("gender", "name").orderBy("year"))
    runs = leaders.withColumn("_run", F.col("year") - place).groupBy("gender", "name", "_run").agg(
        F.count(F.lit(1)).alias("longest_run"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    best = top_n_per_group(runs, ["gender", "name"], [F.col("longest_run").desc(), F.col("first_year").asc()], 1)
    return best.select("gender", "name", "longest_run", "first_year", "last_year")


def region_popularity(df: DataFrame) -> DataFrame:
    """Each name's share of births per region, sex and year, beside its share in all regions together.

    Takes (id, region, name, gender, year, count). A re-sent row does not count again: of rows equal
    in region, name, gender and year, the one with the smallest id stays.
    """
    known = df.where(F.col("count").isNotNull())
    births = known.groupBy("region", "gender", "year", "name").agg(F.min_by("count", "id").alias("births"))
    rows = rank_large_groups(births, ["region", "gender", "year"], "births", "rank_in_region", total="_region")
    everywhere = F.sum("births").over(Window.partitionBy("gender", "year", "name"))  # one row per region
    years = births.groupBy(F.col("gender").alias("_gender"), F.col("year").alias("_year")).agg(F.sum("births").alias("_all"))
    rows = rows.withColumn("_name", everywhere).join(
        years, F.col("gender").eqNullSafe(F.col("_gender")) & F.col("year").eqNullSafe(F.col("_year"))
    )
    return rows.select(
        "region", "gender", "year", "name", "births",
        (safe_ratio("births", "_region") * 100).alias("share_pct"),
        (safe_ratio("_name", "_all") * 100).alias("overall_share_pct"),
        "rank_in_region",
    )


def gender_crossover(df: DataFrame) -> DataFrame:
    """Names given to both sexes: each sex's total and the female share."""
    rows = _sexed(df)
    per_name = rows.groupBy("name").agg(
        F.sum(F.when(F.col("gender") == "F", F.col("count"))).cast("long").alias("f_total"),
        F.sum(F.when(F.col("gender") == "M", F.col("count"))).cast("long").alias("m_total"),
    )
    both = per_name.where((F.col("f_total") > 0) & (F.col("m_total") > 0))
    share = F.col("f_total").cast("double") / (F.col("f_total") + F.col("m_total")).cast("double")
    return both.withColumn("female_share", share)


def _year_name_totals(df: DataFrame) -> DataFrame:
    return _sexed(df).groupBy("year", "gender", "name").agg(F.sum(F.col("count")).cast("long").alias("total"))


def yearly_rank_change(df: DataFrame) -> DataFrame:
    """Each name's rank within its sex and year, and its move since the year before."""
    ranked = rank_large_groups(_year_name_totals(df), ["year", "gender"], "total", "rank_in_year")
    w = Window.partitionBy("gender", "name").orderBy("year")
    consecutive = F.lag("year").over(w) == F.col("year") - 1
    ranked = ranked.withColumn("previous_rank", F.when(consecutive, F.lag("rank_in_year").over(w)))
    return ranked.withColumn("rank_change", F.col("previous_rank") - F.col("rank_in_year")).select(
        "year", "gender", "name", "total", "rank_in_year", "previous_rank", "rank_change"
    )


def decade_top(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most given names of each sex in each decade."""
    rows = _sexed(df).withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    totals = rows.groupBy("decade", "gender", "name").agg(F.sum(F.col("count")).cast("long").alias("total"))
    top = top_n_per_group(totals, ["decade", "gender"], [F.col("total").desc(), F.col("name").asc()], k)
    return top.select("decade", "gender", F.col("position").cast("int"), "name", "total")


def yearly_diversity(df: DataFrame, top: int = 10) -> DataFrame:
    """Per year and sex: distinct names, births and the percentage going to the top names."""
    totals = _year_name_totals(df)
    overall = totals.groupBy("year", "gender").agg(
        F.count(F.lit(1)).alias("distinct_names"), F.sum("total").cast("long").alias("births")
    )
    leaders = top_n_per_group(totals, ["year", "gender"], [F.col("total").desc(), F.col("name").asc()], top)
    top_sum = leaders.groupBy("year", "gender").agg(F.sum("total").alias("_top"))
    out = overall.join(top_sum, ["year", "gender"])
    return out.select(
        "year",
        "gender",
        "distinct_names",
        "births",
        safe_ratio(F.col("_top").cast("double") * 100.0, "births").alias("top10_share"),
    )


def _key_year_totals(df: DataFrame) -> DataFrame:
    return df.where(F.col("count").isNotNull()).groupBy("name", "gender", "year").agg(F.sum(F.col("count")).alias("y"))


def peak_year(df: DataFrame) -> DataFrame:
    """Per key: the year with most births (earliest on ties), its births, first and last year."""
    per_year = _key_year_totals(df)
    best = F.max(F.struct(F.col("y"), (-F.col("year")).alias("neg_year")))
    out = per_year.groupBy("name", "gender").agg(
        best.alias("_best"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("years"),
    )
    return out.select(
        "name",
        "gender",
        (-F.col("_best.neg_year")).cast("int").alias("peak_year"),
        F.col("_best.y").cast("long").alias("peak_count"),
        "first_year",
        "last_year",
        "years",
    )


def trend_slope(df: DataFrame) -> DataFrame:
    """Least-squares slope and intercept of yearly births on year, per key with 2+ years.

    The sums are exact integers; only the closed-form quotient is computed in double.
    """
    per_year = _key_year_totals(df).select(
        "name", "gender", F.col("year").cast("long").alias("x"), F.col("y").cast("long").alias("y")
    )
    s = per_year.groupBy("name", "gender").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").cast("decimal(38,0)").alias("sx"),
        F.sum("y").cast("decimal(38,0)").alias("sy"),
        F.sum(F.col("x") * F.col("x")).cast("decimal(38,0)").alias("sxx"),
        F.sum(F.col("x").cast("decimal(38,0)") * F.col("y")).cast("decimal(38,0)").alias("sxy"),
    )
    n = F.col("n").cast("decimal(38,0)")
    num = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    den = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    slope = num / den
    return (
        s.where(F.col("n") >= 2)
        .withColumn("slope", slope)
        .select(
            "name",
            "gender",
            F.col("n").cast("long").alias("years"),
            (F.col("sy").cast("double") / F.col("n")).alias("mean_count"),
            "slope",
            ((F.col("sy").cast("double") - F.col("slope") * F.col("sx").cast("double")) / F.col("n")).alias(
                "intercept"
            ),
        )
    )


def new_entries(df: DataFrame) -> DataFrame:
    """How many keys appear for the first time in each year."""
    first = df.groupBy("name", "gender").agg(F.min("year").alias("year"))
    return first.groupBy("year").agg(F.count(F.lit(1)).alias("new_keys"))


def popularity_momentum(df: DataFrame, years: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` names of each sex whose births grew most between two adjacent periods.

    With Y the table's last year, the recent period is the ``years`` years ending at Y and the
    prior period the ``years`` years before it. A key missing from a period has 0 births there.
    Columns: gender, position (1 = largest change), name, recent_births, prior_births, change.
    Ties in change go to the alphabetically first name.
    """
    rows = _sexed(df)
    last = rows.agg(F.max("year").alias("_y"))
    y, c = F.col("year"), F.col("count")
    recent = (y > F.col("_y") - years) & (y <= F.col("_y"))
    prior = (y > F.col("_y") - 2 * years) & (y <= F.col("_y") - years)
    windowed = attach(rows, last).where(recent | prior)
    per = windowed.groupBy("name", "gender").agg(
        F.sum(F.when(recent, c).otherwise(0)).cast("long").alias("recent_births"),
        F.sum(F.when(prior, c).otherwise(0)).cast("long").alias("prior_births"),
    ).withColumn("change", F.col("recent_births") - F.col("prior_births"))
    top = top_n_per_group(per, ["gender"], [F.col("change").desc(), F.col("name").asc()], k)
    return top.select(
        "gender", F.col("position").cast("int"), "name", "recent_births", "prior_births", "change"
    )


def sex_share_shift(df: DataFrame, years: int = 10, threshold: float = 0.2) -> DataFrame:
    """Names whose female share of births moved by more than ``threshold`` between two periods.

    With Y the table's last year, the recent period is the ``years`` years ending at Y and the
    prior period the ``years`` years before it. A name's female share in a period is its F
    births over its F and M births there; names without births in both periods are left
    out. Columns: name, prior_female_share, recent_female_share, shift (recent − prior).
    """
    rows = _sexed(df)
    last = rows.agg(F.max("year").alias("_y"))
    y, c = F.col("year"), F.col("count")
    recent = (y > F.col("_y") - years) & (y <= F.col("_y"))
    prior = (y > F.col("_y") - 2 * years) & (y <= F.col("_y") - years)
    female = F.col("gender") == "F"
    windowed = attach(rows, last).where(recent | prior)
    per = windowed.groupBy("name").agg(
        F.sum(F.when(prior, c).otherwise(0)).alias("_p"),
        F.sum(F.when(prior & female, c).otherwise(0)).alias("_pf"),
        F.sum(F.when(recent, c).otherwise(0)).alias("_r"),
        F.sum(F.when(recent & female, c).otherwise(0)).alias("_rf"),
    ).where((F.col("_p") > 0) & (F.col("_r") > 0))
    shares = per.select(
        "name",
        (F.col("_pf") / F.col("_p")).alias("prior_female_share"),
        (F.col("_rf") / F.col("_r")).alias("recent_female_share"),
    ).withColumn("shift", F.col("recent_female_share") - F.col("prior_female_share"))
    return shares.where(F.abs(F.col("shift")) > threshold)


def total_quantiles(df: DataFrame, probabilities=(0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the key totals; rank error at most 1/accuracy of the keys.

    ``percentile_approx`` keeps a mergeable sketch per partition, so only sketches shuffle.
    """
    totals = key_totals(df).where(F.col("total_count").isNotNull())
    probs = [float(p) for p in probabilities]
    q = totals.agg(F.percentile_approx("total_count", probs, accuracy).alias("vals"))
    return q.select(
        F.posexplode("vals").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"),
    )


# ---------------------------------------------------------------- runners on a table folder


def _names(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "baby_names")


def persistent_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return persistent_trend(_names(spark, base_dir))


def rare_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rare_totals(_names(spark, base_dir))


def total_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_histogram(_names(spark, base_dir))


def total_density_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_density(_names(spark, base_dir))


def popularity_tiers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return popularity_tiers(_names(spark, base_dir))


def top_with_global_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_with_global_rank(_names(spark, base_dir))


def top_by_suffix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_by_suffix(_names(spark, base_dir))


def yearly_leader_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_leader(_names(spark, base_dir))


def years_as_leader_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return years_as_leader(_names(spark, base_dir))


def gender_crossover_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gender_crossover(_names(spark, base_dir))


def yearly_rank_change_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_rank_change(_names(spark, base_dir))


def decade_top_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return decade_top(_names(spark, base_dir))


def yearly_diversity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_diversity(_names(spark, base_dir))


def peak_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_year(_names(spark, base_dir))


def trend_slope_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend_slope(_names(spark, base_dir))


def new_entries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return new_entries(_names(spark, base_dir))


def total_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_quantiles(_names(spark, base_dir))


def popularity_momentum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return popularity_momentum(_names(spark, base_dir))


def sex_share_shift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sex_share_shift(read_table(spark, base_dir, "region_names"))


def longest_lead_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return longest_lead(_names(spark, base_dir))


def region_popularity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_popularity(read_table(spark, base_dir, "region_names"))
