"""Equal-width histograms and Gaussian kernel densities of one numeric column.

Scalars (minimum, maximum, deviation, count) come from a one-row aggregate attached by a
broadcast of that single row, so nothing is collected to the driver. The density is evaluated by emitting,
for every distinct value, its contribution to each grid point and summing per point: the
work is linear in the number of distinct values times the grid size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.scalars import attach


def equal_width_histogram(df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Columns bin, lower, upper, frequency; one row per bin, empty bins included.

    Bin i covers [lo + (i-1)w, lo + iw) with w = (hi - lo) / bins; the last bin also holds hi.
    When all values are equal the range is widened by 0.5 on each side. No rows without values.
    """
    spark = df.sparkSession
    vals = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    raw = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"))
    stats = raw.select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("_lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("_hi"),
        F.col("n").alias("_n"),
    ).select("_lo", "_n", ((F.col("_hi") - F.col("_lo")) / F.lit(float(bins))).alias("_w"))
    lo, width = F.col("_lo"), F.col("_w")

    guess = F.floor((F.col("v") - lo) / width).cast("int") + 1
    # move a value that floating-point division put one bin off back inside its stated edges
    fixed = (
        F.when(F.col("v") < lo + (guess - 1) * width, guess - 1)
        .when(F.col("v") >= lo + guess * width, guess + 1)
        .otherwise(guess)
    )
    counts = (
        attach(vals, stats)
        .select(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    grid = attach(_bin_grid(spark, bins), stats).where(F.col("_n") > 0)
    out = grid.join(counts, "bin", "left")
    return out.select(
        F.col("bin").cast("int"),
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency"),
    )


def _bin_grid(spark: SparkSession, bins: int) -> DataFrame:
    return spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))


def gaussian_density(df: DataFrame, value: str, grid: int = 200, bins: int = 50) -> DataFrame:
    """Columns point, x, density, scaled_count on ``grid`` evenly spaced points from min to max.

    Bandwidth h = sample standard deviation × n^(-1/5). scaled_count = density × n × (hi-lo)/bins,
    the curve on the scale of an equal-width histogram with ``bins`` bins. No rows when there
    are fewer than two values or they do not vary.
    """
    vals = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("v").alias("sd"),
    )
    stats = stats.where((F.col("n") >= 2) & (F.col("sd") > 0)).select(
        F.col("lo").alias("_lo"),
        F.col("hi").alias("_hi"),
        F.col("n").cast("double").alias("_n"),
        (F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("_h"),
    )
    lo, hi, n, h = F.col("_lo"), F.col("_hi"), F.col("_n"), F.col("_h")
    step = (hi - lo) / F.lit(float(grid - 1))

    weighted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    points = attach(weighted, stats).select(
        "v", "w", "_lo", "_hi", "_h", F.explode(F.sequence(F.lit(1), F.lit(grid))).alias("point")
    )
    x = lo + (F.col("point") - 1) * step
    z = (x - F.col("v")) / h
    contrib = points.select("point", (F.col("w") * F.exp(-(z * z) / 2.0)).alias("k"))
    summed = attach(contrib.groupBy("point").agg(F.sum("k").alias("k")), stats)
    norm = n * h * F.lit(math.sqrt(2.0 * math.pi))
    density = F.col("k") / norm
    return summed.select(
        F.col("point").cast("int").alias("point"),
        (lo + (F.col("point") - 1) * step).alias("x"),
        density.alias("density"),
        (density * n * (hi - lo) / F.lit(float(bins))).alias("scaled_count"),
    )
