"""Game sales by market: a cube of subtotals, and figures checked against each release's total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.sources.tables import GAMES_SCHEMA, read_table

RELEASE = ["name", "platform", "publisher", "year"]
HUNDREDTHS = "decimal(28,2)"


def sales_cube(sales: DataFrame) -> DataFrame:
    """Sales by market, platform and publisher with every subtotal, in one pass over the table.

    A column that a row sums over is null and marked by its `all_` flag, so an unknown publisher stays
    apart from all publishers. Units have two decimals and are added exactly.
    """
    units = F.coalesce(F.col("units").cast(HUNDREDTHS), F.lit(0))
    flags = {"market": "all_markets", "platform": "all_platforms", "publisher": "all_publishers"}
    totals = sales.cube(*flags).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in flags.items()],
        F.count("*").alias("sales_rows"), F.sum(units).cast("double").alias("units"),
    )
    return totals.select(*flags, *flags.values(), "sales_rows", "units")


def repair_sales(sales: DataFrame, games: DataFrame) -> DataFrame:
    """Fill in the one missing figure of a release from its total, and tell whether releases add up.

    A release is equal in name, platform, publisher and year, nulls included. Its total comes from
    `games`, repeated rows once. `adds_up` is null for releases that `games` lacks. Given figures stay.
    """
    release = Window.partitionBy(*RELEASE)
    exact = F.col("units").cast(HUNDREDTHS)
    rows = sales.withColumns({
        "exact": exact, "known": F.coalesce(F.sum(exact).over(release), F.lit(0)), "missing": F.sum(F.col("units").isNull().cast("int")).over(release),
    })
    totals = games.distinct().groupBy(*[F.col(c).alias(f"_{c}") for c in RELEASE]).agg(
        F.sum(F.col("total_shipped").cast(HUNDREDTHS)).alias("total")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RELEASE]
    gap = F.col("total") - F.col("known")
    fillable = F.coalesce((F.col("missing") == 1) & (gap > 0), F.lit(False))
    return rows.join(totals, same, "left").select(
        "id", "market",
        F.when(F.col("exact").isNotNull(), F.col("units")).when(fillable, gap.cast("double")).alias("units"),
        (F.col("exact").isNull() & fillable).alias("filled"),
        F.when(F.col("total").isNotNull(), fillable | (gap == 0)).alias("adds_up"),
    )


def sales_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_cube(read_table(spark, base_dir, "market_sales"))


def sales_repair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return repair_sales(read_table(spark, base_dir, "market_sales"), read_table(spark, base_dir, "game_sales", GAMES_SCHEMA))
