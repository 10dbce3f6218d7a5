"""Planning a rental store's stock: loans that can't be right, copies to move, and demand to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators.scalars import attach
from almanac.sources.tables import current_rentals, read_table


def loan_conflicts(rentals: DataFrame) -> DataFrame:
    """Rentals recorded as still out when their copy was rented again: a return is missing or wrong."""
    order = Window.partitionBy("inventory_id").orderBy("rental_date", "rental_id")
    following = rentals.select(
        "rental_id", "inventory_id", "rental_date", "return_date",
        F.lead("rental_id").over(order).alias("next_rental_id"), F.lead("rental_date").over(order).alias("next_rental_date"),
    )
    missing = F.col("return_date").isNull()
    conflict = F.col("next_rental_id").isNotNull() & (missing | (F.col("return_date") > F.col("next_rental_date")))
    return following.where(conflict).withColumn("reason", F.when(missing, "no_return").otherwise("overlap"))


def stock_transfers(rentals: DataFrame, inventory: DataFrame, renter: DataFrame, days: int = 365) -> DataFrame:
    """How many copies of each film each store should gain or give, so that copies follow demand.

    Demand is the film's rentals in the last `days`, counted at the customers' own stores. A film's copies
    are shared in proportion; those left after rounding down go to the largest fractions, then to the
    smaller store_id. Films without demand stay where they are.
    """
    recent = attach(rentals, rentals.agg(F.max("rental_date").alias("_now")))
    recent = recent.where(F.col("rental_date") >= F.col("_now") - F.make_dt_interval(F.lit(days)))
    wanted = (
        recent.join(inventory.select("inventory_id", "film_id"), "inventory_id").join(renter.select("customer_id", "store_id"), "customer_id")
        .groupBy("film_id", "store_id").agg(F.count("*").alias("demand"))
    )
    held = inventory.groupBy("film_id", "store_id").agg(F.count("*").alias("copies"))
    film = Window.partitionBy("film_id")
    both = held.join(wanted, ["film_id", "store_id"], "full").fillna(0, ["copies", "demand"])
    both = both.withColumns({"all_copies": F.sum("copies").over(film), "all_demand": F.sum("demand").over(film)})
    exact = F.col("all_copies") * F.col("demand")
    shared = both.withColumns({
        "floor": F.expr("all_copies * demand div greatest(all_demand, 1)"), "fraction": exact % F.greatest("all_demand", F.lit(1)),
    })
    left = F.col("all_copies") - F.sum("floor").over(film)
    place = F.row_number().over(film.orderBy(F.desc("fraction"), "store_id"))
    target = F.when(F.col("all_demand") == 0, F.col("copies")).otherwise(F.col("floor") + (place <= left).cast("long"))
    planned = shared.withColumn("target", target).where("copies > 0 OR target > 0")
    return planned.select("film_id", "store_id", "copies", "demand", "target", (F.col("target") - F.col("copies")).alias("move"))


def weekly_demand(rentals: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Rentals per week (its Monday), store of the copy and film category."""
    kinds = film_category.select("film_id", "category_id").join(category.select("category_id", F.col("name").alias("category_name")), "category_id")
    kinds = kinds.select("film_id", "category_name").distinct()
    rented = rentals.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id").join(kinds, "film_id")
    week = F.date_trunc("week", "rental_date").cast("date").alias("week_start")
    return rented.groupBy(week, "store_id", "category_name").agg(F.count("*").alias("rentals"))


def forecast_demand(demand: DataFrame, start: DataFrame, weeks: int = 13) -> DataFrame:
    """Rentals to expect per store and category from a week on, with totals that are sums of their parts.

    `start` is one row with `start`, the first week to forecast; `demand` counts only before it. A single
    store's category sells so few a week that last year's figure is mostly noise. So a forecast is the
    series' own mean over the last `weeks`, times the season: how all rentals of the same three weeks a
    year ago stood to those of the year-ago weeks before. Without a full year before, the season is 1.
    Null store_id or category_name mark totals over all of them.
    """
    past = attach(demand, start).withColumn("age", F.datediff("start", "week_start") / 7).where("age >= 1")
    series = past.groupBy("start", "store_id", "category_name").agg(
        F.coalesce(F.sum(F.when(F.col("age") <= weeks, F.col("rentals"))), F.lit(0)).alias("recent")
    )
    base = F.col("age").between(53, 52 + weeks)  # the same weeks as the recent ones, a year before
    near = [F.sum(F.when(F.col("age").between(51 - h, 53 - h), F.col("rentals"))).alias(f"n{h}") for h in range(weeks)]
    year_ago = past.agg(F.sum(F.when(base, F.col("rentals"))).alias("base"), (F.max("age") >= 52 + weeks).alias("whole"), *near)
    ahead = F.explode(F.array(*[
        F.struct(
            F.lit(h).alias("ahead"),
            F.when(F.col("whole") & (F.col("base") > 0), F.coalesce(f"n{h}", F.lit(0)) / 3 / (F.col("base") / weeks)).otherwise(1.0).alias("season"),
        )
        for h in range(weeks)
    ])).alias("a")
    expected = attach(series, year_ago).select("start", "store_id", "category_name", "recent", ahead).select(
        F.date_add("start", F.col("a.ahead") * 7).alias("week_start"), "store_id", "category_name",
        (F.col("recent") / weeks * F.col("a.season")).alias("rentals"),
    )
    by_store = expected.groupBy("week_start", "store_id").agg(F.sum("rentals").alias("rentals"))
    by_category = expected.groupBy("week_start", "category_name").agg(F.sum("rentals").alias("rentals"))
    everything = by_store.groupBy("week_start").agg(F.sum("rentals").alias("rentals"))
    return expected.unionByName(by_store, True).unionByName(by_category, True).unionByName(everything, True)


# ---------------------------------------------------------------- runners on a table folder


def loan_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_conflicts(current_rentals(read_table(spark, base_dir, "rental")))


def stock_transfers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rental, inventory, renter = [read_table(spark, base_dir, t) for t in ("rental", "inventory", "renter")]
    return stock_transfers(current_rentals(rental), inventory, renter)


def demand_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast the 13 weeks from the latest rental's week on; that week is still running and not counted."""
    rental, *others = [read_table(spark, base_dir, t) for t in ("rental", "inventory", "film_category", "category")]
    rentals = current_rentals(rental)
    running = rentals.agg(F.date_trunc("week", F.max("rental_date")).cast("date").alias("start"))
    return forecast_demand(weekly_demand(rentals, *others), running)
