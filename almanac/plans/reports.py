"""End-to-end reports: run a family of analyses with their defaults and store every result.

Each result is written as its own stored table (replacing the previous run) and the report
returns one row per analysis with the row count of its stored table. The rentals report
first merges the raw rental and payment versions into stored current-state tables, so every
analysis reads the merged tables instead of re-deriving them; that write also cuts the
lineage between the merge and the analyses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.profile import profile_columns
from almanac.plans import games, names, rentals
from almanac.plans.ingest import PAYMENT_COLUMNS, RENTAL_COLUMNS, merge_by_id, table_tag
from almanac.sources.store import TableStore, storage_root
from almanac.sources.tables import GAMES_SCHEMA, read_table


def store_results(store: TableStore, prefix: str, results: dict[str, DataFrame]) -> DataFrame:
    """Write each result as table ``<prefix>_<name>``; return (result, row_count) per result."""
    counts = []
    for name, df in results.items():
        table = f"{prefix}_{name}"
        store.replace(table, df)
        counts.append(store.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("result"), "row_count"
        ))
    return reduce(DataFrame.unionByName, counts)


def names_report(spark: SparkSession, raw: DataFrame, store: TableStore, prefix: str) -> DataFrame:
    results = {
        "profile_columns": profile_columns(raw),
        "names_persistent_trend": names.persistent_trend(raw),
        "names_rare_totals": names.rare_totals(raw),
        "names_total_histogram": names.total_histogram(raw),
        "names_total_density": names.total_density(raw),
        "names_popularity_tiers": names.popularity_tiers(raw),
        "names_top_with_global_rank": names.top_with_global_rank(raw),
        "names_top_by_suffix": names.top_by_suffix(raw),
        "names_yearly_leader": names.yearly_leader(raw),
        "names_years_as_leader": names.years_as_leader(raw),
    }
    return store_results(store, prefix, results)


def games_report(spark: SparkSession, raw: DataFrame, store: TableStore, prefix: str) -> DataFrame:
    results = {
        "profile_missing_pct": profile_columns(raw, missing_pct=True),
        "games_best_sellers": games.best_sellers(raw),
        "games_yearly_stats": games.yearly_stats(raw),
        "games_yearly_stats_range": games.yearly_stats_range(raw),
        "games_score_series": games.score_series(raw),
        "games_yearly_leaders": games.yearly_leaders(raw),
    }
    return store_results(store, prefix, results)


def rentals_report(spark: SparkSession, base_dir: str, store: TableStore, prefix: str) -> DataFrame:
    raw_rental = read_table(spark, base_dir, "rental")
    raw_payment = read_table(spark, base_dir, "payment")
    current_rental = merge_by_id(
        store, f"{prefix}_rental_current", raw_rental, ["rental_id"], "last_update", RENTAL_COLUMNS
    )
    current_payment = merge_by_id(
        store, f"{prefix}_payment_current", raw_payment, ["payment_id"], "last_update", PAYMENT_COLUMNS
    )
    s = rentals.RentalStore.from_raw(raw_rental, raw_payment, spark, base_dir)
    s.rentals, s.payments = current_rental, current_payment
    results = {
        "rentals_monthly_customer_rank": rentals.monthly_customer_rank(s.rentals, s.renter),
        "rentals_category_revenue": rentals.category_revenue(
            s.rentals, s.inventory, s.film, s.film_category, s.category
        ),
        "rentals_staff_performance": rentals.staff_performance(s.payments, s.staff),
        "rentals_customer_loyalty": rentals.customer_loyalty(s.rentals, s.renter),
        "rentals_customer_value": rentals.customer_value(s.rentals, s.payments, s.renter),
        "rentals_payment_recency": rentals.payment_recency(s.payments),
        "rentals_film_profitability": rentals.film_profitability(
            s.rentals, s.payments, s.inventory, s.film, s.actor, s.film_actor
        ),
    }
    return store_results(store, prefix, results)


# ---------------------------------------------------------------- runners on a table folder


def names_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = TableStore(spark, storage_root(spark))
    return names_report(spark, read_table(spark, base_dir, "baby_names"), store, f"names_report_{table_tag(base_dir)}")


def games_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = TableStore(spark, storage_root(spark))
    raw = read_table(spark, base_dir, "game_sales", GAMES_SCHEMA)
    return games_report(spark, raw, store, f"games_report_{table_tag(base_dir)}")


def rentals_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = TableStore(spark, storage_root(spark))
    return rentals_report(spark, base_dir, store, f"rentals_report_{table_tag(base_dir)}")
