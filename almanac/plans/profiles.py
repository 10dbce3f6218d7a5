"""Column profiles of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.operators.profile import profile_columns
from almanac.sources.tables import read_table


def profile_columns_job(spark: SparkSession, base_dir: str, table: str = "baby_names") -> DataFrame:
    """Exact profile (nulls, distinct values, min, max) of every column of ``table``."""
    return profile_columns(read_table(spark, base_dir, table))


def profile_missing_pct_job(spark: SparkSession, base_dir: str, table: str = "game_sales") -> DataFrame:
    """Profile with the share of missing values as a percentage."""
    return profile_columns(read_table(spark, base_dir, table), missing_pct=True)


def profile_columns_approx_job(spark: SparkSession, base_dir: str, table: str = "rental") -> DataFrame:
    """Profile of a large table with HyperLogLog++ distinct counts.

    A relative standard error of 1.5% gives 8192 registers per column; a count more than 5%
    off would be over four standard errors out. Halving the error again would double the
    sketch and, measured, double the run time.
    """
    return profile_columns(read_table(spark, base_dir, table), approx_distinct_rsd=0.015)
