"""Parquet tables and current-state views of the rental store's versioned fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas of the two flat analysis inputs; readers never infer types.
NAMES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

GAMES_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("developer", T.StringType()),
        T.StructField("critic_score", T.DoubleType()),
        T.StructField("user_score", T.DoubleType()),
        T.StructField("total_shipped", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Keep, for every key, the row with the greatest ``version``.

    Each column is picked by its own ``max_by``. Rows are combined before the single shuffle on the
    key, so a key that arrives many times costs one row per partition on the wire, and columns that
    a query never reads are neither aggregated nor scanned. Rows equal in key and version must be
    copies of each other; exact repeats collapse. A null in the newest version stays null.
    """
    picks = [F.max_by(c, version).alias(c) for c in df.columns if c not in keys and c != version]
    return df.groupBy(*keys).agg(F.max(version).alias(version), *picks).select(*df.columns)


def current_rentals(rental: DataFrame) -> DataFrame:
    """One row per rental_id: its version with the greatest last_update."""
    return latest_per_key(rental, ["rental_id"], "last_update")


def current_payments(payment: DataFrame) -> DataFrame:
    """One row per payment_id: repeated deliveries collapse, the newest version wins."""
    return latest_per_key(payment, ["payment_id"], "last_update")
