"""Small whole numbers for the values of a key, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 1024


def number_keys(df: DataFrame, key: str, number: str) -> DataFrame:
    """The distinct values of ``key``, each with a ``number`` from 0 up, without gaps.

    Values are numbered in order within ranges of their hash, so numbers depend on the values alone. One
    row per range is brought together and broadcast.
    """
    spread = df.select(key).distinct().withColumn("_range", F.pmod(F.xxhash64(key), F.lit(RANGES)))
    sizes = spread.groupBy("_range").agg(F.count("*").alias("_n"))
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    return spread.join(F.broadcast(before), "_range").select(key, (F.col("_before") + place - 1).alias(number))
