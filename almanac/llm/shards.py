"""Cut a table into contiguous shards of nearly equal size, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.sources.store import written


def cut_into_shards(rows: DataFrame, order_by: list[str], size: Column, shards: int) -> DataFrame:
    """`rows` with their `size`, `shard` (from 0) and `slot`, the place in the shard without gaps.

    Rows are laid end to end in the order of `order_by`. A row goes to the shard in whose equal part of
    the total length its middle lies, so a shard's size is off by one row's size at most. Larger rows
    than a shard leave shards empty. Rows equal in `order_by` stand in any order. `size` must not be
    negative or null. Columns of the same names are replaced. All columns of `rows` are shuffled, so
    select what is needed first.

    The table is range-partitioned once. Each partition's totals give the size and rows before it, so
    only one row a partition and one a shard are brought together and broadcast. A value of
    `order_by` that most rows share is spread over several partitions.
    """
    others = [c for c in rows.columns if c not in ("size", "shard", "slot")]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.select(
        F.struct(*others).alias("row"), F.struct(*order_by, F.monotonically_increasing_id().alias("tie")).alias("key"),
        size.cast("long").alias("size"),
    )
    placed = written(keyed.repartitionByRange(parts, "key").withColumn("part", F.spark_partition_id()))

    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    earlier = Window.orderBy("part")
    before = totals.select(
        "part",
        (F.sum("bytes").over(earlier) - F.col("bytes")).alias("bytes_before"),
        (F.sum("n").over(earlier) - F.col("n")).alias("n_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("part").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(within)) - F.col("size")  # twice, to stay whole
    numbered = placed.join(F.broadcast(before), "part").select(
        "row", "size", "total", middle.alias("middle"), (F.col("n_before") + F.count("*").over(within)).alias("number")
    )
    shard = F.least(F.expr(f"middle * {shards} div greatest(2 * total, 1)"), F.lit(shards - 1)).cast("int")
    sharded = numbered.select("row", "size", shard.alias("shard"), "number")
    first = sharded.groupBy("shard").agg(F.min("number").alias("first"))
    return sharded.join(F.broadcast(first), "shard").select(
        "row.*", "size", "shard", (F.col("number") - F.col("first")).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder `shard=<n>` under `path`, its rows in the order of their slots."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
