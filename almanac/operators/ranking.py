"""Ranks over a whole table and top-n rows per group.

A window with an ORDER BY but no PARTITION BY runs in a single task. ``global_rank`` instead
reduces the input to one row per distinct value, cuts the value range into ordered buckets
at approximate quantiles (a mergeable sketch, shipped as one row), ranks inside each bucket
in parallel and adds each bucket's offset, which comes from a table with one row per bucket.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.operators.scalars import attach


def global_rank(
    df: DataFrame,
    value: str,
    out: str,
    *,
    descending: bool = True,
    method: str = "rank",
    weight: str | Column | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Attach ``out``, the rank of ``value`` over the whole table.

    ``method``:

    * ``"rank"`` – 1 + number of rows with a strictly better value (ranks have gaps);
    * ``"dense"`` – 1 + number of distinct strictly better values;
    * ``"weighted"`` – 1 + sum of ``weight`` over rows with a strictly better value.

    Null values rank after all others: 1 + the total weight of the non-null rows.
    The number of buckets bounds the only single-task step (a window over bucket totals) and
    the broadcast table of bucket offsets.
    """
    v = F.col(value)
    if method == "rank":
        w = F.count(F.lit(1))
    elif method == "dense":
        w = F.lit(1).cast("long")
    elif method == "weighted":
        if weight is None:
            raise ValueError("weighted rank needs a weight column")
        wc = F.col(weight) if isinstance(weight, str) else weight
        w = F.sum(wc)
    else:
        raise ValueError(f"unknown rank method {method}")

    distinct = df.where(v.isNotNull()).groupBy(value).agg(w.cast("long").alias("_w"))
    keyed = distinct.withColumn("_key", v.cast("double"))
    # `buckets - 1` approximate quantiles of the distinct values, as one broadcast row
    probs = [i / buckets for i in range(1, buckets)]
    cuts = keyed.agg(F.percentile_approx("_key", probs, 4 * buckets).alias("_cuts"))
    # bucket = number of cuts strictly below the value: equal values share a bucket and
    # larger values never land in a lower one
    position = F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("_key")))
    bucket = (F.lit(buckets) - position) if descending else position
    bucketed = attach(keyed, cuts).withColumn("_b", bucket).drop("_cuts")
    order = v.desc() if descending else v.asc()
    inside = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("_inside", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    totals = bucketed.groupBy("_b").agg(F.sum("_w").alias("_bw"))
    # one row per bucket: the prefix sum runs on at most `buckets` rows
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", F.coalesce(F.sum("_bw").over(before), F.lit(0)).alias("_off"))
    ranks = bucketed.join(F.broadcast(offsets), "_b").select(
        v, (F.lit(1) + F.col("_off") + F.col("_inside")).cast("long").alias(out)
    )
    all_weight = distinct.agg(F.coalesce(F.sum("_w"), F.lit(0)).alias("_t"))
    joined = attach(df.join(ranks, value, "left"), all_weight)
    return joined.withColumn(
        out, F.when(v.isNull(), (F.lit(1) + F.col("_t")).cast("long")).otherwise(F.col(out))
    ).select(*df.columns, out)


def top_n_per_group(
    df: DataFrame, groups: list[str], order: list[Column], n: int, position: str = "position"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1 to n in ``position``.

    The filter on ``row_number`` lets Spark keep only n rows per group on each side of the
    shuffle, so even a group holding a third of the table ships n rows per partition.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def rank_large_groups(df: DataFrame, groups: list[str], value: str, out: str, total: str | None = None) -> DataFrame:
    """Rank ``value`` (largest first, with gaps) inside groups too large to sort in one task.

    Each group is first reduced to one row per distinct value with its number of rows. Only these few
    rows are ordered; their ranks are then joined back. ``total`` names an extra column for the group's
    sum of ``value``. Nulls rank last, and null groups are groups of their own.
    """
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*groups)
    better = group.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    added = [(F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).cast("long").alias(out)]
    if total:
        added.append(F.sum(F.col(value) * F.col("_n")).over(group).alias(total))
    keys = [*groups, value]
    ranks = counts.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *added)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    return df.join(ranks, same).drop(*[f"_key_{k}" for k in keys])


def rank_within(df: DataFrame, groups: list[str], order: list[Column], out: str, dense: bool = False) -> DataFrame:
    """Rank (with gaps, or dense) inside each group, as a bigint column."""
    w = Window.partitionBy(*groups).orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(out, fn.over(w).cast("long"))
