"""Column profiles of any flat table in one aggregate pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions.expressions import value_text

_COMPARABLE_NESTED = (T.ArrayType, T.MapType, T.StructType)


def profile_columns(
    df: DataFrame,
    *,
    missing_pct: bool = False,
    approx_distinct_rsd: float | None = None,
) -> DataFrame:
    """One row per column: nulls, distinct non-null values, minimum and maximum as text.

    All columns are profiled by a single aggregate, so the table is scanned once however wide
    it is. Exact distinct counts make Spark expand each row once per column before the shuffle;
    pass ``approx_distinct_rsd`` to use HyperLogLog++ sketches instead, which merge map-side
    and keep the shuffle at one sketch per column and partition.

    ``missing_pct`` replaces the null count by 100 × nulls / rows, rounded to 2 decimals with
    halves to even (null for an empty table).
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if approx_distinct_rsd is not None:
            aggs.append(F.approx_count_distinct(c, approx_distinct_rsd).alias(f"_d{i}"))
        else:
            aggs.append(F.count_distinct(c).alias(f"_d{i}"))
        if isinstance(f.dataType, _COMPARABLE_NESTED):
            aggs.append(F.lit(None).cast("string").alias(f"_lo{i}"))
            aggs.append(F.lit(None).cast("string").alias(f"_hi{i}"))
        else:
            aggs.append(value_text(F.min(c), f.dataType).alias(f"_lo{i}"))
            aggs.append(value_text(F.max(c), f.dataType).alias(f"_hi{i}"))
    wide = df.agg(*aggs)
    missing = "missing_pct" if missing_pct else "missing_values"
    rows = []
    for i, f in enumerate(fields):
        if missing_pct:
            pct = F.when(F.col("_rows") > 0, F.col(f"_n{i}") * 100.0 / F.col("_rows"))
            miss = F.bround(pct, 2)
        else:
            miss = F.col(f"_n{i}").cast("long")
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                miss.alias(missing),
                F.col(f"_d{i}").cast("long").alias("distinct_values"),
                F.col(f"_lo{i}").alias("min_value"),
                F.col(f"_hi{i}").alias("max_value"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))
