"""Spellings of names that lie close together, and the phases of each name's popularity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.plans.ingest import clean_names
from almanac.sources.tables import NAMES_SCHEMA, read_table


def spelling_variants(names: DataFrame) -> DataFrame:
    """Pairs of names of one sex that differ by one character: inserted, removed or replaced.

    `names` has gender, name and count. Names are compared in lower case; accents count, and swapped
    neighbours are two edits. `name` is the one with more births, or the first by code point.

    Names are never compared pair by pair. Every name is filed under what is left when one character
    is taken out: two names that differ in one place share the rest and the place, and a name with a
    character more leaves the other one. At most one name per character of the alphabet shares a file.
    """
    births = names.groupBy("gender", F.lower("name").alias("name")).agg(F.sum("count").cast("long").alias("births"))
    at = F.explode(F.sequence(F.lit(1), F.length("name")))
    places = births.where("name != ''").withColumn("at", at).withColumn(
        "rest", F.expr("concat(substr(name, 1, at - 1), substr(name, at + 1))")
    )
    other = births.select("gender", F.col("name").alias("other"), F.col("births").alias("other_births"))
    other_places = places.select("gender", "at", "rest", F.col("name").alias("other"), F.col("births").alias("other_births"))
    replaced = places.join(other_places, ["gender", "at", "rest"]).where("name < other")
    shorter = places.select("gender", "name", "births", "rest").distinct()  # in a run of equal characters each leaves the same
    removed = shorter.join(other.withColumn("rest", F.col("other")), ["gender", "rest"])
    columns = ["gender", "name", "births", "other", "other_births"]
    first = (F.col("births") > F.col("other_births")) | ((F.col("births") == F.col("other_births")) & (F.col("name") < F.col("other")))
    return replaced.select(*columns).unionByName(removed.select(*columns)).select(
        "gender",
        F.when(first, F.col("name")).otherwise(F.col("other")).alias("name"),
        F.when(first, F.col("other")).otherwise(F.col("name")).alias("variant"),
        F.greatest("births", "other_births").alias("name_births"),
        F.least("births", "other_births").alias("variant_births"),
    )


def split_trend(years: np.ndarray, values: np.ndarray, shortest: int = 5, penalty: float = 0.5) -> list[tuple[int, int, float]]:
    """The cheapest split of a series into straight pieces: (first, end, slope) of each piece.

    The cost is the sum of squared deviations from each piece's least-squares line plus `penalty` a
    piece. Every end is combined with every start by dynamic programming, so no better split exists.
    """
    n = len(years)
    x, y = years - years.mean(), values - values.mean()
    sums = np.zeros((5, n + 1))
    np.cumsum([x, y, x * x, x * y, y * y], axis=1, out=sums[:, 1:])
    best, start, slopes = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1)
    best[0] = 0
    for end in range(shortest, n + 1):
        first = np.arange(end - shortest + 1)
        size = end - first
        sx, sy, sxx, sxy, syy = sums[:, end, None] - sums[:, first]
        slope = (sxy - sx * sy / size) / (sxx - sx * sx / size)
        cost = best[first] + np.maximum(syy - sy * sy / size - slope * (sxy - sx * sy / size), 0) + penalty
        at = int(cost.argmin())
        best[end], start[end], slopes[end] = cost[at], first[at], slope[at]
    pieces, end = [], n
    while end > 0:
        pieces.append((int(start[end]), end, float(slopes[end])))
        end = start[end]
    return pieces[::-1]


def trend_breaks(names: DataFrame, shortest: int = 5, penalty: float = 0.5) -> DataFrame:
    """Each name's years in phases of steady growth or decline, one row per phase.

    `names` has one row per name, gender and year; rows without births are left out, as are names with
    fewer than `shortest` years. A name's series holds one number a year, so it always fits one task;
    the names are spread over all of them.
    """
    series = (
        names.where("count > 0").groupBy("name", "gender")
        .agg(F.sort_array(F.collect_list(F.struct("year", F.log("count").alias("births")))).alias("s"))
        .where(F.size("s") >= shortest).select("name", "gender", F.col("s.year").alias("years"), F.col("s.births").alias("births"))
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, phases = [], []
            for row, (years, births) in enumerate(zip(batch.column("years"), batch.column("births"))):
                years, births = years.values.to_numpy(), births.values.to_numpy()
                for phase, (first, end, slope) in enumerate(split_trend(years, births, shortest, penalty), 1):
                    rows.append(row)
                    phases.append((phase, years[first], years[end - 1], end - first, np.expm1(slope) * 100))
            columns = zip(*phases) if phases else [()] * 5
            kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c).take(pa.array(rows, pa.int64())) for c in ("name", "gender")],
                 *[pa.array(c, kind) for c, kind in zip(columns, kinds)]],
                ["name", "gender", "phase", "first_year", "last_year", "years", "growth_pct"],
            )

    return series.mapInArrow(
        split, "name string, gender string, phase int, first_year int, last_year int, years long, growth_pct double"
    )


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_names(read_table(spark, base_dir, "baby_names", NAMES_SCHEMA))[0]


def spelling_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spelling_variants(_clean(spark, base_dir))


def trend_breaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend_breaks(_clean(spark, base_dir))
