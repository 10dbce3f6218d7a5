"""Small column helpers shared by the operators that use built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\u000b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often it is used, inside lambdas too."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_between(text: Column, separators: str) -> Column:
    """The words between runs of the given characters (the inside of a regular-expression class)."""
    return F.array_remove(F.split(text, f"[{separators}]+"), "")


def small_table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A few rows of literals as a table."""
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
