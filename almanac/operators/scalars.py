"""Attach whole-table scalars (a one-row aggregate) to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row by construction), so the
    broadcast is a single row whatever the size of the data.
    """
    return df.crossJoin(F.broadcast(one_row))
