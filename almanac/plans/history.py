"""The full history of rentals: every version with the period in which it held.

``rental`` only ever gains rows, so how the table stood at any past moment can be answered for audits
and disputes, even if versions arrive late or out of order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.plans.ingest import IDS_PER_PART, RENTAL_COLUMNS, id_ranges, table_tag
from almanac.sources.store import TableStore, storage_root
from almanac.sources.tables import read_table


def as_periods(versions: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Each version of a key once, with ``valid_to``: when the next one takes over, null for the newest.

    A version holds from its ``version`` time, inclusive, to ``valid_to``, exclusive, so the periods of
    a key never overlap. Rows equal in key and time must be copies.
    """
    following = F.lead(version).over(Window.partitionBy(*keys).orderBy(version))
    return versions.dropDuplicates([*keys, version]).withColumn("valid_to", following)


def extend_rental_history(store: TableStore, table: str, batch: DataFrame, ids_per_part: int = IDS_PER_PART) -> DataFrame:
    """Add a batch of rental versions to the stored history and close the periods that they end.

    Only the id ranges that the batch touches are rewritten. Any split into batches, in any order, gives
    the same history, and a batch added twice changes nothing.
    """
    rows = batch.select(*RENTAL_COLUMNS).withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    ranges = id_ranges("rental_id", ids_per_part)
    store.update(table, rows, *ranges, lambda all_rows: as_periods(all_rows, ["_chunk", "rental_id"], "last_update"))
    return store.read(table)


def rentals_as_of(history: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """The rental table as it stood at each distinct moment: one row per moment and rental recorded by then.

    Each version is read once, whatever the number of moments, and yields a row for every moment in its
    period. No moments give no rows.
    """
    listed = F.array(*[F.lit(m).cast("timestamp_ntz") for m in sorted(set(moments))]).cast("array<timestamp_ntz>")
    holds = F.filter(listed, lambda m: (m >= F.col("last_update")) & (F.col("valid_to").isNull() | (m < F.col("valid_to"))))
    return history.withColumn("moment", F.explode(holds)).select(
        "moment", "rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id",
        F.col("last_update").alias("valid_from"), "valid_to",
    )


def new_years(history: DataFrame) -> list[dt.datetime]:
    """The start of every year after the first version's, up to the latest version."""
    first, last = history.agg(F.year(F.min("last_update")), F.year(F.max("last_update"))).first()
    return [] if first is None else [dt.datetime(year, 1, 1) for year in range(first + 1, last + 1)]


def rental_state_as_of_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the history of all rentals and show them as they stood at the start of each year."""
    store = TableStore(spark, storage_root(spark))
    history = extend_rental_history(store, f"rental_history_{table_tag(base_dir)}", read_table(spark, base_dir, "rental"))
    return rentals_as_of(history, new_years(history))
