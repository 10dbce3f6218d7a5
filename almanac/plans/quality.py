"""Rule checks on the rental store's fact tables; offending rows go to quarantine tables.

Each rule is an anti- or semi-join against the referenced table's distinct keys, so a check
costs one shuffle per rule and never compares rows pairwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.plans.ingest import table_tag
from almanac.sources.store import TableStore, storage_root
from almanac.sources.tables import read_table


def _missing(df: DataFrame, key: str, ref: DataFrame, ref_key: str) -> DataFrame:
    keys = ref.select(F.col(ref_key).alias(key)).distinct()
    return df.where(F.col(key).isNotNull()).join(keys, key, "left_anti")


def rental_violations(rental: DataFrame, inventory: DataFrame, renter: DataFrame, staff: DataFrame) -> DataFrame:
    """(rental_id, last_update, reason) for each distinct rental row and rule it breaks."""
    rows = rental.distinct()
    found = [
        _missing(rows, "inventory_id", inventory, "inventory_id").withColumn("reason", F.lit("unknown_inventory")),
        _missing(rows, "customer_id", renter, "customer_id").withColumn("reason", F.lit("unknown_customer")),
        _missing(rows, "staff_id", staff, "staff_id").withColumn("reason", F.lit("unknown_staff")),
        rows.where(F.col("return_date").isNotNull() & (F.col("return_date") < F.col("rental_date"))).withColumn(
            "reason", F.lit("return_before_rental")
        ),
    ]
    picked = [f.select("rental_id", "last_update", "reason") for f in found]
    return reduce(DataFrame.unionByName, picked).distinct()


def payment_violations(payment: DataFrame, rental: DataFrame, renter: DataFrame, staff: DataFrame) -> DataFrame:
    """(payment_id, reason) for each payment and rule it breaks; repeats reported once."""
    pairs = rental.select("rental_id", "customer_id").distinct()
    other = (
        payment.where(F.col("rental_id").isNotNull())
        .select("payment_id", "rental_id", F.col("customer_id").alias("_paid_by"))
        .join(pairs, "rental_id")
        .where(F.col("customer_id") != F.col("_paid_by"))
    )
    found = [
        payment.where(F.col("payment_date").isNull()).withColumn("reason", F.lit("no_date")),
        _missing(payment, "rental_id", rental, "rental_id").withColumn("reason", F.lit("unknown_rental")),
        other.withColumn("reason", F.lit("other_customer")),
        _missing(payment, "customer_id", renter, "customer_id").withColumn("reason", F.lit("unknown_customer")),
        _missing(payment, "staff_id", staff, "staff_id").withColumn("reason", F.lit("unknown_staff")),
    ]
    picked = [f.select("payment_id", "reason") for f in found]
    return reduce(DataFrame.unionByName, picked).distinct()


def rental_validate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    def t(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)

    store = TableStore(spark, storage_root(spark))
    name = f"rental_quarantine_{table_tag(base_dir)}"
    store.replace(name, rental_violations(t("rental"), t("inventory"), t("renter"), t("staff")))
    return store.read(name)


def payment_validate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    def t(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)

    store = TableStore(spark, storage_root(spark))
    name = f"payment_quarantine_{table_tag(base_dir)}"
    store.replace(name, payment_violations(t("payment"), t("rental"), t("renter"), t("staff")))
    return store.read(name)
