"""Merges by id range, customer and title cleaning, the payment ledger, band totals and the births forecast."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from almanac.functions.expressions import undo_double_decoding
from almanac.operators.ranking import rank_large_groups
from almanac.plans.ingest import clean_renters, extend_rental_mart, merge_by_id
from almanac.sources.store import TableStore
from almanac.sources.tables import current_payments, read_table
from almanac.streaming import jobs


def test_merge_rewrites_only_the_ranges_of_its_ids(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    merge = lambda rows: merge_by_id(
        store, "t", spark.createDataFrame(rows, "id long, v long, text string"), ["id"], "v", ["id", "v", "text"], ids_per_part=10
    )
    merge([(1, 1, "a"), (12, 1, "b"), (25, 1, None)])
    first = {p: p.read_bytes() for p in Path(tmp_path, "t/data/v=0").rglob("*.parquet")}
    rows = sorted(merge([(12, 2, "new"), (12, 1, "b"), (13, 1, "c")]).collect())
    assert [tuple(r) for r in rows] == [(1, 1, "a"), (12, 2, "new"), (13, 1, "c"), (25, 1, None)]
    assert [p.name for p in Path(tmp_path, "t/data/v=1").iterdir() if p.is_dir()] == ["_part=1"]
    assert first == {p: p.read_bytes() for p in Path(tmp_path, "t/data/v=0").rglob("*.parquet")}
    assert sorted(merge([(12, 1, "b")]).collect()) == rows  # an old version changes nothing
    assert sorted(merge([]).collect()) == rows


def test_merge_into_an_empty_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    empty = spark.createDataFrame([], "id long, v long")
    assert merge_by_id(store, "t", empty, ["id"], "v", ["id", "v"]).collect() == []
    assert merge_by_id(store, "t", spark.range(1).withColumn("v", F.lit(1)), ["id"], "v", ["id", "v"]).count() == 1


def test_mart_is_the_same_for_any_split_into_batches(spark, sf0001, tmp_path):
    rental, payment, inventory, film = [read_table(spark, sf0001, t) for t in ("rental", "payment", "inventory", "film")]
    store = TableStore(spark, str(tmp_path))
    whole = extend_rental_mart(store, "whole", rental, payment, inventory, film)
    late, early = rental.where("rental_id % 3 = 0"), rental.where("rental_id % 3 != 0")
    extend_rental_mart(store, "split", late, payment.where("payment_id % 2 = 0"), inventory, film)
    split = extend_rental_mart(store, "split", early, payment, inventory, film)
    assert split.count() == rental.select("rental_id").distinct().count()
    assert split.exceptAll(whole).isEmpty() and whole.exceptAll(split).isEmpty()


def test_accounts_with_one_address_are_one_person(spark):
    created = dt.datetime(2020, 1, 1)
    rows = [  # made-up customers
        (7, " zoé ", "Roux", "A@x.org ", 1, True, created),
        (3, "ZOÉ", None, "a@X.org", 2, False, created),
        (9, "ZOÉ", "ROUX", "  ", 1, True, created),
        (8, "ZOÉ", "ROUX", None, 1, True, created),
    ]
    schema = "customer_id long, first_name string, last_name string, email string, store_id long, active boolean, create_date timestamp_ntz"
    got = {r.customer_id: tuple(r)[1:5] for r in clean_renters(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        7: (3, "ZOÉ", "ROUX", "a@x.org"), 3: (3, "ZOÉ", None, "a@x.org"), 9: (9, "ZOÉ", "ROUX", None), 8: (8, "ZOÉ", "ROUX", None),
    }


def test_double_decoding_is_undone_once(spark):
    twice = lambda text: text.encode().decode("latin-1")
    texts = {  # deliberately damaged text and its original
        twice("Mörk"): "Mörk", twice(twice("é")): twice("é"), twice("“Ω”"): "“Ω”", "Café": "Café", "Ω" + twice("ö"): "Ω" + twice("ö"),
        "plain ": "plain ", "": "", None: None, twice("a\nü"): "a\nü", "Ã": "Ã", "í \u0080": "í \u0080",
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r[0]: r[1] for r in df.select("text", undo_double_decoding("text")).collect()}
    assert got == texts


def test_ranks_of_large_groups(spark):
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", 1), ("a", None), (None, 2), (None, 3)], "g string, n long")
    got = rank_large_groups(df, ["g"], "n", "place", total="sum").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        ("a", 5, 1, 11), ("a", 5, 1, 11), ("a", 1, 3, 11), ("a", None, 4, 11), (None, 3, 1, 5), (None, 2, 2, 5),
    ]))


def test_ledger_joins_payments_and_rentals_in_any_order(spark, sf0001, tmp_path):
    """Payments come first, in one part twice; the job stops between two batches."""
    rental, payment = read_table(spark, sf0001, "rental"), read_table(spark, sf0001, "payment")
    target = jobs.StreamTarget(TableStore(spark, f"{tmp_path}/store"), "ledger", f"{tmp_path}/checkpoint")
    folders = {"r": f"{tmp_path}/r", "p": f"{tmp_path}/p"}

    def run() -> None:
        feeds = jobs.read_feed(spark, folders["r"], jobs.RENTAL_SCHEMA), jobs.read_feed(spark, folders["p"], jobs.PAYMENT_SCHEMA)
        jobs.maintain_settlements(*feeds, target, {"availableNow": True}).awaitTermination()

    rental.limit(0).write.parquet(folders["r"])
    payment.write.parquet(folders["p"])
    run()
    assert jobs.read_settlements(target.store, "ledger").isEmpty()
    rental.write.mode("append").parquet(folders["r"])
    payment.where("payment_id % 2 = 0").write.mode("append").parquet(folders["p"])
    run()
    paid = current_payments(payment).groupBy("rental_id").agg(F.count("*").alias("n"), F.sum("amount").alias("sum"))
    last = rental.groupBy("rental_id").agg(F.max_by(F.struct("customer_id", F.col("return_date").isNotNull()), "last_update").alias("r"))
    want = last.join(paid, "rental_id", "left").select("rental_id", "r.*", F.coalesce("n", F.lit(0)), F.coalesce("sum", F.lit(0)))
    assert sorted(map(tuple, jobs.read_settlements(target.store, "ledger").collect())) == sorted(map(tuple, want.collect()))


def test_merge_shuffles_rows_once(spark, tmp_path, monkeypatch):
    plans = []
    write = DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        plans.append((path, self._df._jdf.queryExecution().executedPlan().toString()))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    store = TableStore(spark, str(tmp_path))
    for version in (1, 2):
        batch = spark.range(0, 40, version).selectExpr("id", f"{version} AS version")
        merged = merge_by_id(store, "t", batch, ["id"], "version", ["id", "version"], ids_per_part=10)
    assert [plan.count("Exchange") for path, plan in plans if "/data/" in path] == [1, 1]
    assert sorted(map(tuple, merged.collect())) == [(i, 2 - i % 2) for i in range(40)]
