"""CSV readers and streaming jobs on small built inputs: round trips, quarantine and exactly-once."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from almanac.sources.csv import read_games_csv, read_names_csv
from almanac.sources.store import TableStore
from almanac.sources.tables import NAMES_SCHEMA, latest_per_key
from almanac.streaming import jobs


def _folder() -> str:
    return tempfile.mkdtemp(prefix="almanac-io-")


def test_names_csv_round_trip(spark):
    rows = [(1, "Mary", 1880, "F", 7065), (2, "Anna", 1880, "F", 2604), (3, " Zoë ", 2014, "M", 5), (4, "Ed", 1999, "M", None)]
    df = spark.createDataFrame(rows, NAMES_SCHEMA)
    path = f"{_folder()}/names"
    (
        df.coalesce(1).write.option("header", True).option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    back = read_names_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_games_csv_quarantines_bad_lines(spark):
    folder = _folder()
    # made-up export lines: a quoted title with a comma and doubled quotes, a Latin-1 letter,
    # missing-value tokens, a score that is not a number and a line with too few fields
    text = (
        "Rank,Name,Platform,Publisher,Developer,Critic_Score,User_Score,Total_Shipped,Year\n"
        '1,"Quest, the ""Return""",PS4,Acme,Studio A,9.1,N/A,20.5,2015\n'
        "2,Caf\xe9 Racer,PC,Beta,Studio B,,NA,1.25,2003\n"
        "3,Broken Score,PC,Beta,Studio B,abc,7.0,0.5,2001\n"
        "4,Too Short,PC\n"
    )
    with open(f"{folder}/games.csv", "wb") as fh:
        fh.write(text.encode("latin-1"))
    quarantine = f"{folder}/quarantine"
    good = read_games_csv(spark, f"{folder}/games.csv", quarantine)
    rows = {r["rank"]: r for r in good.collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["name"] == 'Quest, the "Return"' and rows[1]["user_score"] is None
    assert rows[1]["critic_score"] == 9.1 and rows[1]["total_shipped"] == 20.5 and rows[1]["year"] == 2015
    assert rows[2]["name"] == "Café Racer" and rows[2]["critic_score"] is None
    bad = sorted(r.reason for r in spark.read.parquet(quarantine).collect())
    assert bad == ["bad critic_score", "malformed line"]


def _write_feed(folder: str, batches: list[list[tuple]], schema) -> None:
    """One Parquet file per batch, written in order so the file source reads them in order."""
    os.makedirs(folder, exist_ok=True)
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType.simpleString())) for f in schema.fields])
    for i, rows in enumerate(batches):
        frame = pd.DataFrame(rows, columns=[f.name for f in schema.fields])
        pq.write_table(pa.Table.from_pandas(frame, schema=arrow_schema, preserve_index=False), f"{folder}/part-{i:03d}.parquet")


def _arrow_type(spark_type: str):
    if spark_type == "bigint":
        return pa.int64()
    if spark_type.startswith("decimal"):
        return pa.decimal128(10, 2)
    return pa.timestamp("us")


def _drain(start) -> None:
    """Run one micro-batch, stop, then restart from the checkpoint and drain the rest."""
    first = start({"processingTime": "0 seconds"})
    while first.isActive and not first.recentProgress:
        first.awaitTermination(0.2)
    first.stop()
    start({"availableNow": True}).awaitTermination()


def test_current_rentals_stream_equals_batch_merge(spark):
    root = _folder()
    t = dt.datetime(2005, 6, 1, 10, 0)
    v1, v2, v3 = t + dt.timedelta(days=1), t + dt.timedelta(days=2), t + dt.timedelta(days=3)
    batches = [
        [(1, t, 10, 5, None, 1, v1), (2, t, 11, 6, None, 1, v1)],
        [(1, t, 10, 5, v2, 1, v2), (1, t, 10, 5, v2, 1, v2)],  # a newer version, delivered twice
        [(1, t, 10, 5, None, 1, v1), (3, t, 12, 7, v3, 2, v3)],  # an older version arrives late
    ]
    _write_feed(f"{root}/feed", batches, jobs.RENTAL_SCHEMA)
    target = jobs.StreamTarget(TableStore(spark, f"{root}/store"), "rental_current", f"{root}/checkpoint")

    def start(trigger):
        feed = jobs.read_feed(spark, f"{root}/feed", jobs.RENTAL_SCHEMA, files_per_batch=1)
        return jobs.maintain_current_rentals(feed, target, trigger)

    _drain(start)
    got = sorted(target.store.read("rental_current").collect())
    every = spark.createDataFrame([r for b in batches for r in b], jobs.RENTAL_SCHEMA)
    want = sorted(latest_per_key(every, ["rental_id"], "last_update").collect())
    assert got == want
    assert {r.rental_id: r.return_date for r in got}[1] == v2


def test_payment_stream_appends_each_payment_once(spark):
    root = _folder()
    t = dt.datetime(2005, 6, 1, 10, 0)

    def pay(pid, amt):
        return (pid, 5, 1, 100 + pid, Decimal(amt), t, t)

    batches = [[pay(1, "2.99"), pay(2, "0.99")], [pay(2, "0.99"), pay(3, "4.99")], [pay(1, "2.99"), pay(3, "4.99")]]
    _write_feed(f"{root}/feed", batches, jobs.PAYMENT_SCHEMA)

    def start(trigger):
        feed = jobs.read_feed(spark, f"{root}/feed", jobs.PAYMENT_SCHEMA, files_per_batch=1)
        return jobs.deduplicate_payments(feed, f"{root}/out", f"{root}/checkpoint", trigger)

    _drain(start)
    out = spark.read.parquet(f"{root}/out")
    assert sorted(r.payment_id for r in out.collect()) == [1, 2, 3]


def test_hourly_counts_count_each_rental_once_despite_late_rows(spark):
    root = _folder()
    h = dt.datetime(2005, 6, 1, 10, 15)

    def row(rid, ts, upd):
        return (rid, ts, 1, 1, None, 1, upd)

    batches = [
        [row(1, h, h), row(2, h, h)],
        [row(3, h + dt.timedelta(hours=5), h), row(1, h, h + dt.timedelta(days=1))],  # a new version of 1
        [row(4, h + dt.timedelta(minutes=30), h)],  # late for hour 10, still counted
    ]
    _write_feed(f"{root}/feed", batches, jobs.RENTAL_SCHEMA)
    target = jobs.StreamTarget(TableStore(spark, f"{root}/store"), "hourly", f"{root}/checkpoint")

    def start(trigger):
        feed = jobs.read_feed(spark, f"{root}/feed", jobs.RENTAL_SCHEMA, files_per_batch=1)
        return jobs.maintain_hourly_rentals(feed, target, trigger)

    _drain(start)
    got = {r.hour_start: r.rentals for r in target.store.read("hourly").collect()}
    assert got == {dt.datetime(2005, 6, 1, 10): 3, dt.datetime(2005, 6, 1, 15): 1}


def test_late_rows_are_diverted(spark):
    root = _folder()
    t = dt.datetime(2005, 6, 10, 12, 0)

    def row(rid, upd):
        return (rid, t, 1, 1, None, 1, upd)

    batches = [
        [row(1, t), row(2, t + dt.timedelta(days=2))],
        [row(3, t - dt.timedelta(days=5)), row(4, t + dt.timedelta(days=1, hours=12))],
    ]
    _write_feed(f"{root}/feed", batches, jobs.RENTAL_SCHEMA)
    store = TableStore(spark, f"{root}/store")
    live = jobs.StreamTarget(store, "rental_live", f"{root}/checkpoint")

    def start(trigger):
        feed = jobs.read_feed(spark, f"{root}/feed", jobs.RENTAL_SCHEMA, files_per_batch=1)
        return jobs.divert_late_rentals(feed, live, "rental_late", "1 day", trigger)

    _drain(start)
    assert sorted(r.rental_id for r in store.read("rental_live").collect()) == [1, 2, 4]
    assert [(r.rental_id, r.batch) for r in jobs.read_late_rows(store, "rental_late").collect()] == [(3, 1)]
    assert store.read("rental_live").where(F.col("rental_id") == 3).count() == 0
