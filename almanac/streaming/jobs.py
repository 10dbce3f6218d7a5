"""Streaming jobs over the rental and payment feeds.

All jobs read a folder of Parquet files as a stream, keep their progress in a checkpoint
folder and write through sinks that make a replayed micro-batch harmless:

* the Parquet file sink commits each batch once through its own log (exactly once);
* ``foreachBatch`` merges are idempotent: the merged table depends only on the set of rows
  ever merged, so a batch replayed after a stop changes nothing.

Each job accepts a ``trigger`` so the same code runs continuously (``processingTime``) or
drains what is there and stops (``availableNow``), and can be stopped and restarted at any
point without loss or double counting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from almanac.plans.ingest import PAYMENT_COLUMNS, RENTAL_COLUMNS, merge_by_id, merge_latest
from almanac.sources.store import TableStore
from almanac.sources.tables import latest_per_key

RENTAL_SCHEMA = T.StructType(
    [
        T.StructField("rental_id", T.LongType()),
        T.StructField("rental_date", T.TimestampNTZType()),
        T.StructField("inventory_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("return_date", T.TimestampNTZType()),
        T.StructField("staff_id", T.LongType()),
        T.StructField("last_update", T.TimestampNTZType()),
    ]
)

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("staff_id", T.LongType()),
        T.StructField("rental_id", T.LongType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("payment_date", T.TimestampNTZType()),
        T.StructField("last_update", T.TimestampNTZType()),
    ]
)


@dataclass
class StreamTarget:
    """Where a streaming job keeps its results and its progress."""

    store: TableStore
    table: str
    checkpoint: str


def read_feed(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream, optionally a bounded number of files per batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(df: DataFrame, target: StreamTarget, handler, mode: str, trigger: dict) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", target.checkpoint)
    return writer.foreachBatch(handler).trigger(**trigger).start()


def maintain_current_rentals(feed: DataFrame, target: StreamTarget, trigger: dict) -> StreamingQuery:
    """Keep ``target.table`` at one row per rental_id, its version with the greatest last_update.

    A late version never replaces a newer one, because each merge keeps the greatest
    last_update among everything merged so far.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_by_id(target.store, target.table, batch, ["rental_id"], "last_update", RENTAL_COLUMNS)

    return _start(feed, target, merge, "append", trigger)


def deduplicate_payments(feed: DataFrame, sink_folder: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append each payment_id exactly once to a Parquet folder.

    The state store remembers every payment_id seen, so a repeat arriving any time later is
    dropped; the file sink's commit log makes each batch's files appear exactly once.
    """
    once = feed.dropDuplicates(["payment_id"]).select(*PAYMENT_COLUMNS)
    return (
        once.writeStream.format("parquet")
        .option("path", sink_folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def _merge_updates(target: StreamTarget, keys: list[str]):
    # Updated aggregate rows carry the batch id; across batches the newest value per key wins.
    def merge(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        merge_latest(target.store, target.table, tagged, keys, "_batch", tagged.columns)

    return merge


def maintain_hourly_rentals(feed: DataFrame, target: StreamTarget, trigger: dict) -> StreamingQuery:
    """Distinct rentals per hour of rental_date, updated per batch; late rows still count.

    Versions of a rental share its rental_date, so deduplicating on rental_id first makes
    each rental count once however many versions or repeats arrive.
    """
    hour = F.make_dt_interval(F.lit(0), F.hour("rental_date"))  # as stored, whatever the session's time zone
    hourly = (
        feed.dropDuplicates(["rental_id"])
        .groupBy((F.to_date("rental_date").cast("timestamp_ntz") + hour).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    return _start(hourly, target, _merge_updates(target, ["hour_start"]), "update", trigger)


def maintain_daily_revenue(feed: DataFrame, target: StreamTarget, trigger: dict) -> StreamingQuery:
    """Payments and revenue per day and employee, each payment_id counted once."""
    daily = (
        feed.dropDuplicates(["payment_id"])
        .where(F.col("payment_date").isNotNull())
        .groupBy(F.to_date("payment_date").alias("day"), "staff_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(38,2)").alias("revenue"))
    )
    return _start(daily, target, _merge_updates(target, ["day", "staff_id"]), "update", trigger)


def record_rental_events(feed: DataFrame, sink_folder: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append one event (rental_id, customer_id, rental_date) per distinct rental_id."""
    events = feed.dropDuplicates(["rental_id"]).select("rental_id", "customer_id", "rental_date")
    return (
        events.writeStream.format("parquet")
        .option("path", sink_folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def divert_late_rentals(
    feed: DataFrame, live: StreamTarget, late_table: str, allowed_delay: str, trigger: dict
) -> StreamingQuery:
    """Send rental versions that arrive too far behind the stream to ``late_table``.

    The stream's progress is the greatest last_update among the timely versions of all
    batches before this one. A version whose last_update is older than progress minus
    ``allowed_delay`` is late: it goes to the late table, in a folder of its own batch, so a
    batch writes only its own late rows. Timely versions are merged into the live
    current-state table, and the new progress is the old one or the batch's newest timely
    version, whichever is later. A replayed batch finds its progress record already written
    and is skipped; read the late rows with ``read_late_rows``.
    """
    store = live.store
    delay = F.expr(f"INTERVAL {allowed_delay}")
    late_folder = store.path(late_table)

    def split(batch: DataFrame, batch_id: int) -> None:
        progress_marker = f"{live.table}_progress"
        progress = None
        if store.exists(progress_marker):
            done = store.read(progress_marker).agg(F.max("batch").alias("b"), F.max("progress").alias("p")).first()
            if done["b"] is not None and done["b"] >= batch_id:
                return
            progress = done["p"]
        if progress is None:
            timely = batch
            late = batch.where(F.lit(False))
        else:
            cutoff = F.lit(progress) - delay
            late = batch.where(F.col("last_update") < cutoff)
            timely = batch.where(F.col("last_update") >= cutoff)
        late.select(*RENTAL_COLUMNS).write.mode("overwrite").parquet(f"{late_folder}/batch={batch_id}")
        merge_by_id(store, live.table, timely, ["rental_id"], "last_update", RENTAL_COLUMNS)
        before = F.lit(progress).cast("timestamp_ntz")
        new_progress = timely.agg(F.greatest(F.max("last_update"), before).alias("progress")).withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        store.replace(progress_marker, new_progress)

    return _start(feed, live, split, "append", trigger)


def read_late_rows(store: TableStore, late_table: str) -> DataFrame:
    """The rows ``divert_late_rentals`` set aside, with the batch that brought each one."""
    fields = [f for f in RENTAL_SCHEMA.fields if f.name in RENTAL_COLUMNS]
    schema = T.StructType([*fields, T.StructField("batch", T.LongType())])
    return store.spark.read.schema(schema).parquet(store.path(late_table))


def maintain_settlements(rentals: DataFrame, payments: DataFrame, target: StreamTarget, trigger: dict) -> StreamingQuery:
    """Keep a ledger of both feeds, from which ``read_settlements`` tells what is paid for each rental.

    The ledger holds a rental's newest version and each payment that names it once. Entries are stored
    by ranges of rental_id, so a payment finds its rental however far apart they arrive, and a batch
    rewrites only the ranges it touches. Batches, restarts and the order of the feeds don't matter.
    """
    rented = rentals.select(
        "rental_id", F.lit(None).cast("long").alias("payment_id"), "customer_id",
        F.col("return_date").isNotNull().alias("returned"), F.lit(None).cast("decimal(10,2)").alias("amount"), "last_update",
    )
    paid = payments.where(F.col("rental_id").isNotNull()).select(
        "rental_id", "payment_id", F.lit(None).cast("long").alias("customer_id"),
        F.lit(None).cast("boolean").alias("returned"), "amount", "last_update",
    )
    entries = rented.unionByName(paid)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_by_id(target.store, target.table, batch, ["rental_id", "payment_id"], "last_update", entries.columns)

    return _start(entries, target, merge, "append", trigger)


def read_settlements(store: TableStore, table: str) -> DataFrame:
    """Per rental that has arrived: customer, whether it is returned, its payments and the sum paid."""
    rental = F.col("payment_id").isNull()
    per = store.read(table).groupBy("rental_id").agg(
        F.max(F.when(rental, F.col("customer_id"))).alias("customer_id"),
        F.max(F.when(rental, F.col("returned"))).alias("returned"),
        F.count("payment_id").alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("paid"),
    )
    return per.where(F.col("returned").isNotNull())


def watch_overdue_rentals(
    feed: DataFrame, inventory: DataFrame, film: DataFrame, target: StreamTarget, trigger: dict
) -> StreamingQuery:
    """Raise an alert for each rental kept longer than its film may be kept; read them with ``read_overdue_alerts``.

    The stream's clock is the greatest last_update seen. A batch alerts for two kinds of rentals: those
    it brings, and open ones that fell due since the clock's last reading, which need no new row. Stored
    loans name the batch that brought their newest version, so one filter finds both kinds in one pass.

    Each batch writes what it found to a folder of its own: alerts, and withdrawals of earlier ones whose
    rental turns out to have come back in time. These rows depend on the merged loans, the clock before
    the batch and earlier batches alone, so a batch repeated after a stop writes the same ones again.
    """
    store, clock_table = target.store, f"{target.table}_clock"
    films = film.select("film_id", "rental_duration")
    terms = inventory.select("inventory_id", "film_id").join(films, "film_id")

    def watch(batch: DataFrame, batch_id: int) -> None:
        before = store.read(clock_table).first() if store.exists(clock_table) else None
        if before is not None and before["batch"] >= batch_id:
            return
        seen = batch.agg(F.max("last_update"), F.min("rental_id"), F.max("rental_id")).first()
        if seen[0] is None:
            return
        was = before["clock"] if before is not None else None
        now = seen[0] if was is None else max(was, seen[0])
        loans = batch.join(terms, "inventory_id", "left").select(
            "rental_id", "customer_id", "film_id",
            (F.col("rental_date") + F.make_dt_interval(F.col("rental_duration"))).alias("due"), "return_date", "last_update",
            F.lit(batch_id).cast("long").alias("brought_by"),
        )
        loans = merge_by_id(store, f"{target.table}_loans", loans, ["rental_id"], "last_update", loans.columns)

        open_due = F.col("return_date").isNull() & (F.col("due") < F.lit(now))
        overdue = F.coalesce(open_due | (F.col("return_date") > F.col("due")), F.lit(False))
        brought, alerted = F.col("brought_by") == batch_id, F.lit(False)
        if was is None:
            checked = loans.where(brought)
        else:
            checked = loans.where(brought | (open_due & (F.col("due") >= F.lit(was))))
            near = F.col("rental_id").between(seen[1], seen[2]) & (F.col("batch") < batch_id)
            earlier = _overdue_log(store, target.table).where(near).select("rental_id").distinct()
            checked = checked.join(earlier.withColumn("alerted", F.lit(True)), "rental_id", "left")
            alerted = F.coalesce("alerted", F.lit(False))
        found = checked.where(overdue | alerted).select(
            "rental_id", "customer_id", "film_id", "due", F.col("return_date").isNotNull().alias("returned"), overdue.alias("overdue")
        )
        found.write.mode("overwrite").parquet(f"{store.path(target.table)}/batch={batch_id}")
        reading = store.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(now).alias("clock"))
        store.replace(clock_table, reading)

    return _start(feed, target, watch, "append", trigger)


def _overdue_log(store: TableStore, table: str) -> DataFrame:
    schema = "rental_id long, customer_id long, film_id long, due timestamp_ntz, returned boolean, overdue boolean, batch long"
    return store.spark.read.schema(schema).parquet(store.path(table))


def read_overdue_alerts(store: TableStore, table: str) -> DataFrame:
    """The alerts of ``watch_overdue_rentals`` that stand: one row per rental, as its newest batch left it."""
    return latest_per_key(_overdue_log(store, table), ["rental_id"], "batch").where("overdue").drop("overdue", "batch")
