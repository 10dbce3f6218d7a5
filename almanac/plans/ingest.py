"""Ingestion: clean and store the names table, store the games table, merge fact versions.

Every stored table goes through ``TableStore``: a new version is written next to the old one
and published only once complete, so readers never see a partial table and a rerun after a
failure simply writes the same content again.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.expressions import undo_double_decoding, year_month
from almanac.sources.store import TableStore, storage_root
from almanac.sources.tables import GAMES_SCHEMA, NAMES_SCHEMA, latest_per_key, read_table

IDS_PER_PART = 10_000_000  # ids in one range of a stored table; must not change for a table once stored
CHUNKS_PER_PART = 100  # pieces of a range that different tasks can write

RENTAL_COLUMNS = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update"]
PAYMENT_COLUMNS = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date", "last_update"]


def table_tag(base_dir: str) -> str:
    """A table-name-safe tag for an input folder, so results of different inputs never mix.

    The hash tells apart folders whose names differ in other characters only. Stored tables that grow by
    merging keep rows that have since left the folder; use a new folder, or a new table name, to start anew.
    """
    path = base_dir.rstrip("/")
    return f"{re.sub(r'[^A-Za-z0-9]+', '_', path).strip('_')}_{hashlib.sha256(path.encode()).hexdigest()[:10]}"


def clean_names(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw name counts into (clean rows, rejected rows with a reason).

    Rejected: a null count, or a gender that is not F or M once trimmed and upper-cased.
    Accepted rows get the trimmed name (case kept) and F or M; among rows equal in
    (name, gender, year) the smallest id is kept as ``source_id``.
    """
    g = F.upper(F.trim(F.col("gender")))
    reason = F.when(F.col("count").isNull(), F.lit("null count")).when(
        g.isNull() | ~g.isin("F", "M"), F.lit("bad gender")
    )
    tagged = raw.withColumn("_reason", reason)
    rejected = tagged.where(F.col("_reason").isNotNull()).select(*raw.columns, F.col("_reason").alias("reason"))
    accepted = tagged.where(F.col("_reason").isNull()).select(
        F.trim(F.col("name")).alias("name"), g.alias("gender"), "year", "count", "id"
    )
    first = accepted.groupBy("name", "gender", "year").agg(F.min(F.struct("id", "count")).alias("_k"))
    clean = first.select(
        "name", "gender", "year", F.col("_k.count").alias("count"), F.col("_k.id").alias("source_id")
    )
    return clean, rejected


def ingest_names(spark: SparkSession, raw: DataFrame, store: TableStore, table: str = "names_clean") -> DataFrame:
    """Clean ``raw``, store rejected rows in ``<table>_quarantine`` and replace ``table``."""
    clean, rejected = clean_names(raw)
    store.replace(f"{table}_quarantine", rejected)
    store.replace(table, clean)
    return store.read(table)


def ingest_games(spark: SparkSession, raw: DataFrame, store: TableStore, table: str = "games_clean") -> DataFrame:
    """Store each distinct release row once, every value passed through unchanged."""
    store.replace(table, raw.distinct())
    return store.read(table)


def merge_latest(
    store: TableStore, table: str, batch: DataFrame, keys: list[str], version: str, columns: list[str]
) -> DataFrame:
    """Merge ``batch`` into stored ``table``: one row per key, the greatest ``version`` wins.

    The merge is order-free and idempotent: the result depends only on the set of rows ever
    merged, so batches may come in any split and order, and a batch merged twice after a
    restart changes nothing. Every merge rewrites the table, which suits small ones.
    """
    incoming = batch.select(*columns)
    if store.exists(table):
        incoming = store.read(table).select(*columns).unionByName(incoming)
    store.replace(table, latest_per_key(incoming, keys, version))
    return store.read(table)


def id_ranges(key: str, ids_per_part: int) -> tuple[Column, Column]:
    """The part of a stored table that an id belongs to, and its chunk of that part."""
    return F.coalesce(F.floor(F.col(key) / ids_per_part), F.lit(0)), F.floor(F.col(key) * CHUNKS_PER_PART / ids_per_part)


def merge_by_id(
    store: TableStore,
    table: str,
    batch: DataFrame,
    keys: list[str],
    version: str,
    columns: list[str],
    ids_per_part: int = IDS_PER_PART,
) -> DataFrame:
    """``merge_latest`` for large tables whose first key is a growing id.

    The table is stored in ranges of that id. New rows mostly bring recent ids, so a batch rewrites
    a few ranges, however large the table has become.
    """
    store.update(table, batch.select(*columns), *id_ranges(keys[0], ids_per_part), lambda rows: latest_per_key(rows, ["_chunk", *keys], version))
    return store.read(table)


def clean_renters(renter: DataFrame) -> DataFrame:
    """Customer accounts with clean names and e-mail, and the person each belongs to.

    Accounts that share an e-mail address are one person, named by the smallest customer_id. Equal
    names alone link nothing, and an account without an address is its own person.
    """
    filled = lambda text: F.when(text != "", text)
    rows = renter.select(
        "customer_id",
        *[filled(F.upper(F.trim(c))).alias(c) for c in ("first_name", "last_name")],
        filled(F.lower(F.trim("email"))).alias("email"),
        "store_id", "active", "create_date",
    )
    people = rows.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("customer_id").alias("_first"))
    person = F.coalesce("_first", "customer_id").alias("person_id")
    return rows.join(people, "email", "left").select("customer_id", person, *rows.columns[1:])


def ingest_renters(renter: DataFrame, store: TableStore, table: str = "renters_clean") -> DataFrame:
    """Replace stored ``table`` with the cleaned customer accounts."""
    store.replace(table, clean_renters(renter))
    return store.read(table)


def repair_games(games: DataFrame, store: TableStore, table: str = "games_repaired") -> DataFrame:
    """Store ``games`` with titles and company names mended where their text was decoded twice."""
    mended = {c: undo_double_decoding(c) for c in ("name", "publisher", "developer")}
    store.replace(table, games.withColumns(mended))
    return store.read(table)


def extend_rental_mart(
    store: TableStore, table: str, rental: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Take a batch of rental and payment rows into a wide table with one row per rental.

    The batch is merged into stored current rentals and payments, and the wide table is built from
    these, split by month of rental. So any split into batches gives the same table, and a batch
    taken twice changes nothing.
    """
    rentals = merge_by_id(store, f"{table}_rentals", rental, ["rental_id"], "last_update", RENTAL_COLUMNS)
    payments = merge_by_id(store, f"{table}_payments", payment, ["payment_id"], "last_update", PAYMENT_COLUMNS)
    paid = payments.where(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("_payments"), F.sum("amount").alias("_paid")
    )
    copies = inventory.select("inventory_id", "film_id", "store_id")
    films = film.select("film_id", "title", "rental_rate")
    rows = rentals.join(copies, "inventory_id", "left").join(films, "film_id", "left").join(paid, "rental_id", "left")
    wide = rows.select(
        "rental_id", "customer_id", "inventory_id", "rental_date", "return_date",
        year_month("rental_date").alias("year_month"), "film_id", "store_id", "title", "rental_rate",
        F.coalesce("_payments", F.lit(0)).cast("long").alias("payments"),
        F.coalesce("_paid", F.lit(0)).cast("decimal(38,2)").alias("paid"),
    )
    store.replace(table, wide, split_by="year_month")
    return store.read(table)


# ---------------------------------------------------------------- runners on a table folder


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, storage_root(spark))


def names_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, base_dir, "baby_names", NAMES_SCHEMA)
    return ingest_names(spark, raw, _store(spark), f"names_clean_{table_tag(base_dir)}")


def games_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, base_dir, "game_sales", GAMES_SCHEMA)
    return ingest_games(spark, raw, _store(spark), f"games_clean_{table_tag(base_dir)}")


def rental_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    batch = read_table(spark, base_dir, "rental")
    return merge_by_id(
        _store(spark), f"rental_current_{table_tag(base_dir)}", batch, ["rental_id"], "last_update", RENTAL_COLUMNS
    )


def payment_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    batch = read_table(spark, base_dir, "payment")
    return merge_by_id(
        _store(spark), f"payment_current_{table_tag(base_dir)}", batch, ["payment_id"], "last_update", PAYMENT_COLUMNS
    )


def renter_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_renters(read_table(spark, base_dir, "renter"), _store(spark), f"renters_clean_{table_tag(base_dir)}")


def games_text_repair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    games = read_table(spark, base_dir, "game_sales", GAMES_SCHEMA)
    return repair_games(games, _store(spark), f"games_repaired_{table_tag(base_dir)}")


def rental_mart_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rental, payment, inventory, film = [read_table(spark, base_dir, t) for t in ("rental", "payment", "inventory", "film")]
    return extend_rental_mart(_store(spark), f"rental_mart_{table_tag(base_dir)}", rental, payment, inventory, film)
