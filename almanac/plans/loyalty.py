"""What customers rent together, how long they stay, and what to suggest to them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators.numbering import number_keys
from almanac.operators.ranking import top_n_per_group
from almanac.operators.scalars import attach
from almanac.sources.store import checkpointed
from almanac.sources.tables import current_rentals, read_table

MOST_CELLS = 20_000_000
FILMS_PER_BLOCK = 50_000


def customer_survival(rentals: DataFrame, quiet_days: int = 180) -> DataFrame:
    """The share of customers who stay longer than each number of days (product-limit estimate).

    A stay runs from a customer's first to last rental. Who has rented in the last `quiet_days` before
    the latest rental of all is still a customer; such a stay counts as long as it has lasted. One row
    per length of stay at which customers were lost. The last steps see one row per day of stay only.
    """
    stays = rentals.groupBy("customer_id").agg(F.min("rental_date").alias("first"), F.max("rental_date").alias("last"))
    stays = attach(stays, rentals.agg(F.max("rental_date").alias("now"))).select(
        F.expr("timestampdiff(DAY, first, last)").cast("long").alias("days"),
        (F.col("last") < F.col("now") - F.make_dt_interval(F.lit(quiet_days))).cast("long").alias("lost"),
    )
    by_days = stays.groupBy("days").agg(F.count("*").alias("customers"), F.sum("lost").alias("lost"))
    at_risk = F.sum("customers").over(Window.orderBy(F.desc("days")))
    steps = by_days.withColumn("at_risk", at_risk).where("lost > 0")
    survival = F.product(1 - F.col("lost") / F.col("at_risk")).over(Window.orderBy("days"))
    return steps.select("days", "at_risk", "lost", survival.alias("survival"))


def _films_by_customer(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each customer's films, once each; unknown copies drop."""
    return rentals.join(inventory.select("inventory_id", "film_id"), "inventory_id").select("customer_id", "film_id").distinct()


def _owned(lists: pa.Array, films: int) -> np.ndarray:
    """Lists of film numbers as a table of zeros and ones, one row per list."""
    table = np.zeros((len(lists), films), np.float32)
    table[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1
    return table


def _count_pairs(baskets: DataFrame, films: int) -> DataFrame:
    """Rows (a, b, n): in how many baskets two films are together. A task adds up all its baskets first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((films, films), np.int64)
        for batch in batches:
            owned = _owned(batch.column(0), films)
            total += (owned.T @ owned).astype(np.int64)
        a, b = np.nonzero(np.triu(total, 1))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total[a, b])], ["a", "b", "n"])

    return baskets.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _count_triples(baskets: DataFrame, films: int, pairs: np.ndarray) -> DataFrame:
    """Rows (a, b, c, n) for triples of which every two films are a frequent pair.

    `pairs` marks frequent pairs a < b. First films are dealt into groups whose counters fit a task;
    each group reads the baskets once.
    """
    groups, size = [[]], 0
    for film in np.flatnonzero(pairs.sum(1) > 1):
        cells = int(pairs[film].sum()) ** 2
        if groups[-1] and size + cells > MOST_CELLS:
            groups.append([])
            size = 0
        groups[-1].append(int(film))
        size += cells
    counted = None
    for group in groups:

        def count(batches: Iterator[pa.RecordBatch], group=tuple(group)) -> Iterator[pa.RecordBatch]:
            partners = {film: np.flatnonzero(pairs[film]) for film in group}
            totals = {film: np.zeros((len(p), len(p)), np.int32) for film, p in partners.items()}
            for batch in batches:
                owned = _owned(batch.column(0), films)
                for film, others in partners.items():
                    with_film = owned[owned[:, film] > 0][:, others]
                    totals[film] += (with_film.T @ with_film).astype(np.int32)
            for film, others in partners.items():
                b, c = np.nonzero(totals[film] * pairs[np.ix_(others, others)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(b), film)), pa.array(others[b]), pa.array(others[c]), pa.array(totals[film][b, c].astype(np.int64))],
                    ["a", "b", "c", "n"],
                )

        part = baskets.mapInArrow(count, "a long, b long, c long, n long")
        counted = part if counted is None else counted.unionByName(part)
    return counted.groupBy("a", "b", "c").agg(F.sum("n").alias("n"))


def film_baskets(rentals: DataFrame, inventory: DataFrame, share: float = 0.05) -> DataFrame:
    """Pairs and triples of films that at least `share` of all customers, and two at least, have rented.

    `lift` says how often that is against chance. Only films that reach the share themselves can be in
    such a set, at most the mean number of films a customer / `share`. So baskets shrink to a row of bits
    over a bounded list of films, and a task counts all sets of many baskets in one matrix product. An
    account that rents everything is one row like any other.
    """
    owned = _films_by_customer(rentals, inventory)
    n = owned.select("customer_id").distinct().count()
    least = max(2, math.ceil(Fraction(str(share)) * n))
    common = owned.groupBy("film_id").agg(F.count("*").alias("n")).where(F.col("n") >= least).orderBy("film_id").collect()
    numbers = owned.sparkSession.createDataFrame([(i, r.film_id, r.n / n) for i, r in enumerate(common)], "number long, film long, alone double")
    baskets = (
        owned.join(F.broadcast(numbers), F.col("film_id") == F.col("film"))
        .groupBy("customer_id").agg(F.collect_list("number").alias("films")).where(F.size("films") > 1).select("films")
    )
    pairs = _count_pairs(baskets, len(common)).where(F.col("n") >= least)
    frequent = np.zeros((len(common), len(common)), bool)
    for row in pairs.collect():  # at most the square of the number of common films
        frequent[row.a, row.b] = True
    triples = _count_triples(baskets, len(common), frequent).where(F.col("n") >= least)
    sets = pairs.select("a", "b", F.lit(None).cast("long").alias("c"), "n").unionByName(triples)
    for place, column in enumerate(("a", "b", "c"), 1):
        named = numbers.select(F.col("number").alias(column), F.col("film").alias(f"film_{place}"), F.col("alone").alias(f"alone_{place}"))
        sets = sets.join(F.broadcast(named), column, "left")
    support = F.col("n") / F.lit(n)
    chance = F.col("alone_1") * F.col("alone_2") * F.coalesce("alone_3", F.lit(1.0))
    return sets.select("film_1", "film_2", "film_3", F.col("n").alias("baskets"), support.alias("support"), (support / chance).alias("lift"))


def recommend_films(rentals: DataFrame, inventory: DataFrame, k: int = 10, rank: int = 20, seed: int = 7) -> DataFrame:
    """For each customer the `k` films in stock they never rented that suit them best, by falling score.

    Tastes are learned from how often every customer rented each film (implicit matrix factorisation).
    The score is the learned preference times the film's number of customers: a film few know needs a
    clear preference. Films nobody rented yet fill up the list. Customers are scored a batch at a
    time against blocks of FILMS_PER_BLOCK films, so neither table has to fit in a task.
    """
    stocked = inventory.select("inventory_id", "film_id")
    films = checkpointed(number_keys(stocked, "film_id", "film"))
    customers = checkpointed(number_keys(rentals.join(stocked, "inventory_id"), "customer_id", "customer"))
    ratings = checkpointed(
        rentals.join(stocked, "inventory_id").groupBy("customer_id", "film_id").agg(F.count("*").cast("float").alias("times"))
        .join(customers, "customer_id").join(films, "film_id").select("customer", "film", "times")
    )
    if ratings.isEmpty():
        return ratings.sparkSession.createDataFrame([], "customer_id long, position int, film_id long, score double")
    als = ALS(userCol="customer", itemCol="film", ratingCol="times", implicitPrefs=True, rank=rank, alpha=10.0, regParam=0.1, seed=seed)
    model = als.fit(ratings)
    tastes = ratings.groupBy("customer").agg(F.collect_list("film").alias("owned")).join(
        model.userFactors.select(F.col("id").alias("customer"), "features"), "customer"
    )
    known = ratings.groupBy("film").agg(F.count("*").alias("customers"))
    stock = films.join(known, "film", "left").join(model.itemFactors.withColumnRenamed("id", "film"), "film", "left")
    stock = checkpointed(stock.select("film", "film_id", "customers", "features"))
    best = None
    for first in range(0, stock.count(), FILMS_PER_BLOCK):
        block = stock.where(F.col("film").between(first, first + FILMS_PER_BLOCK - 1)).orderBy("film").collect()
        factors = np.array([row.features or [0.0] * rank for row in block])
        reach = np.array([row.customers or 0 for row in block], float)
        ids = np.array([row.film_id for row in block])
        shared = stock.sparkSession.sparkContext.broadcast((factors, reach, ids))
        part = tastes.mapInArrow(_best_of_block(shared, first, k), "customer long, film_id long, score double")
        best = part if best is None else best.unionByName(part)
    order = [F.desc("score"), F.col("film_id")]
    return top_n_per_group(best, ["customer"], order, k, "position").join(customers, "customer").select(
        "customer_id", "position", "film_id", "score"
    )


def _best_of_block(shared, first: int, k: int):
    """A function that scores batches of customers against one block of films and keeps the `k` best new ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, reach, ids = shared.value
        rows = max(1, MOST_CELLS // len(ids))
        for batch in (whole.slice(at, rows) for whole in batches for at in range(0, whole.num_rows, rows)):
            owned, features = batch.column("owned"), batch.column("features")
            customer = np.repeat(np.arange(len(owned)), owned.value_lengths().to_numpy())
            film = owned.flatten().to_numpy() - first
            here = (film >= 0) & (film < len(ids))
            likes = features.flatten().to_numpy().reshape(len(features), -1) @ factors.T
            scores = (np.maximum(likes, 0) + 1e-6) * reach
            scores[customer[here], film[here]] = -1
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            scores = np.take_along_axis(scores, top, 1)
            row, column = np.nonzero(scores >= 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("customer").take(pa.array(row)), pa.array(ids[top[row, column]]), pa.array(scores[row, column])],
                ["customer", "film_id", "score"],
            )

    return score


# ---------------------------------------------------------------- runners on a table folder


def customer_survival_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_survival(current_rentals(read_table(spark, base_dir, "rental")))


def film_baskets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return film_baskets(current_rentals(read_table(spark, base_dir, "rental")), read_table(spark, base_dir, "inventory"))


def film_recommendations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend_films(current_rentals(read_table(spark, base_dir, "rental")), read_table(spark, base_dir, "inventory"))
