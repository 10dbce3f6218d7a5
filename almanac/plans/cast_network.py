"""How central actors are in the network of shared films."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from almanac.functions.expressions import full_name
from almanac.sources.store import checkpointed
from almanac.sources.tables import read_table


def network_rank(film_actor: DataFrame, actor: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Score actors by the scores of everyone they share films with; scores are positive and sum to 1.

    In balance, a common factor times an actor's score is the mean score plus the scores of the whole
    casts of the actor's films, the actor included. The balance is approached by repeating that rule.
    A step sends each score to the actor's films and each film's sum back to its cast, so pairs of
    actors are never formed, however large a cast is. Steps end when all scores grow by the same factor,
    within `tolerance`. Each step is a job of its own; only its sum and factors reach the driver.
    """
    roles = checkpointed(film_actor.select("actor_id", "film_id").distinct())
    films = roles.groupBy("actor_id").agg(F.count("*").alias("films"))
    scores = checkpointed(films.select("actor_id", F.lit(1.0).alias("score")))
    actors = total = scores.count()
    least, most = 0.0, 1.0
    while actors and most - least > tolerance * most:
        casts = roles.join(scores, "actor_id").groupBy("film_id").agg(F.sum("score").alias("cast_score"))
        shared = roles.join(casts, "film_id").groupBy("actor_id").agg(F.sum("cast_score").alias("shared"))
        grown = F.col("shared") + F.lit(total / actors)
        growth = Observation()
        scores = checkpointed(
            shared.join(scores, "actor_id").select("actor_id", (grown / F.lit(total)).alias("score"), (grown / F.col("score")).alias("factor"))
            .observe(growth, F.sum("score").alias("total"), F.min("factor").alias("least"), F.max("factor").alias("most"))
        ).drop("factor")
        total, least, most = (growth.get[c] for c in ("total", "least", "most"))
    scores = scores.withColumn("score", F.col("score") / F.lit(total))
    named = actor.select("actor_id", full_name("first_name", "last_name").alias("actor_name"))
    return films.join(scores, "actor_id").join(named, "actor_id", "left").select("actor_id", "actor_name", "films", "score")


def network_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return network_rank(read_table(spark, base_dir, "film_actor"), read_table(spark, base_dir, "actor"))
