"""How a corpus's filters overlap: what each removes, alone and after others, in every order.

Five conditions reject a document:

- A: under 100 words;
- B: distinct words are under 80 % of its words;
- C: capitals A to Z are over 10 % of its characters;
- D: it holds one of # $ % & * |;
- E: a document with a smaller id has the same text.

Word counts come from the rows of a document-term matrix. Documents are then counted by the set of
conditions they fail, at most 32 sets a part, and all 120 orders are read off these counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.term_matrix import row_totals, term_matrix

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by what they fail: rows (part, failed, n, good, toxic).

    `part` is the language, empty if null. `failed` joins the letters of the failed conditions. `good`
    and `toxic` count those that `labels` (doc_id, quality, toxic) marks so in any of its rows.

    Null texts count as empty. Each repeated row counts. Rows of equal text with the smallest id don't
    fail E, nor do rows without an id. A text that a third of all documents share meets in one place
    only after its rows have been counted.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        text.alias("text"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text)).alias("C"),
        text.rlike(SYMBOLS).alias("D"),
    )
    totals = row_totals(term_matrix(facts)[0])
    letters = {
        "A": F.col("n_words") < LEAST_WORDS,
        "B": 100 * F.col("n_terms") < LEAST_DISTINCT_PERCENT * F.col("n_words"),
        "C": F.col("C"),
        "D": F.col("D"),
    }
    failed = F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in letters.items()])
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = totals.select("doc_id", "part", "digest", failed.alias("failed")).join(marks, "doc_id", "left")
    group = ["digest", "part", "failed", "good", "toxic"]
    rows = rows.fillna(0, ["good", "toxic"]).groupBy(*group, "doc_id").agg(F.count("*").alias("n"))
    copies = rows.groupBy(*group).agg(
        F.min("doc_id").alias("first"),
        F.coalesce(F.min_by("n", "doc_id"), F.lit(0)).alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_no_id"),
        F.sum("n").alias("n"),
    )
    original = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    copies = copies.withColumn("n_kept", F.col("n_no_id") + F.when(original, F.col("n_first")).otherwise(0))
    by_copy = copies.select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct(F.col("failed").alias("failed"), F.col("n_kept").alias("n")),
            F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("n") - F.col("n_kept")).alias("n")),
        )),
    )
    return by_copy.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def audit_orders(counts: DataFrame) -> DataFrame:
    """What every step of every order of the filters does, from the counts of `failed_filters`.

    One row per part, `filter_order` and `step`, zeros included: `kept` documents after the step,
    `removed` ones, `redundant` ones that fail its filter but went earlier, `unique_fails` that fail no
    other filter, `good_lost` and `toxic_lost` among the removed ones, and `shapley`, the filter's
    removed documents summed over all orders. No documents give no rows.
    """
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    steps = steps.withColumn("filter", F.expr("substr(filter_order, step, 1)")).withColumn("earlier", F.expr("left(filter_order, step - 1)"))
    fails = F.contains("failed", "filter")
    gone = F.expr("translate(earlier, failed, '')") != F.col("earlier")  # an earlier filter is among the failed ones

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    audited = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total("n", ~fails & ~gone).alias("kept"),
        total("n", fails & ~gone).alias("removed"),
        total("n", fails & gone).alias("redundant"),
        total("n", F.col("failed") == F.col("filter")).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"),
        total("toxic", fails & ~gone).alias("toxic_lost"),
    )
    return audited.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
