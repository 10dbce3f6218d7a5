"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and returns a DataFrame. `run` applies the stages to the
`documents` table in order; each result is written as Parquet and read again as the next stage's
input, so a lost executor repeats one stage at most. All stages but the last return the columns of
`documents`.

Rows equal in id and text are one document, and the near-duplicate stage keeps one row of it. Rows
that share an id but not the text are different documents. A row without an id is a document as well:
it comes after all others in its group of near duplicates, and line dedup leaves its text as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.decontaminate import without_benchmark
from almanac.llm.jaccard_join import group_similar
from almanac.llm.language_id import UNKNOWN, fit_language_model, identify_language
from almanac.llm.line_dedup import drop_repeated_lines
from almanac.llm.packing import pack_documents
from almanac.llm.queries import tokenizer_file
from almanac.sources.store import gathered, storage_root
from almanac.sources.tables import read_table


def _document() -> Column:
    """What tells documents apart and orders them: the id, missing ones last, then a hash of the text."""
    return F.struct(F.when(F.col("doc_id").isNull(), True).alias("no_id"), "doc_id", F.xxhash64("text").alias("copy"))


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; null texts and texts without letters go."""
    predicted = identify_language(docs, fit_language_model(docs), F.col("text"))
    return docs.where((predicted["lang_pred"] != UNKNOWN) & (predicted["score"] >= 0.5))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the runs of lines that stand earlier; one that loses all its text goes."""
    kept = drop_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, once: five-word runs, 80 % in common.

    Of repeated rows, the one whose other columns come first stays.
    """
    named = docs.withColumn("document", _document())
    first = group_similar(named, id_column="document").where("document = component_id")
    first = gathered(first.groupBy("document").agg(F.count("*").alias("rows")))
    once = named.join(first.where("rows = 1"), "document", "left_semi").select(*docs.columns)
    repeated = named.join(first.where("rows > 1"), "document", "left_semi")
    one = repeated.groupBy("document").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return once.union(one)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    named = docs.withColumn("document", _document())
    return without_benchmark(named, read_table(spark, base_dir, "benchmark"), "document").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("known language", known_language),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to `documents`; results stay in a new folder of the session's shared storage."""
    docs = read_table(spark, base_dir, "documents")
    folder = f"{storage_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
