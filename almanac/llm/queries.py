"""Corpus jobs over a folder of Parquet tables, each with production parameters.

Every job takes (spark, base_dir) and reads the whole of its tables: `documents` (doc_id, text, lang),
`labels` (doc_id, quality, toxic), `benchmark` (item_id, text), `pages` (page_id, url) or `embeddings`
(vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.decontaminate import find_benchmark_items
from almanac.llm.filter_audit import audit_orders, failed_filters
from almanac.llm.jaccard_join import group_similar
from almanac.llm.language_id import fit_language_model, identify_language
from almanac.llm.license_scan import label_licenses
from almanac.llm.line_dedup import with_kept_lines
from almanac.llm.packing import pack_documents
from almanac.llm.quality_rules import judge_quality, measure_quality
from almanac.llm.shards import cut_into_shards
from almanac.llm.substring_dedup import remove_repeated_passages
from almanac.llm.toxicity import fit_toxicity, toxicity_score
from almanac.llm.url_filter import judge_urls, site_rule
from almanac.llm.vector_codes import codebook_digest, compress_vectors
from almanac.sources.store import written
from almanac.sources.tables import read_table

SITE_RULES = (
    site_rule("org/", "allow"),
    site_rule("example.org/es/", "block"),
    site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"),
    site_rule("com/de/", "block"),
)


def fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file() -> str:
    """The vocabulary file, in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def license_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in each document, with their places and labels."""
    return label_licenses(read_table(spark, base_dir, "documents"))


def benchmark_leaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, edits included, with the item and the number of edits."""
    return find_benchmark_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def similar_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs overlap by 90 % or more."""
    return group_similar(read_table(spark, base_dir, "documents"), width=3, percent=90)


def packed_sequences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file())


def quality_verdicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of each document and whether it is kept.

    Fewer than 10 words, or more than a fifth of them in repeated windows, always rejects.
    """
    judged = judge_quality(measure_quality(read_table(spark, base_dir, "documents")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules", "stop_word_share",
    )


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that repeat a 13-word window of an earlier one, and a digest of the rest."""
    stripped = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decides."""
    return judge_urls(read_table(spark, base_dir, "pages"), SITE_RULES)


def language_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, by a model that never sees the held-out quarter's labels."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold(4) == 2
    predicted = identify_language(docs, fit_language_model(docs.where(~held_out)), F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), predicted.alias("p")).select("doc_id", "held_out", "p.*")


def deduplicated_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the runs of lines that stand earlier in the corpus."""
    kept = with_kept_lines(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", F.col("_removed").alias("n_removed_lines"), F.col("_kept").alias("text"))


def toxicity_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for each document, by a model that never sees the held-out fifth's labels."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold(5) == 0
    model = fit_toxicity(docs, read_table(spark, base_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(docs, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five filters removes in every order of them, for each language."""
    docs = read_table(spark, base_dir, "documents")
    return audit_orders(failed_filters(docs, read_table(spark, base_dir, "labels")))


def document_shards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal size, in the order of their ids.

    A document's size is its text's UTF-8 bytes and 16 for the rest of its row. Adding a shard moves all
    cuts, so `grown_shard` is null.
    """
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
    )
    sharded = cut_into_shards(docs, ["doc_id"], F.col("bytes") + 16, shards=40)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def vector_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable embedding as four one-byte codes, with its error and that of its whole label."""
    coded, codebooks = compress_vectors(read_table(spark, base_dir, "embeddings"))
    code = F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    coded = written(coded.select("id", "label", code.alias("code"), "error"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
