"""Find licence notices in texts by diagonal voting.

Every run of GRAM words of a text is looked up among the runs of known notices. A hit votes for a
diagonal, the text position minus the notice position, so the hits of one copy of a notice meet on
one diagonal, and an inserted or lost word moves them to a neighbouring one. Diagonals with enough
votes are merged with their neighbours and verified by the share of the notice they cover.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.natives import UPPER, small_table, words_between

GRAM = 2


@dataclass(frozen=True)
class Notice:
    """A text to find and its label. A phrase must stand word for word and is counted by place."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Notice("gpl", "gnu general public license", True),
    Notice("apache", "apache license", True),
    Notice("cc-by", "cc by", True),
    Notice("mit", "mit license", True),
)

#: Opening sentences of widespread public licences, which texts often quote without a name.
NOTICES = (
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the"),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike"),
    Notice("public-domain", "this is free and unencumbered software released into the public domain"),
    Notice("reserved", "all rights reserved no part of this publication may be reproduced"),
)


def _words(text: Column) -> Column:
    """Runs of letters, digits and all characters beyond ASCII; A to Z are lower-cased."""
    return words_between(F.translate(text, UPPER, UPPER.lower()), r"\x00-\x2F\x3A-\x60\x7B-\x7F")


def _grams(words: Column) -> Column:
    places = F.sequence(F.lit(0), F.size(words) - GRAM)
    grams = F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(GRAM)]))
    return F.when(F.size(words) >= GRAM, grams).otherwise(F.array().cast("array<bigint>"))


def scan_licenses(
    docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES, votes: float = 0.2, cover: float = 0.8,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per document: id, n_words and `spans`, sorted by notice and place.

    A span has `notice` (its number), `first_word`, `copies` (places where it stands word for word)
    and `share`, the part of the notice's runs it holds: at least `cover`, and all for phrases.
    A diagonal needs `votes` of a notice's runs to count. Null and empty texts have no words and no
    spans. Rows with equal id and text give one row.

    Only hits are shuffled, by document. The notices are broadcast: their number is a parameter.
    """
    spark = docs.sparkSession
    rows = [(i, n.text, n.phrase) for i, n in enumerate(notices)]
    table = small_table(spark, rows, ["notice", "notice_text", "phrase"]).withColumn("notice_words", _words(F.col("notice_text")))
    table = table.withColumn("grams", _grams(F.col("notice_words"))).withColumn("n_grams", F.size("grams"))
    table = table.select("notice", "phrase", "n_grams", F.posexplode("grams").alias("place", "gram"))
    # One more entry matches the end mark of every document, so documents without a hit stay.
    end = small_table(spark, [(0,)], ["gram"]).select(
        F.lit(None).cast("int").alias("notice"), F.lit(False).alias("phrase"), F.lit(0).alias("n_grams"), F.lit(0).alias("place"),
        F.lit(0).cast("long").alias("gram"),
    )
    table = table.unionByName(end)

    text = F.coalesce(F.col(text_column), F.lit(""))
    words = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("copy"), _words(text).alias("words"))
    keys = F.concat(_grams(F.col("words")), F.array(F.lit(0).cast("long")))
    grams = words.select("id", "copy", F.size("words").alias("n_words"), F.posexplode(keys).alias("at", "gram"))
    hits = grams.join(F.broadcast(table), "gram").repartition("id", "copy")

    document = ["id", "copy", "n_words"]
    lines = hits.groupBy(*document, "notice", "phrase", "n_grams", (F.col("at") - F.col("place")).alias("diagonal"))
    lines = lines.agg(F.collect_set("place").alias("places"))
    full = F.size("places") == F.col("n_grams")
    enough = F.when(F.col("phrase"), full).otherwise(F.size("places") >= F.col("n_grams") * F.lit(votes))
    lines = lines.withColumn("counts", F.col("notice").isNotNull() & enough)
    ordered = Window.partitionBy("id", "copy", "notice", "counts").orderBy("diagonal")
    slack = F.when(F.col("phrase"), 0).otherwise(F.ceil(F.col("n_grams") * (1 - cover)))
    moved = F.col("diagonal") - F.lag("diagonal").over(ordered)
    lines = lines.withColumn("new", F.when(moved <= slack, 0).otherwise(1)).withColumn("span", F.sum("new").over(ordered))
    spans = lines.groupBy(*document, "notice", "phrase", "n_grams", "counts", "span").agg(
        F.min("diagonal").alias("first_word"),
        F.sum(F.when(full, 1).otherwise(0)).alias("copies"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered"),
    )
    share = F.col("covered") / F.col("n_grams")
    verified = F.col("counts") & F.coalesce(share >= cover, F.lit(False))
    span = F.struct("notice", F.greatest("first_word", F.lit(0)).cast("long").alias("first_word"), "copies", share.alias("share"))
    result = spans.groupBy(*document).agg(F.array_sort(F.collect_list(F.when(verified, span))).alias("spans"))
    return result.select(F.col("id").alias(id_column), F.col("n_words").cast("long").alias("n_words"), "spans")


def label_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence labels of each document, from named phrases and from notices without a name.

    Columns: id, n_words, n_base (places of phrases), first_word and last_word (their smallest and
    largest start, or null), base_labels (of phrases), labels (of all spans) and score, the best
    span's share of its notice (0 without one).
    """
    scanned = scan_licenses(docs, PHRASES + NOTICES, id_column=id_column, text_column=text_column)
    names = F.array(*[F.lit(n.label) for n in PHRASES + NOTICES])
    label = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: F.get(names, s["notice"])))), ",")
    phrases = F.filter("spans", lambda s: s["notice"] < len(PHRASES))
    starts = F.transform(phrases, lambda s: s["first_word"])
    return scanned.select(
        id_column, "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        label(phrases).alias("base_labels"), label(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
