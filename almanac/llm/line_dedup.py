"""Delete runs of lines that stand earlier in the corpus, found by winnowing.

Pairs of neighbouring lines are hashed, and of every WINDOW neighbouring hashes the smallest is kept
as a fingerprint. Any repeated run of MIN_RUN lines therefore holds a fingerprint that its earlier
copy has too. Fingerprints that occur once in the corpus end the search there, which leaves little of
most texts. From the others the match is extended both ways: each run of MIN_RUN lines around a
fingerprint is looked up by its first place in the corpus, so a run that half the corpus shares gives
one match a place. Longer repeated runs are covered by their parts, whichever documents hold
these, and every line in a run with an earlier place is deleted.

A passage may also fill fewer lines than MIN_RUN. One line, or neighbouring lines, of MIN_WORDS words
or more are a run too. There are few of them, so each is looked up by its first place at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.natives import bind
from almanac.sources.store import checkpointed

WINDOW = 2
MIN_RUN = WINDOW + 1  # the lines that WINDOW neighbouring pairs cover
MIN_WORDS = 50  # in a run of fewer lines; words are what white space separates


def _fingerprints(hashes: Column) -> Column:
    """(pair, at) for the smallest of each WINDOW neighbouring hashes of line pairs."""
    pairs = F.transform(F.sequence(F.lit(0), F.size(hashes) - 2), lambda i: F.struct(
        F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1)).alias("pair"), i.alias("at")
    ))
    least = lambda p: F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(p) - WINDOW), lambda i: F.least(*[F.get(p, i + k) for k in range(WINDOW)])
    ))
    return bind(pairs, least)


def _runs_around(hashes: Column, at: Column) -> Column:
    """(run, start) for each run of MIN_RUN lines that holds the pair of lines `at`."""
    starts = F.sequence(F.greatest(at - WINDOW + 1, F.lit(0)), F.least(at, F.size(hashes) - MIN_RUN))
    return F.transform(starts, lambda i: F.struct(F.xxhash64(*[F.get(hashes, i + k) for k in range(MIN_RUN)]).alias("run"), i.alias("start")))


def _long_runs(hashes: Column, words: Column) -> Column:
    """(run, start, size) for each run of fewer than MIN_RUN lines that holds MIN_WORDS words or more."""

    def of_size(size: int) -> Column:
        enough = lambda i: sum(F.get(words, i + k) for k in range(size)) >= MIN_WORDS  # null past the last line
        starts = F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), enough)
        return F.transform(starts, lambda i: F.struct(
            F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]).alias("run"), i.alias("start"), F.lit(size).alias("size")
        ))

    return F.concat(*[of_size(size) for size in range(1, MIN_RUN)])


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, copy, lines): for documents that lose lines, the numbers of those lines, from 0.

    `copy` is a hash of the text; rows equal in id and text are one document. Places are ordered by
    id, then by line. Lines without a visible character are neither compared nor deleted, but don't
    end a run. Null texts and rows without an id take no part.
    """
    known = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    lines = known.select("id", F.xxhash64("text").alias("copy"), F.split("text", "\n").alias("lines"))
    numbered = F.transform("lines", lambda line, i: bind(F.regexp_count(line, F.lit(r"\S+")), lambda n: F.when(
        n > 0, F.struct(F.xxhash64(line).alias("h"), i.alias("i"), n.alias("n"))
    )))
    lines = lines.select("id", "copy", F.array_compact(numbered).alias("lines")).where(F.size("lines") > 0)
    lines = lines.select("id", "copy", F.col("lines.h").alias("hashes"), F.col("lines.i").alias("numbers"), F.col("lines.n").alias("words"))
    lines = lines.withColumn("long", _long_runs(F.col("hashes"), F.col("words"))).drop("words")
    lines = lines.where((F.size("hashes") >= MIN_RUN) | (F.size("long") > 0))
    lines = checkpointed(lines.dropDuplicates(["id", "copy"]))

    marks = F.transform(_fingerprints(F.col("hashes")), lambda m: F.struct(m.pair, _runs_around(F.col("hashes"), m.at).alias("runs")))
    marks = lines.where(F.size("hashes") >= MIN_RUN).select("id", "copy", F.inline(marks))
    repeated = marks.groupBy("pair").agg(F.count("*").alias("places")).where("places > 1").select("pair")
    runs = marks.join(repeated, "pair").select("id", "copy", F.inline("runs")).withColumn("size", F.lit(MIN_RUN))
    runs = runs.union(lines.select("id", "copy", F.inline("long")))
    place = F.struct("id", "copy", "start")
    first = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = runs.join(first.select("run", "first"), "run").where(place != F.col("first"))
    starts = later.groupBy("id", "copy").agg(F.collect_set(F.struct("start", "size")).alias("starts"))
    covered = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.slice("numbers", s["start"] + 1, s["size"]))))
    return starts.join(lines.select("id", "copy", "numbers"), ["id", "copy"]).select("id", "copy", covered.alias("lines"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`docs` with repeated runs of lines taken out of the text, and the same columns.

    Every row stays; a text may end up empty. Null texts stay null.
    """
    return with_kept_lines(docs, id_column, text_column).select(
        *[F.col("_kept").alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns]
    )


def with_kept_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`docs` with `_kept`, the text without repeated runs, and `_removed`, the number of lines taken out."""
    gone = repeated_lines(docs, id_column, text_column).withColumnsRenamed({"id": "_id", "copy": "_copy", "lines": "_lines"})
    text = F.col(text_column)
    gone = gone.hint("shuffle_hash")  # the smaller side, so that texts needn't be sorted
    joined = docs.join(gone, (docs[id_column] == gone["_id"]) & (F.xxhash64(text) == gone["_copy"]), "left")
    stay = lambda lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lines")), lambda i: F.get(lines, i)), "\n"
    )
    kept = F.when(F.col("_lines").isNull(), text).otherwise(bind(F.split(text, "\n"), stay))
    return joined.withColumn("_kept", kept).withColumn("_removed", F.coalesce(F.size("_lines"), F.lit(0)))
