"""Quality rules for text: a table of thresholds compiled into one projection of built-in functions.

Measures are ratios of words, symbols, stop words and lines. Stop words are those of English, German,
French and Spanish; leave that rule out for texts in other languages. Each text is judged alone, so the work
is one pass without a shuffle, and a rule is added by adding a row to the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.natives import SPACES, bind, words_between

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on with as by at a "
    "der die das und ist von den mit sich auf ein eine nicht zu "
    "le la les de des et un une est que du en pour dans qui par "
    "el los las y no se por con para una del"
).split()


@dataclass(frozen=True)
class Threshold:
    """A text passes if `low` <= measure <= `high`; a missing bound is open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Threshold("word length", "mean_word_chars", 2, 15),
    Threshold("symbols", "symbols_per_word", None, 0.1),
    Threshold("exclamations", "exclamations_per_word", None, 0.2),
    Threshold("stop words", "stop_word_share", 1 / 30, None),  # a text without any fails from 30 words on
    Threshold("repeated lines", "dup_line_share", None, 0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of WINDOW words that the text holds twice or more."""
    count = F.size(words)
    places = F.sequence(F.lit(0), count - WINDOW)
    hashes = F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            twin = lambda p, j: (p["h"] == F.get(pairs, j - 1)["h"]) | (p["h"] == F.get(pairs, j + 1)["h"])
            return F.array_sort(F.transform(F.filter(pairs, lambda p, j: F.coalesce(twin(p, j), F.lit(False))), lambda p: p["i"]))

        def total(starts: Column) -> Column:
            following = F.slice(starts, F.lit(2), F.size(starts))
            steps = F.zip_with(starts, following, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda x, y: x + y)

        return bind(bind(pairs, starts), total)

    plain = lambda hashes: F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(count < WINDOW, 0).otherwise(bind(hashes, lambda h: F.when(plain(h), 0).otherwise(covered(h))))


def measure_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: id, counts and the ratios that rules refer to.

    Null and empty texts have no words; their ratios are 0, but for a stop word share of 1.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    split = texts.select("id", "text", words_between(F.col("text"), r"\x20\x09-\x0D").alias("words"))
    text, words = F.col("text"), F.col("words")
    without = lambda characters: F.length(F.translate(text, characters, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    stops = [form for word in STOP_WORDS for form in dict.fromkeys((word, word.capitalize(), word.upper()))]
    counts = split.select(
        "id",
        F.size(words).cast("long").alias("n_words"),
        without(SPACES).cast("long").alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length(text) - without("!")).cast("long").alias("n_exclamations"),
        F.size(lines).cast("long").alias("n_lines"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: w.isin(*stops))).cast("long").alias("n_stop_words"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counts.select(
        F.col("id").alias(id_column), *[c for c in counts.columns if c != "id"],
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_exclamations", "n_words").alias("exclamations_per_word"),
        # One more of each, so that a short text without a stop word doesn't count as having none.
        ((F.col("n_stop_words") + 1) / (F.col("n_words") + 1)).alias("stop_word_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
    )


def judge_quality(measures: DataFrame, rules: tuple[Threshold, ...] = RULES) -> DataFrame:
    """Add `failed_rules`, the names of the rules that a text fails, in the table's order."""
    checks = []
    for rule in rules:
        bad = F.lit(False)
        if rule.low is not None:
            bad = bad | (F.col(rule.measure) < rule.low)
        if rule.high is not None:
            bad = bad | (F.col(rule.measure) > rule.high)
        checks.append(F.when(bad, F.lit(rule.name)))
    return measures.withColumn("failed_rules", F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>"))
