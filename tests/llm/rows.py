"""Small corpora for the tests. All texts are made up by the code below."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(seed: int = 1, size: int = 160) -> list[tuple[int, str | None]]:
    """Texts with copies, near copies, shared passages and lines, repeated words, and odd cases."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice("abdeiklmnorstuéß") for _ in range(rnd.randint(1, 7))) for _ in range(400)]
    words = lambda n: [rnd.choice(vocabulary) for _ in range(n)]

    def text(n: int) -> str:
        parts = words(n)
        return " ".join(w + ("\n" if rnd.random() < 0.1 else "") for w in parts)

    shared = " ".join(words(30))
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two", " ", "A b", "x\x0by\x1cz"]
    texts += ["word " * 40, ("same line here\n" * 9), text(3000)]
    while len(texts) < size:
        kind = rnd.random()
        base = rnd.choice([t for t in texts if t and len(t) > 60])
        if kind < 0.15:
            texts.append(base)
        elif kind < 0.35:
            parts = base.split(" ")
            for _ in range(rnd.randint(1, 4)):
                parts[rnd.randrange(len(parts))] = rnd.choice(vocabulary)
            texts.append(" ".join(parts))
        elif kind < 0.5:
            texts.append(text(rnd.randint(0, 40)) + " " + shared + " " + text(rnd.randint(0, 40)))
        elif kind < 0.6:
            texts.append(base.upper())
        else:
            texts.append(text(rnd.randint(1, 150)))
    order = list(range(size))
    rnd.shuffle(order)
    return [(i, texts[k]) for i, k in enumerate(order)]


def documents(spark: SparkSession, rows: list[tuple[int, str | None]], parts: int = 3) -> DataFrame:
    """The rows as a table with the other columns of documents, nulls among them."""
    full = [(i, t, None if k % 5 == 0 else "en", None, len(t or "")) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA).repartition(parts)


#: Names that the operators use for their own columns.
CLASHING = ("id", "copy", "words", "hash", "hashes", "node", "n", "component", "lines", "n_words", "length", "_kept", "score", "label")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    for name in CLASHING:
        df = df.selectExpr("*", f"'mine' AS `{name}`")
    return df
