"""Remove passages that an earlier document already has, by exact windows of words.

A count-min sketch of the whole corpus first tells which windows can be repeated at all. Only those
are then grouped exactly, so most windows never leave their task and no repeated one is lost.

The sketch counts a window by its minimizer, the smallest hash among its runs of RUN words. Equal
windows have equal minimizers, and neighbouring windows mostly share one, which leaves a quarter of
the keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.sketch import sketch_repeats
from almanac.llm.wordhash import filled, hash_words, owners, rolling, text_blocks, window_starts

WINDOW = 13
RUN = 5


def _minimizers(words: np.ndarray, window: int) -> np.ndarray:
    """The minimizer of the window that starts at each word."""
    run = min(RUN, window)
    least, covered, span = rolling(words, run), 1, window - run + 1
    while covered < span:
        step = min(covered, span - covered)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        covered += step
    return least


def _distinct(texts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions that hold each pair of a text and a key once."""
    order = np.lexsort((keys, texts))
    same = (texts[order][1:] == texts[order][:-1]) & (keys[order][1:] == keys[order][:-1])
    return order[np.concatenate([[True] * min(1, len(order)), ~same])]


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, sketch_bits: int = 27, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of `docs`: id, n_words, n_removed and the text of the words that stay.

    Every word covered by a window that also starts in a document with a smaller id is removed,
    judged on the input. Kept words are joined by one blank. Null and empty texts have no words;
    texts shorter than a window keep all. Rows with equal ids don't remove each other's words, and
    a row without an id neither loses words nor removes any.
    """
    context = docs.sparkSession.sparkContext
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def keys_of(texts: pa.Array) -> np.ndarray:
        words, first = hash_words(texts, lower=False)
        starts = window_starts(first, window)
        keys = _minimizers(words, window)[starts]
        return keys[_distinct(owners(first, starts), keys)]

    known = rows.where("id IS NOT NULL AND text IS NOT NULL")
    sketch = context.broadcast(sketch_repeats(known.select("text"), keys_of, sketch_bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for a, b in text_blocks(texts):
                words, first = hash_words(texts.slice(a, b - a), lower=False)
                starts = window_starts(first, window)
                starts = starts[sketch.value.repeated(_minimizers(words, window)[starts])]
                hashes, at = rolling(words, window)[starts], owners(first, starts)
                once = _distinct(at, hashes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(a + at[once])), pa.array(hashes[once].view(np.int64))], ["id", "hash"]
                )

    found = known.mapInArrow(candidates, f"id {id_type}, hash long")
    first_ids = found.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = found.join(first_ids.select("hash", "first"), "hash").where("id > first")
    later = later.groupBy("id").agg(F.collect_set("hash").alias("hashes"))  # no more than a document has

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, repeated = filled(batch.column("text")), batch.column("hashes")
            for a, b in text_blocks(texts):
                part = texts.slice(a, b - a)
                counts, removed, kept = [], [], []
                for row, text in enumerate(part.to_pylist(), a):
                    words = text.encode().split()
                    counts.append(len(words))
                    if repeated[row].is_valid:
                        hashes, first = hash_words(texts.slice(row, 1), lower=False)
                        starts = np.flatnonzero(np.isin(rolling(hashes, window).view(np.int64), repeated[row].values.to_numpy()))
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, starts, 1)
                        np.add.at(change, starts + window, -1)
                        words = list(compress(words, np.cumsum(change[:-1]) == 0))
                    removed.append(counts[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["id", "n_words", "n_removed", "text"],
                )

    joined = rows.join(later, "id", "left").select("id", "text", "hashes")
    schema = f"id {id_type}, n_words long, n_removed long, text string"
    return joined.mapInArrow(strip, schema).withColumnRenamed("id", id_column)
