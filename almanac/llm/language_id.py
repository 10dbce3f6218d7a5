"""Language identification with multinomial naive Bayes over hashed character trigrams.

Training counts come from every labelled text: tasks send one count per language and bin, so what
the driver receives is bounded by the number of languages. The log-probability matrix is broadcast
and batches of whole texts are scored in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.wordhash import filled, text_blocks

BIN_BITS = 15
UNKNOWN = "und"


def trigram_bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed bin of every character trigram of a block, and where each text's bins begin.

    Letters are lower-cased. Two blanks stand before each text, so even an empty one has bins.
    """
    padded = ["  " + t.lower() for t in texts.to_pylist()]
    codes = np.frombuffer(("".join(padded) + "  ").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (codes[2:] * np.uint64(0x165667B19E3779F9))) * np.uint64(0xD6E8FEB86659FD93)
    sizes = np.array([len(t) for t in padded])
    return (mixed >> np.uint64(64 - BIN_BITS)).astype(np.int32), np.cumsum(sizes) - sizes


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, log-priors, and log-probabilities of bins by language."""

    languages: tuple[str, ...]
    priors: np.ndarray
    log_probs: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text the most likely language's number and its posterior probability."""
        best, sure = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        texts = filled(texts)
        for a, b in text_blocks(texts):
            bins, starts = trigram_bins(texts.slice(a, b - a))
            total = np.stack([np.add.reduceat(row[bins], starts, dtype=np.float64) for row in self.log_probs])
            total += self.priors[:, None]
            best[a:b] = total.argmax(0)  # the first language on a tie
            sure[a:b] = 1 / np.exp(total - total.max(0)).sum(0)
        return best, sure


def fit_language_model(docs: DataFrame, text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Count trigrams per language over all rows with a label and a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist(), object)
            for a, b in text_blocks(batch.column(0)):
                bins, starts = trigram_bins(batch.column(0).slice(a, b - a))
                sizes = np.diff(np.append(starts, len(bins)))
                for label in set(labels[a:b]):
                    own = labels[a:b] == label
                    row = totals.setdefault(label, np.zeros((1 << BIN_BITS) + 1, np.int64))
                    row[:-1] += np.bincount(bins[np.repeat(own, sizes)], minlength=1 << BIN_BITS)
                    row[-1] += own.sum()  # the last entry counts texts
        for label, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(row[used], pa.int64())],
                ["label", "bin", "n"],
            )

    rows = docs.select(F.col(text_column).alias("text"), F.col(label_column).alias("label")).dropna()
    counts = rows.mapInArrow(count, "label string, bin int, n long").groupBy("label", "bin").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    labels = np.array(table["label"].to_pylist(), object)
    languages = tuple(sorted(set(labels)))
    matrix = np.zeros((len(languages), (1 << BIN_BITS) + 1))
    where = {label: i for i, label in enumerate(languages)}
    matrix[[where[x] for x in labels], table["bin"].to_numpy()] = table["n"].to_numpy()
    smooth = matrix[:, :-1] + 0.5
    priors = np.log(matrix[:, -1] + 0.5)
    return LanguageModel(languages, priors, np.log(smooth / smooth.sum(1, keepdims=True)).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """A struct column (lang_pred, score) for a text column of `docs`.

    A null text, a text without a letter, and every text under a model without languages get
    ``und`` and a score of 0.
    """
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, sure = shared.value.predict(texts)
        names = pa.array(shared.value.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(sure)], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)
