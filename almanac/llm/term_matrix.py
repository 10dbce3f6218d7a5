"""A sparse document-term matrix in compressed rows (CSR), built over a dictionary of all words.

Texts are counted in blocks, each with a dictionary of its own. Only these small dictionaries meet in
a shuffle, dealt by the hash of their words. There every distinct word gets one number, which goes
back to the blocks and replaces their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.wordhash import filled, hash_words, text_blocks
from almanac.sources.store import written

SHARD_BYTES = 1 << 22
WORDS_PER_PART = 1_000_000


def count_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """A block's rows in compressed form: where each row starts, its words' numbers, their counts, the words.

    Words are numbered in order of their hashes, so that those of one part of the hashes stand together.
    """
    lists = pc.ascii_split_whitespace(texts)
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten()
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    order = np.argsort(hash_words(coded.dictionary, lower=False)[0], kind="stable")
    width = max(1, len(order))
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.arange(len(order))
    cells = rows[real.to_numpy(zero_copy_only=False)] * width + numbers[coded.indices.to_numpy()]
    cells, counts = np.unique(cells, return_counts=True)
    starts = np.searchsorted(cells, np.arange(len(texts) + 1) * width)
    return starts, cells % width, counts, coded.dictionary.take(pa.array(order))


def _lists(starts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)


def _joined(starts: np.ndarray, words: pa.Array) -> pa.Array:
    """Words between spaces, as Spark moves one long string at less cost than many short ones."""
    return pc.binary_join(_lists(starts, words), " ")


def _dealt(shards: DataFrame, parts: int) -> DataFrame:
    """The words of each shard by the part of all hashes that theirs falls in: rows (shard, part, words)."""
    width = np.uint64(-(-(1 << 64) // parts) if parts > 1 else (1 << 64) - 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words in zip(batch.column(0).to_pylist(), pc.split_pattern(batch.column(1), " ")):
                words = words.values
                part = np.minimum(hash_words(words, lower=False)[0] // width, parts - 1)
                used, first = np.unique(part, return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), shard)), pa.array(used.astype(np.int32)), _joined(np.append(first, len(part)), words)],
                    ["shard", "part", "words"],
                )

    return shards.where("n_words > 0").select("shard", "words").mapInArrow(deal, "shard long, part int, words string")


def _numbered(part: pa.Table, parts: int) -> tuple[pa.Table, pa.ListArray, np.ndarray]:
    """A part's rows in order of their shards, their words, and the number of each.

    Numbers follow the first places of the words, so the part gets the same ones if it is done again.
    """
    part = part.combine_chunks().sort_by("shard")
    words = pc.split_pattern(part["words"], " ").combine_chunks()
    return part, words, words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) * parts + part["part"][0].as_py()


def term_matrix(docs: DataFrame, text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """The matrix of `docs` in shards of some megabytes of text, and its dictionary (word, term).

    Words lie between ASCII spaces and keep their case. A row of the matrix is a shard: `rows` holds the
    other columns of its documents, and document i has the terms `terms[starts[i]:starts[i + 1]]`, each
    once, with their `counts`. Null and empty texts have no terms; repeated documents have a row each.
    Terms are whole numbers from 0, nearly without gaps.
    """
    others = [c for c in docs.columns if c != text_column]
    kept = docs.select(text_column, *others)
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in kept.schema.fields[1:])

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = filled(batch.column(0))
            rows = pa.StructArray.from_arrays(batch.columns[1:], names=others)
            for first, last in text_blocks(texts, SHARD_BYTES):
                starts, terms, counts, words = count_words(texts[first:last])
                lists = [rows[first:last], pa.array(starts, pa.int32()), pa.array(terms, pa.int32()), pa.array(counts, pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), *[_lists([0, len(x)], x) for x in lists], pa.array([len(words)]), _joined([0, len(words)], words)],
                    ["shard", "rows", "starts", "terms", "counts", "n_words", "words"],
                )
                shard += 1

    cells = f"rows array<struct<{fields}>>, starts array<int>, terms array<{{}}>, counts array<int>"
    shards = written(kept.mapInArrow(count_blocks, f"shard long, {cells.format('int')}, n_words long, words string"), rows_at_once=1)
    n_words = shards.agg(F.sum("n_words")).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_words // WORDS_PER_PART)
    dealt = _dealt(shards, parts).groupBy("part")

    def number(part: pa.Table) -> pa.Table:
        part, words, terms = _numbered(part, parts)
        return pa.table({"shard": part["shard"], "part": part["part"], "terms": _lists(words.offsets, pa.array(terms))})

    def list_words(part: pa.Table) -> pa.Table:
        _, words, terms = _numbered(part, parts)
        _, first = np.unique(terms, return_index=True)
        return pa.table({"word": words.flatten().take(pa.array(first)), "term": terms[first]})

    def translate(shard: pa.Table, numbers: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        terms = shard["terms"].combine_chunks().flatten().to_numpy()
        if len(terms):
            terms = pc.list_flatten(numbers.sort_by("part")["terms"]).to_numpy()[terms]
        place = shard.schema.get_field_index("terms")
        return shard.set_column(place, "terms", _lists([0, len(terms)], pa.array(terms, pa.int64())))

    numbers = dealt.applyInArrow(number, "shard long, part int, terms array<long>")
    matrix = (
        shards.select("shard", "rows", "starts", "terms", "counts").groupBy("shard").cogroup(numbers.groupBy("shard"))
        .applyInArrow(translate, f"shard long, {cells.format('long')}")
    )
    return matrix, dealt.applyInArrow(list_words, "word string, term long")


def row_totals(matrix: DataFrame) -> DataFrame:
    """The columns of each document, its words (`n_words`, the row's sum) and its distinct words (`n_terms`, the row's entries)."""
    spans = F.transform(
        "rows",
        lambda row, i: F.struct(
            row.alias("row"),
            F.slice("counts", F.get("starts", i) + 1, F.get("starts", i + 1) - F.get("starts", i)).alias("counts"),
        ),
    )
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)
    return matrix.select(F.inline(spans)).select("row.*", total.alias("n_words"), F.size("counts").cast("long").alias("n_terms"))
