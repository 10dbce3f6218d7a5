"""Pack tokenized documents into training sequences of a fixed length with as little padding as possible.

Only the number of pieces of each length goes to the Spark driver: at most one row for each length.
There the instance is first reduced by dominance (Martello and Toth): a set of pieces that no other
choice can beat is fixed for good. Best fit packs the rest, longest pieces first. The plan is a
short table of runs of equal pieces, which Spark joins back to the documents.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from almanac.llm.wordhash import IS_SPACE, filled, hash_spans, text_blocks, word_spans
from almanac.sources.store import checkpointed

CAPACITY = 2048
SPREAD = 64
CACHE_WORDS = 1_000_000
_MARK = "<|startoftext|>"


class WordCache:
    """Token ids by word, for tokenizers that treat words between spaces apart from each other.

    Holds at most CACHE_WORDS words besides those of one block, then starts anew.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.mark = self.tokenizer.token_to_id(_MARK)
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted hashes
        self.at = np.zeros(0, np.int64)  # where a word's ids begin
        self.size = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint16 if self.tokenizer.get_vocab_size() < 1 << 16 else np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, and where each text's ids begin (one entry more than texts)."""
        raw, first, starts, ends = word_spans(texts, IS_SPACE)
        hashes = hash_spans(raw, starts, ends, lower=True)
        keys, example, back = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = self.keys[place] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            if len(self.keys) > CACHE_WORDS:
                self.clear()
                new[:] = True
            self._add(keys[new], [raw[starts[i] : ends[i]].tobytes().decode() for i in example[new]])
            place = np.searchsorted(self.keys, keys)
        size, at = self.size[place][back].astype(np.int64), self.at[place][back]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(at - total[:-1], size) + np.arange(total[-1])]
        return ids, total[first]

    def _add(self, keys: np.ndarray, words: list[str]) -> None:
        plain = [w if "<|" not in w else "" for w in words]
        rows = []
        for i in range(0, len(plain), 1000):  # an encoding takes far more memory than its ids
            [row] = self.tokenizer.encode_batch_fast([_MARK.join(plain[i : i + 1000])], add_special_tokens=False)
            rows.append(np.array([*row.ids, self.mark], np.uint32))
        ids = np.concatenate(rows)
        cuts = np.flatnonzero(ids == self.mark)
        begins = np.concatenate([[0], cuts[:-1] + 1])
        sizes = cuts - begins
        odd = [i for i, w in enumerate(words) if "<|" in w]  # may hold special tokens themselves
        for i in odd:
            own = np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, np.uint32)
            begins[i], sizes[i] = len(ids), len(own)
            ids = np.concatenate([ids, own])
        order = np.argsort(all_keys := np.concatenate([self.keys, keys]), kind="stable")
        self.keys = all_keys[order]
        self.at = np.concatenate([self.at, begins + len(self.ids)])[order]
        self.size = np.concatenate([self.size, sizes.astype(np.int32)])[order]
        self.ids = np.concatenate([self.ids, ids.astype(self.ids.dtype)])


class SharedWords:
    """A cache for broadcasting, built where it is first used.

    An executor's worker keeps it from task to task and drops it with the broadcast, when it turns to other work.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer_file = tokenizer_file

    @cached_property
    def cache(self) -> WordCache:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and each thread its own memory
        return WordCache(self.tokenizer_file)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per piece: id, piece, start, length and the CRC-32 of its ids.

    A document is its tokens and a closing id 0; a null text counts as empty. Documents longer than
    `capacity` are cut into pieces of that length, the last one shorter. `tokenizer_file` must lie
    at the same path on every executor.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SharedWords(tokenizer_file))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = shared.value.cache
        for batch in batches:
            texts = filled(batch.column(1))
            for a, b in text_blocks(texts):
                ids, first = cache.encode(texts.slice(a, b - a))
                rows, numbers, starts, lengths, sums = [], [], [], [], []
                for row in range(b - a):
                    own = np.append(ids[first[row] : first[row + 1]], 0).astype("<u4")
                    for number, start in enumerate(range(0, len(own), capacity)):
                        piece = own[start : start + capacity]
                        rows.append(a + row)
                        numbers.append(number)
                        starts.append(start)
                        lengths.append(len(piece))
                        sums.append(zlib.crc32(piece.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["id", "piece", "start", "length", "ids_crc32"],
                )

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, ids_crc32 long"
    return docs.select(id_column, text_column).mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where to put `counts[length]` pieces of each length: rows (length, rank, bins, each, bin, offset).

    A row puts the pieces of that length from number `rank` on into `bins` sequences from number
    `bin` on, `each` of them side by side from `offset`. The number of rows depends on the number of
    different lengths, not on the number of pieces.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    used: dict[int, int] = defaultdict(int)
    plan: list[tuple[int, int, int, int, int, int]] = []
    bins = 0

    def put(length: int, sequences: int, each: int, at: int, offset: int) -> None:
        plan.append((length, used[length], sequences, each, at, offset))
        used[length] += sequences * each
        left[length] -= sequences * each

    lengths = sorted(left)
    def partner(length: int) -> int | None:
        """What is best beside a piece of this length whatever the others do: 0 for nothing, None if unknown."""
        room = capacity - length
        count = lambda x: left.get(x, 0) - (x == length)
        smallest = list(islice((x for x in lengths for _ in range(min(2, count(x)))), 2))
        if not smallest or smallest[0] > room:
            return 0
        if count(room) > 0:  # fills the sequence
            return room
        if len(smallest) == 1 or sum(smallest) > room:  # no two fit, so the largest single one is best
            return next(x for x in reversed(lengths) if x <= room and count(x) > 0)
        return None

    fixed = True
    while fixed:  # what is fixed may settle further pieces
        fixed = False
        for length in reversed(lengths):
            while left[length] > 0 and (beside := partner(length)) is not None:
                n = left[length]
                if beside == 0:
                    put(length, n, 1, bins, 0)
                elif beside == length:
                    n = n // 2
                    put(length, n, 2, bins, 0)
                else:
                    n = min(n, left[beside])
                    put(length, n, 1, bins, 0)
                    put(beside, n, 1, bins, length)
                bins += n
                fixed = True

    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs (first bin, bins)
    rooms: list[int] = []
    for length in reversed(lengths):  # best fit, longest first
        while left[length] > 0:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, left[length])
                n, room, first = left[length] // each, capacity, bins
                bins += n
            else:
                room = rooms[at]
                first, many = free[room].pop()
                each = min(room // length, left[length])
                n = min(many, left[length] // each)
                if n < many:
                    free[room].append((first + n, many - n))
                if not free[room]:
                    rooms.pop(at)
            put(length, n, each, first, capacity - room)
            rest = room - each * length
            if rest:
                if not free[rest]:
                    insort(rooms, rest)
                free[rest].append((first, n))
    return plan


def _numbers(spark: SparkSession, rows: list[tuple[int, ...]], names: list[str]) -> DataFrame:
    """A table of whole numbers. As Arrow data, it is read without Python workers, unlike a list of rows."""
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table([pa.array(column) for column in columns], names))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, id_column: str = "doc_id") -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` of at most `capacity`.

    Pieces of one length are interchangeable, so each gets a number within its length and the plan
    says where that number goes. Numbers are dealt in SPREAD groups by id, so a length that most
    pieces share is not numbered by a single task.
    """
    spark = pieces.sparkSession
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(id_column, "piece", "start"), F.lit(SPREAD)).cast("int"))
    sizes: dict[tuple[int, int], int] = {
        (r["length"], r["_group"]): r["n"] for r in grouped.groupBy("length", "_group").agg(F.count("*").alias("n")).collect()
    }
    counts: dict[int, int] = defaultdict(int)
    before = []
    for (length, group), n in sorted(sizes.items()):
        before.append((length, group, counts[length]))
        counts[length] += n
    plan = plan_packing(counts, capacity)
    offsets = _numbers(spark, before, ["length", "_group", "_before"])
    slots = _numbers(spark, plan, ["length", "_rank", "_bins", "_each", "_bin", "_offset"])
    numbered = grouped.selectExpr(
        "*", f"row_number() OVER (PARTITION BY length, _group ORDER BY `{id_column}`, piece, ids_crc32) - 1 AS _own"
    ).join(F.broadcast(offsets), ["length", "_group"])  # at most SPREAD rows a length
    numbered = numbered.withColumn("_number", F.col("_own") + F.col("_before"))
    inside = (numbered["length"] == slots["length"]) & (numbered["_number"] >= slots["_rank"]) & (
        numbered["_number"] < slots["_rank"] + slots["_bins"] * slots["_each"]
    )
    placed = numbered.join(F.broadcast(slots), inside).drop(slots["length"])  # a few rows a length
    nth = F.col("_number") - F.col("_rank")
    return placed.select(
        *pieces.columns,
        (F.col("_bin") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokenize, cut and pack all documents; one row per piece with its sequence and place there.

    Empty and null texts are pieces of one token. Repeated rows are packed each for itself. The
    pieces are checkpointed, so texts are tokenized once.
    """
    pieces = checkpointed(token_pieces(docs, tokenizer_file, capacity, id_column, text_column))
    return pack_pieces(pieces, capacity, id_column)
