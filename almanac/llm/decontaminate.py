"""Find benchmark passages in a corpus, small edits included.

A passage with at most k edits still holds one of k + 1 pieces of the item unchanged (pigeonhole).
All pieces of a block of items form one Aho-Corasick automaton, which reads each whole text once;
around every piece found, Myers' bit-parallel algorithm computes the edit distance of the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDIT_SHARE = 0.06  # pieces of about 16 characters, which rarely stand elsewhere by chance
SHORTEST_ITEM = 24
BLOCK_CHARS = 4_000_000


def normalized(text: str) -> str:
    """Lower case, with each run of white space as one blank."""
    return " ".join(text.lower().split())


def cut_item(text: str, errors: int) -> list[tuple[int, str]]:
    """The text in errors + 1 pieces of nearly equal length, each with its offset."""
    bounds = [len(text) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, text[a:b]) for a, b in zip(bounds, bounds[1:])]


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """The fewest edits between `pattern` and any substring of `text`, and where that one ends first."""
    masks: dict[str, int] = {}
    for at, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << at
    size = len(pattern)
    every, top = (1 << size) - 1, 1 << size - 1
    plus, minus, score = every, 0, size
    best, end = size, 0
    for at, char in enumerate(text, 1):
        same = masks.get(char, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        up = minus | ~(diagonal | plus) & every
        down = plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & every, down << 1 & every
        plus = down | ~(diagonal | up) & every
        minus = up & diagonal
        if score < best:
            best, end = score, at
    return best, end


class ItemFinder:
    """The pieces of a block of items as one automaton, built where it is first used and kept there."""

    def __init__(self, items: list[tuple[int, str, int]]):
        """`items` are (id, normalized text, edits allowed)."""
        self.items = items

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, errors) in enumerate(self.items):
            for offset, piece in cut_item(text, errors):
                places.setdefault(piece, []).append((number, offset))
        automaton = ahocorasick.Automaton()
        for piece, at in places.items():
            automaton.add_word(piece, (len(piece), at))
        automaton.make_automaton()
        return automaton

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """For each item found in the normalized text: (item id, edits, end of its best place)."""
        best: dict[int, tuple[int, int]] = {}
        compared: set[tuple[int, int]] = set()
        for last, (length, places) in self.automaton.iter(text):
            for number, offset in places:
                item, pattern, errors = self.items[number]
                start = last + 1 - length - offset  # where the item begins if nothing moved; before the text if its head is cut
                if best.get(item, (1, 0))[0] == 0 or (number, start) in compared:
                    continue
                compared.add((number, start))
                low = max(0, start - errors)
                edits, end = best_match(pattern, text[low : start + len(pattern) + errors])
                if edits <= errors and (item not in best or edits < best[item][0]):
                    best[item] = (edits, low + end)
        return [(item, edits, end) for item, (edits, end) in sorted(best.items())]


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, shortest: int = SHORTEST_ITEM,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per document and benchmark item it holds: ids, `edits` and `end`.

    An item is held if a passage of the text lies within `edit_share` of the item's length in
    edits; `edits` is the fewest, `end` where such a passage ends, both in lower-cased text with
    single blanks. Items under `shortest` characters count only without edits, empty and null ones
    never; repeated items and documents are reported each for itself, and null texts hold nothing.

    The benchmark is the query set. It is read in blocks of at most BLOCK_CHARS characters; for
    each block, its pieces are broadcast and the corpus is read once, without a shuffle.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    result = None
    for items in _item_blocks(benchmark, edit_share, shortest):
        shared = spark.sparkContext.broadcast(ItemFinder(items))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = shared.value
            for batch in batches:
                found = [
                    (row, *hit) for row, text in enumerate(batch.column(1)) for hit in finder.search(normalized(text.as_py()))
                ]
                places, ids, edits, ends = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(places, pa.int64())), pa.array(ids, pa.int64()),
                     pa.array(edits, pa.int32()), pa.array(ends, pa.int64())],
                    ["id", "item_id", "edits", "end"],
                )

        part = rows.mapInArrow(search, f"id {id_type}, item_id long, edits int, end long")
        result = part if result is None else result.unionByName(part)
    if result is None:
        result = spark.createDataFrame([], f"id {id_type}, item_id long, edits int, end long")
    return result.withColumnRenamed("id", id_column)


def _item_blocks(benchmark: DataFrame, edit_share: float, shortest: int) -> Iterator[list[tuple[int, str, int]]]:
    """The items, streamed to the driver one partition at a time and cut into blocks."""
    block: list[tuple[int, str, int]] = []
    size = 0
    for row in benchmark.where("item_id IS NOT NULL").select("item_id", "text").toLocalIterator():
        text = normalized(row["text"] or "")
        if text:
            block.append((row["item_id"], text, int(len(text) * edit_share) if len(text) >= shortest else 0))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    held = find_benchmark_items(docs, benchmark, id_column=id_column).select(id_column).distinct()
    return docs.join(held, id_column, "left_anti").select(*docs.columns)
