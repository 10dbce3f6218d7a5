"""A count-min sketch that tells which keys may occur in more than one place of a corpus.

Each task sketches its own rows; Spark merges the sketches slice by slice. The merged sketch has a
fixed size, whatever the corpus: it is safe to broadcast. Counts are never too low, so a key that
occurs twice is always reported. Keys that occur once are reported the more often the fuller the
sketch is; callers count exactly what it reports.

It can also tell common keys from rare ones. Few keys are common, so 8 cells share one mark for that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from almanac.llm.wordhash import filled, mix, text_blocks

SLICE_BITS = 16
_SEEDS = (0x243F6A8885A308D3, 0x13198A2E03707344)
_BATCH_KEYS = 1_000_000
COMMON = (16, 255)  # counts from which a key is common, and very common


def _cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(keys ^ np.uint64(_SEEDS[row])) >> np.uint64(64 - bits)).astype(np.uint32)


def _marked(flags: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (flags[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1


@dataclass(frozen=True)
class RepeatSketch:
    """For each row of cells, one bit a cell: whether it was counted twice or more.

    `common` holds, for each count in COMMON, one bit for 8 cells of the first row, or is empty.
    """

    bits: int
    rows: tuple[np.ndarray, ...]
    common: tuple[np.ndarray, ...] = ()

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        """True for each key whose estimated count is two or more."""
        result = np.ones(len(keys), bool)
        for row, flags in enumerate(self.rows):
            cells = _cells(keys, row, self.bits)
            result &= _marked(flags, cells)
        return result

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """0 for keys that occur once, then 1, 2 and 3 for repeated, common and very common ones."""
        cells = _cells(keys, 0, self.bits) >> 3
        return self.repeated(keys) * (1 + sum(_marked(flags, cells).astype(np.uint8) for flags in self.common))


def _pack_cells(cells: np.ndarray) -> bytes:
    """Sorted 16-bit cells as steps, low bytes first: the high ones are mostly 0 and compress away."""
    steps = np.diff(cells, prepend=cells.dtype.type(0))
    return (steps & 255).astype(np.uint8).tobytes() + (steps >> 8).astype(np.uint8).tobytes()


def _unpack_cells(packed: pa.Buffer) -> np.ndarray:
    low, high = np.frombuffer(packed, np.uint8).astype(np.int64).reshape(2, -1)
    return np.cumsum(low + (high << 8))


def sketch_repeats(
    texts: DataFrame, keys_of: Callable[[pa.Array], np.ndarray], bits: int = 27, rows: int = 2, ranked: bool = False
) -> RepeatSketch:
    """Count the keys of a one-column table of texts in one or two rows of 2**bits cells.

    `keys_of` returns the 64-bit keys of a block of texts, each key once for each text that has it.
    The result takes 2**bits / 8 bytes a row. A second row squares the share of false reports
    while the sketch is sparse. `ranked` adds the marks of common keys, a quarter of a row; it takes 6 bits or more.
    """
    most = COMMON[0] if ranked else 2  # what one batch counts of a cell
    slices = 1 << max(0, bits - SLICE_BITS)
    width = min(bits, SLICE_BITS)

    def packed(keys: list[np.ndarray]) -> pa.RecordBatch:
        numbers, cells = [], []
        for row in range(rows):
            own = np.sort(_cells(np.concatenate(keys), row, bits))
            own = own[np.concatenate([[True] * min(most, len(own)), own[most:] != own[:-most]])]
            bounds = np.searchsorted(own, np.arange(slices + 1, dtype=np.uint64) << np.uint64(width))
            low = own & np.uint32((1 << width) - 1)
            for number in np.flatnonzero(np.diff(bounds)):
                numbers.append(row * slices + number)
                cells.append(_pack_cells(low[bounds[number] : bounds[number + 1]]))
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(cells, pa.binary())], ["slice", "cells"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[np.ndarray] = []
        for batch in batches:
            column = filled(batch.column(0))
            for a, b in text_blocks(column):
                keys.append(keys_of(column.slice(a, b - a)))
                if sum(map(len, keys)) >= _BATCH_KEYS:
                    yield packed(keys)
                    keys = []
        if keys:
            yield packed(keys)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by slice: one slice of counters is held at a time."""
        current, counts = None, np.zeros(1 << width, np.uint8)

        def flags() -> pa.RecordBatch:
            planes = [counts >= 2]
            if ranked:
                planes += [(counts >= least).reshape(-1, 8).any(axis=1) for least in COMMON]
            packed_flags = b"".join(np.packbits(plane, bitorder="little").tobytes() for plane in planes)
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([packed_flags])], ["slice", "flags"])

        for batch in batches:
            for number, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != current:
                    if current is not None:
                        yield flags()
                    current, counts = number, np.zeros(1 << width, np.uint8)
                more = np.bincount(_unpack_cells(cells.as_buffer()), minlength=1 << width)
                counts = np.minimum(counts + more, 255).astype(np.uint8)
        if current is not None:
            yield flags()

    parts = texts.mapInArrow(sketch, "slice int, cells binary")
    merged = parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, "slice int, flags binary")
    size = (1 << width) // 8
    table = np.zeros((rows * slices, size + len(COMMON) * size // 8 * ranked), np.uint8)
    for row in merged.collect():  # all rows together are the sketch
        table[row["slice"]] = np.frombuffer(row["flags"], np.uint8)
    common = [table[:slices, at : at + size // 8].ravel() for at in range(size, table.shape[1], max(1, size // 8))]
    return RepeatSketch(bits, tuple(table[:, :size].reshape(rows, -1)), tuple(common))
