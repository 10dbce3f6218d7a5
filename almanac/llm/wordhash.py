"""64-bit hashes of the words and word windows of many texts at once, in numpy.

A word is a run of bytes other than the six ASCII spaces. Texts stay in Arrow's UTF-8 buffer: no
Python string is made for a word. Equal words have equal hashes in every process and at every
place, so hashes from different tasks can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(np.uint64)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 to base**(size - 1), modulo 2**64."""
    table = _powers[base]
    while len(table) < size:
        step = np.uint64(pow(base, len(table), 1 << 64))
        table = np.concatenate([table, table * step])
        if len(table) <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a column into row ranges of about `most` bytes of text; a longer text stands alone."""
    sizes = np.diff(_offsets(texts))
    first, total = 0, 0
    for row, size in enumerate(sizes):
        if total and total + size > most:
            yield first, row
            first, total = row, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def filled(texts: pa.Array) -> pa.Array:
    """The column with nulls as empty texts."""
    return texts.fill_null("") if texts.null_count else texts


def word_spans(texts: pa.Array, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a block, the first word of each text, and where each word starts and ends.

    `outside` says for each byte value whether it separates words. The second array has one entry
    more than there are texts: text i owns words [first[i], first[i + 1]).
    """
    bounds = _offsets(texts)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~outside[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return raw, np.searchsorted(starts, bounds), starts, ends


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """A hash of the bytes of each span. `lower` folds A to Z only."""
    if lower:
        raw = LOWER[raw]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * _power_table(_BASE, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(raw) + 1)[starts])


def hash_words(texts: pa.Array, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and the first word of each text as in `word_spans`."""
    raw, first, starts, ends = word_spans(texts, IS_SPACE)
    return hash_spans(raw, starts, ends, lower), first


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of `width` words, those across two texts included."""
    count = max(0, len(words) - width + 1)
    total = np.full(count, width, np.uint64)
    for at in range(width):
        total = total * np.uint64(_BASE) + words[at : at + count]
    return mix(total)


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """The words at which a window of `width` words of one text starts."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return np.flatnonzero(left >= width)


def owners(first: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The text that each of the given word numbers belongs to."""
    return np.searchsorted(first, words, "right") - 1
