"""Product quantization: each vector becomes a few short codes, one for each part of it.

Codebooks are fitted by exact k-means in whole numbers, so results don't depend on how the work is
split. After the first round, the entries' balls save most comparisons (ball k-means). An entry's ball
holds the parts assigned to it. By the triangle inequality, a part at distance d from its entry can
only move to an entry within 2 d of that entry. So only entries within twice the ball's radius are
neighbours, parts nearer than half the way to the first neighbour stay without a look (the stable
core), and each ring around the core is compared with the neighbours in its reach alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.sources.store import written


@dataclass
class Codebook:
    """The entries for one part of the vectors, and each entry's neighbours after the last move."""

    entries: np.ndarray  # (entries, width), whole numbers
    neighbours: list[np.ndarray] | None = None  # for each entry, those in reach of its ball, nearest first
    gaps: list[np.ndarray] | None = None  # squared distances to them

    def moved(self, counts: np.ndarray, sums: np.ndarray, reach: np.ndarray) -> Codebook:
        """The codebook after each used entry went to the mean of its parts, rounded down.

        `reach` is the greatest squared distance of an entry's parts from its old place. With the way
        that the entry moved it bounds the ball's new radius.
        """
        entries = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], self.entries)
        way = np.sqrt(((entries - self.entries) ** 2).sum(1))
        radius = (np.sqrt(reach) + way) * (1 + 1e-9)
        between = squared_distances(entries, entries)
        neighbours, gaps = [], []
        for entry, row in enumerate(between):
            near = np.flatnonzero(row <= 4 * radius[entry] ** 2)
            near = near[near != entry]
            near = near[np.argsort(row[near], kind="stable")]
            neighbours.append(near)
            gaps.append(row[near])
        return Codebook(entries, neighbours, gaps)

    def assign(self, parts: np.ndarray, codes: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and the squared distance to it; the lowest of several nearest.

        `codes` are the entries that the parts were assigned to before the last move.
        """
        if codes is None or self.neighbours is None:
            distances = squared_distances(parts, self.entries)
            best = distances.argmin(1)
            return best, distances[np.arange(len(parts)), best]
        best = codes.copy()
        errors = ((parts - self.entries[codes]) ** 2).sum(1)
        order = np.argsort(codes, kind="stable")
        balls, first = np.unique(codes[order], return_index=True)
        for ball, members in zip(balls, np.split(order, first[1:])):
            ring = np.searchsorted(self.gaps[ball], 4 * errors[members], "right")  # neighbours in reach
            outside, ring = members[ring > 0], ring[ring > 0]
            if not len(outside):
                continue
            near = np.append(self.neighbours[ball][: ring.max()], ball)
            rank = np.append(np.arange(ring.max()), -1)
            by_number = np.argsort(near)
            near, rank = near[by_number], rank[by_number]
            distances = squared_distances(parts[outside], self.entries[near])
            distances[rank[None, :] >= ring[:, None]] = np.iinfo(np.int64).max
            nearest = distances.argmin(1)
            best[outside] = near[nearest]
            errors[outside] = distances[np.arange(len(outside)), nearest]
        return best, errors


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two whole-number tables.

    Products are taken in floating point, which is exact up to 2**53; `component_bound` keeps them there.
    """
    x, y = a.astype(np.float64), b.astype(np.float64)
    return ((x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * (x @ y.T)).astype(np.int64)


def component_bound(width: int) -> int:
    """The largest size of a component with which distances over `width` of them stay exact."""
    return int((2**50 / width) ** 0.5)


def _points(column: pa.Array, parts: int) -> np.ndarray:
    """A list column of equal lengths as whole numbers (rows, parts, width), filled up with zeros."""
    values = column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)
    missing = -values.shape[1] % parts
    return np.pad(values, ((0, 0), (0, missing))).reshape(len(column), parts, -1)


def _assigned(points: DataFrame, books: list[Codebook]) -> DataFrame:
    """`points` (id, label, point, codes) with new `codes` and the squared distances `errors`."""
    shared = points.sparkSession.sparkContext.broadcast(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _points(batch.column("point"), len(shared.value))
            codes = batch.column("codes")
            before = None if codes.null_count else codes.flatten().to_numpy().reshape(len(parts), -1).astype(np.int64)
            found = [
                book.assign(parts[:, at], None if before is None else before[:, at]) for at, book in enumerate(shared.value)
            ]
            ends = pa.array(np.arange(len(parts) + 1) * len(found), pa.int32())
            lists = [
                pa.ListArray.from_arrays(ends, pa.array(np.stack(x, 1).ravel(), kind)) for x, kind in zip(zip(*found), (pa.int32(), pa.int64()))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), batch.column("point"), *lists], ["id", "label", "point", "codes", "errors"]
            )

    kinds = {f.name: f.dataType.simpleString() for f in points.schema}
    return points.mapInArrow(
        assign, f"id {kinds['id']}, label {kinds['label']}, point array<int>, codes array<int>, errors array<long>"
    )


def _move(points: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """The codebooks after every entry moved to the mean of its parts.

    Each task adds up its parts by entry; Spark adds up the tasks. One row an entry reaches the driver.
    """
    sizes = [book.entries.shape for book in books]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(n, np.int64) for n, _ in sizes]
        reach = [np.zeros(n, np.int64) for n, _ in sizes]
        sums = [np.zeros(size, np.int64) for size in sizes]
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _points(batch.column("point"), len(sizes))
            codes = batch.column("codes").flatten().to_numpy().reshape(len(parts), -1)
            errors = batch.column("errors").flatten().to_numpy().reshape(len(parts), -1)
            for at in range(len(sizes)):
                order = np.argsort(codes[:, at], kind="stable")
                used, first, n = np.unique(codes[order, at], return_index=True, return_counts=True)
                counts[at][used] += n
                sums[at][used] += np.add.reduceat(parts[order, at], first)
                reach[at][used] = np.maximum(reach[at][used], np.maximum.reduceat(errors[order, at], first))
        for at in range(len(sizes)):
            used = np.flatnonzero(counts[at])
            ends = pa.array(np.arange(len(used) + 1) * sizes[at][1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), at), pa.int32()), pa.array(used, pa.int32()), pa.array(counts[at][used]),
                 pa.array(reach[at][used]), pa.ListArray.from_arrays(ends, pa.array(sums[at][used].ravel()))],
                ["part", "entry", "n", "reach", "sums"],
            )

    added = points.select("point", "codes", "errors").mapInArrow(add_up, "part int, entry int, n long, reach long, sums array<long>")
    width = range(sizes[0][1])
    totals = added.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.max("reach").alias("reach"), F.array(*[F.sum(F.col("sums")[i]) for i in width]).alias("sums")
    )
    counts = [np.zeros(n, np.int64) for n, _ in sizes]
    reach = [np.zeros(n, np.int64) for n, _ in sizes]
    sums = [np.zeros(size, np.int64) for size in sizes]
    for row in totals.collect():
        counts[row.part][row.entry], reach[row.part][row.entry], sums[row.part][row.entry] = row.n, row.reach, row.sums
    return [book.moved(n, s, r) for book, n, s, r in zip(books, counts, sums, reach)]


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> tuple[DataFrame, list[np.ndarray]]:
    """Rows (id, label, codes, error) of all usable vectors, and the final entries of each part.

    Components are multiplied by `scale` and rounded down; vectors are cut into equal consecutive
    `parts`, with zeros added if their length needs it. Each codebook starts with the parts of the
    vectors with the smallest ids; after `rounds` of assigning and moving, parts are assigned again.
    `error` is the sum of the squared distances to the entries.

    Left out are null and empty vectors, those with a null, infinite or NaN component, and those of
    another length than the vector with the smallest id. Components beyond `component_bound` count as
    that bound, some millions. Equal ids have a row each; fewer vectors than `entries` make smaller
    codebooks, and no vectors give no rows and no codebooks.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & F.coalesce(finite, F.lit(False)))
    first = usable.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    length = first.orderBy("id", "vector").select(F.size("vector")).first()
    if length is None:
        empty = usable.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
        return empty.withColumns({"codes": F.array().cast("array<int>"), "error": F.lit(0).cast("long")}), []
    bound = component_bound(-(-length[0] // parts))
    whole = F.transform(
        vector_column, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(bound)), F.lit(-bound)).cast("int")
    )
    points = usable.where(F.size(vector_column) == length[0]).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), whole.alias("point"), F.lit(None).cast("array<int>").alias("codes")
    )
    start = points.select("id", "point").orderBy("id", "point").limit(entries).collect()
    start = _points(pa.array([row.point for row in start], pa.list_(pa.int32())), parts)
    books = [Codebook(start[:, at]) for at in range(parts)]
    for _ in range(rounds):
        points = written(_assigned(points, books))
        books = _move(points, books)
    error = F.aggregate("errors", F.lit(0).cast("long"), lambda a, x: a + x)
    return _assigned(points, books).select("id", "label", "codes", error.alias("error")), [book.entries for book in books]


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components, by part, entry and place, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
