"""Group documents whose sets of word n-grams overlap, with an exact Jaccard threshold.

Two sets can only reach the threshold if the first elements of both, in one common order, share an
element. These prefixes form an index: a list of sets for each element. The order follows a count-min
sketch of the corpus. Elements found in one document only come first and need no list, so unrelated
texts leave the index at once. Common ones come last, so boilerplate hardly gets into a prefix.

Relations between sets save most comparisons within a list:

- Equal sets are one entry and share every answer.
- Each list is cut into blocks of similar size. All entries of a block are compared with its first
  one; entries that link to it have the same group and are not compared with each other.
- Groups that still meet in a list are compared by one set each, and only where sizes and positions
  leave room for enough common elements. Other blocks are skipped.
- The answers of all other sets follow from that one: two sets share at most what those of their
  groups share, and what each has beyond its group's. Only pairs that this leaves open are compared.

Lists that stay long are cut into squares of LIST x LIST entries, which different tasks compare.

Sets carry the parities of their elements in 256 hashed cells, and once more in 2048 cells.
Every cell in which two sets differ takes an element that only one of them has. That rules out
nearly all other pairs before their sets, which are large, are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.components import connected_components
from almanac.llm.sketch import sketch_repeats
from almanac.llm.wordhash import filled, hash_words, mix, owners, rolling, text_blocks, window_starts
from almanac.sources.store import checkpointed, gathered


LIST = 2000


def _packed(elements: np.ndarray) -> bytes:
    """Six of the eight bytes of each hash: enough to tell the elements of two sets apart."""
    return elements.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(elements: pa.Scalar) -> np.ndarray:
    short = np.frombuffer(elements.as_buffer(), np.uint8).reshape(-1, 6)
    return np.pad(short, ((0, 0), (0, 2))).view("<u8").ravel()


def _parities(elements: np.ndarray, bits: int) -> np.ndarray:
    """Whether an odd number of elements falls into each of 2**bits cells, 64 cells in a number."""
    cells = (mix(elements) >> np.uint64(64 - bits)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=1 << bits) & 1).view(np.int64)


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All distinct n-gram hashes of a block, sorted within each text, and the text of each one."""
    words, first = hash_words(texts, lower=True)
    starts = window_starts(first, width)
    keys, rows = [rolling(words, width)[starts]], [owners(first, starts)]
    sizes = np.diff(first)
    for size in range(1, width):  # shorter texts are one n-gram as a whole
        short = np.flatnonzero(sizes == size)
        keys.append(rolling(words, size)[first[short]])
        rows.append(short)
    keys, rows = np.concatenate(keys), np.concatenate(rows)
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return keys[new], rows[new]


def _close(a_size: Column, b_size: Column, common: Column, percent: int) -> Column:
    return (100 + percent) * common >= percent * (a_size + b_size)


def group_similar(
    docs: DataFrame, width: int = 5, percent: int = 80, sketch_bits: int = 28, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of `docs`: id, n_shingles and component_id.

    A text's set holds its distinct runs of `width` words, A to Z lower-cased; a shorter text is one
    run. Two texts link when their sets' intersection is at least `percent` % of their union.
    component_id is the smallest id that links reach. Texts that are null or have no words have an
    empty set and link with nothing. Rows that share an id are grouped each by its own text.
    """
    context = docs.sparkSession.sparkContext
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketch = context.broadcast(sketch_repeats(rows.select("text"), lambda texts: _sets(texts, width)[0], sketch_bits, 1, True))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sizes for all rows; for rows with a repeated element in their prefix also the set."""
        for batch in batches:
            texts = filled(batch.column(1))
            for a, b in text_blocks(texts):
                keys, of = _sets(texts.slice(a, b - a), width)
                ranks = sketch.value.ranks(keys)
                by_rank = keys[np.lexsort((keys, ranks, of))]
                bounds = np.searchsorted(of, np.arange(b - a + 1))
                names, sets, heads, places, parities, wide = [], [], [], [], [], []
                for low, high in zip(bounds, bounds[1:]):
                    size = high - low
                    prefix = size - (percent * size + 99) // 100 + 1 if size else 0
                    alone = size - np.count_nonzero(ranks[low:high])
                    own = keys[low:high]
                    shared = by_rank[low + alone : low + max(alone, prefix)]
                    heads.append(shared.view(np.int64) if len(shared) else None)
                    places.append(np.arange(alone, alone + len(shared), dtype=np.int32) if len(shared) else None)
                    sets.append(_packed(own) if len(shared) else None)
                    parities.append(_parities(own, 8) if len(shared) else None)
                    wide.append(_parities(own, 11) if len(shared) else None)
                    sums = (mix(own).sum(dtype=np.uint64), mix(own ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64))
                    names.append(np.array(sums, np.uint64).tobytes() if len(shared) else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.diff(bounds), pa.int64()), pa.array(names, pa.binary()),
                     pa.array(sets, pa.binary()), pa.array(heads, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32())),
                     pa.array(parities, pa.list_(pa.int64())), pa.array(wide, pa.list_(pa.int64()))],
                    ["id", "n", "node", "elements", "heads", "places", "parities", "wide"],
                )

    schema = (
        f"id {id_type}, n long, node binary, elements binary, heads array<long>, places array<int>, "
        "parities array<long>, wide array<long>"
    )
    described = checkpointed(rows.mapInArrow(describe, schema))
    sketch.destroy()  # the checkpoint is never computed again: free the sketch on all machines
    listed = described.where("node IS NOT NULL")
    classes = gathered(listed.groupBy("node").agg(F.min("id").alias("first")))
    groups = _groups(listed, percent)
    named = classes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "group").select("node", "component_id")
    result = described.select("id", "n", "node").join(named, "node", "left")
    return result.select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def _groups(listed: DataFrame, percent: int) -> DataFrame:
    """(node, component) for every node that links join to a smaller one."""
    block = F.floor(F.log("n") / F.log(F.lit(100 / percent)) + 1e-9).cast("int").alias("block")
    heads = listed.select("node", "n", "heads", "places").dropDuplicates(["node"])  # equal sets are one
    entries = heads.select("node", "n", block, F.explode(F.arrays_zip("heads", "places")).alias("e"))
    entries = entries.select("node", "n", "block", F.col("e.heads").alias("element"), F.col("e.places").alias("place"))
    shared = entries.groupBy("element").agg(F.count("*").alias("entries")).where("entries > 1").select("element")
    entries = checkpointed(entries.join(shared, "element"))  # lists of one set are gone

    sets = listed.select("node", "n", "elements", "parities", "wide").dropDuplicates(["node"])
    sets = checkpointed(sets.join(entries.select("node").distinct(), "node", "left_semi"))

    leader = F.min(F.struct("place", "node")).alias("leader")
    leaders = entries.groupBy("element", "block").agg(leader, F.count("*").alias("entries")).where("entries > 1")
    near = entries.join(leaders.select("element", "block", F.col("leader.node").alias("other")), ["element", "block"])
    pairs = near.where("node != other").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
    groups = connected_components(_linked(_common(pairs.distinct(), sets, percent), percent))

    grouped = entries.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    mixed = grouped.groupBy("element").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    grouped = checkpointed(grouped.join(mixed.select("element"), "element", "left_semi"))
    members = _members(grouped, sets, percent)
    met = gathered(_meeting_groups(grouped, members, sets, percent))
    groups = _joined(groups, _linked(met, percent))
    undecided = gathered(_undecided(groups, members, met, percent))
    if undecided.isEmpty():
        return groups
    return _joined(groups, gathered(_open_links(grouped, members, undecided, sets, percent)))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    return groups if links.isEmpty() else connected_components(groups.toDF("a", "b").union(links))


def _undecided(groups: DataFrame, members: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """(many, few, common): groups still apart although sets other than those that name them may link, the larger first."""
    enough = (100 + percent) * F.col("common")
    pairs = met.where((enough >= F.col("need")) & (enough < percent * (F.col("a_n") + F.col("b_n")))).select("a", "b", "common")
    pairs = pairs.join(groups.toDF("a", "a_whole"), "a", "left").join(groups.toDF("b", "b_whole"), "b", "left")
    pairs = pairs.where(F.coalesce("a_whole", "a") != F.coalesce("b_whole", "b")).select("a", "b", "common")
    classes = members.groupBy("group").agg(F.count("*"))
    pairs = pairs.join(classes.toDF("a", "a_sets"), "a").join(classes.toDF("b", "b_sets"), "b")
    larger = F.col("a_sets") >= F.col("b_sets")
    return pairs.select(F.when(larger, F.col("a")).otherwise(F.col("b")).alias("many"), F.when(larger, F.col("b")).otherwise(F.col("a")).alias("few"), "common")


def _members(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, n, group, own): `own` elements of each set are not in the set that its group is named by."""
    nodes = grouped.select("node", "n", "group").distinct()
    others = nodes.where("node != group").select(F.col("node").alias("a"), F.col("group").alias("b"), F.lit(0).alias("need"))
    common = _common(others, sets, percent).select(F.col("a").alias("node"), "common")
    own = F.when(F.col("node") == F.col("group"), 0).otherwise(F.col("n") - F.col("common")).alias("own")
    return gathered(nodes.join(common, "node", "left").select("node", "n", "group", own))


def _meeting_groups(grouped: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, need, a_n, b_n, common) for groups that share a list and may have a link between them.

    `need` is 100 + percent times what the sets that name the groups must share for any link at all.
    """
    classes = members.groupBy("group").agg(F.min("n").alias("least"), F.max("own").alias("own"))
    classes = classes.join(sets.select(F.col("node").alias("group"), "n", "parities"), "group")
    lists = grouped.groupBy("element", "block", "group").agg(F.max(F.col("n") - F.col("place")).alias("rest"))
    long = lists.groupBy("element").agg(F.ceil(F.count("*") / LIST).alias("cuts")).where("cuts > 1")
    lists = lists.join(long, "element", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1))).join(classes, "group")
    cut, cuts = F.expr("pmod(xxhash64(group), cuts)"), F.explode(F.expr("sequence(0, cuts - 1)"))
    x = lists.withColumn("row", cut).withColumn("column", cuts).withColumn("up", F.explode(F.array(F.lit(0), F.lit(1))))
    x = x.withColumn("block", F.col("block") + F.col("up")).alias("x")
    y = lists.withColumn("column", cut).withColumn("row", cuts).alias("y")
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("element", "block", "row", "column")]
    needed = percent * (F.col("x.least") + F.col("y.least"))
    need = needed - (100 + percent) * (F.col("x.own") + F.col("y.own"))
    fits = (
        (F.col("x.group") != F.col("y.group")) & ((F.col("up") == 1) | (F.col("x.group") < F.col("y.group")))
        & ((100 + percent) * F.least("x.rest", "y.rest") >= needed)
        & ((100 + percent) * (F.col("x.n") + F.col("y.n") - _differ("x", "y")) >= 2 * need)
    )
    for condition in same:
        fits = condition & fits
    pairs = x.join(y, fits).select(F.least("x.group", "y.group").alias("a"), F.greatest("x.group", "y.group").alias("b"), need.alias("need"))
    return _common(pairs.distinct(), sets, percent)


def _open_links(grouped: DataFrame, members: DataFrame, undecided: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets of undecided groups. Only entries of the smaller group are copied, once for each part of a long list."""
    entries = grouped.select("node", "element", "place").join(members, "node").join(sets.select("node", "parities"), "node")
    large = entries.withColumnRenamed("group", "many").join(undecided.select("many").distinct(), "many", "left_semi")
    lists = large.groupBy("element", "many").agg(F.ceil(F.count("*") / LIST).alias("cuts"))
    x = large.join(lists, ["element", "many"]).withColumn("row", F.expr("pmod(xxhash64(node), cuts)")).alias("x")
    y = undecided.join(entries.withColumnRenamed("group", "few"), "few").join(lists, ["element", "many"])
    y = y.withColumn("row", F.explode(F.expr("sequence(0, cuts - 1)"))).alias("y")
    room = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"), F.col("y.common") + F.col("x.own") + F.col("y.own"))
    fits = _close(F.col("x.n"), F.col("y.n"), room, percent)
    fits &= (100 + percent) * (F.col("x.n") + F.col("y.n") - _differ("x", "y")) >= 2 * percent * (F.col("x.n") + F.col("y.n"))
    for name in ("element", "many", "row"):
        fits = (F.col(f"x.{name}") == F.col(f"y.{name}")) & fits
    pairs = x.join(y, fits).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    return _linked(_common(pairs, sets, percent), percent)


def _differ(a: str, b: str) -> Column:
    """The least number of elements that only one of two sets has, by their parities."""
    return sum(F.bit_count(F.col(f"{a}.parities")[k].bitwiseXOR(F.col(f"{b}.parities")[k])) for k in range(4))


def _linked(pairs: DataFrame, percent: int) -> DataFrame:
    return pairs.where(_close(F.col("a_n"), F.col("b_n"), F.col("common"), percent)).select("a", "b")


def _common(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, need) with both sizes and the number of common elements.

    Pairs whose parities show that 100 + percent times that number stays under `need` are left out.
    Without that column, it is what a link takes.
    """
    light, full = sets.select("node", "n", "wide"), sets.select("node", "n", "wide", "elements")
    both = pairs.join(light.toDF("a", "a_n", "a_wide"), "a").join(full.toDF("b", "b_n", "b_wide", "b_set"), "b")
    total = F.col("a_n") + F.col("b_n")
    if "need" not in pairs.columns:
        both = both.withColumn("need", percent * total)
    cells = F.zip_with("a_wide", "b_wide", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(cells, F.lit(0), lambda x, y: x + y)
    likely = both.where((100 + percent) * (total - differ) >= 2 * F.col("need")).select("a", "b", "need", "a_n", "b_n", "b_set")

    @F.arrow_udf("long")
    def common(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([len(np.intersect1d(_unpacked(a), _unpacked(b), True)) for a, b in zip(left, right)], pa.int64())

    both = likely.join(sets.select(F.col("node").alias("a"), F.col("elements").alias("a_set")), "a")
    return both.select("a", "b", "need", "a_n", "b_n", common("a_set", "b_set").alias("common"))
