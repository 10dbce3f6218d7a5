"""Filter audit, contiguous shards and vector codes against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from urllib.parse import urlparse
from urllib.request import url2pathname

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from almanac.llm import term_matrix as matrix_module
from almanac.llm.filter_audit import audit_orders, failed_filters
from almanac.llm.queries import document_shards_job, vector_codes_job
from almanac.llm.shards import cut_into_shards, write_shards
from almanac.llm.term_matrix import row_totals, term_matrix
from almanac.llm.vector_codes import Codebook, component_bound, compress_vectors
from almanac.sources.store import written
from tests.llm.rows import SCHEMA, corpus, documents, with_clashing_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_failures(docs, labels) -> dict[str, list[tuple[str, bool, bool]]]:
    """For each language, what every document fails and whether it is good or toxic."""
    first: dict[str, int] = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    parts = defaultdict(list)
    for doc_id, text, lang in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and doc_id > first[text],
        }
        marks = [m for i, *m in labels if i == doc_id]
        good, toxic = any(q == 1 for q, _ in marks), any(t == 1 for _, t in marks)
        parts[lang or ""].append(("".join(k for k, v in fails.items() if v), good, toxic))
    return parts


def plain_audit(parts) -> dict[tuple, tuple]:
    found, shapley = {}, Counter()
    for part, rows in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                failing = sum(name in r[0] for r in rows)
                alone = sum(r[0] == name for r in rows)
                found[part, order, step] = (
                    len(left), len(gone), failing - len(gone), alone, sum(r[1] for r in gone), sum(r[2] for r in gone)
                )
                shapley[part, name] += len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def audited(docs, labels) -> dict[tuple, tuple]:
    return {tuple(r[:3]): tuple(r[3:]) for r in audit_orders(failed_filters(docs, labels)).collect()}


def test_filter_audit_against_applying_every_order(spark):
    rnd = random.Random(5)
    texts = [t for _, t in corpus(3, 120)]
    texts += ["SHOUT " * 30, "50% off", "a#b", "x" * 300_000, " ".join(f"w{i}" for i in range(150)), "Ä Ö Ü " * 50]
    rows = [(i, t, rnd.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    rows += rows[5:12] + [(None, texts[20], "en"), (None, None, "de")]  # repeated rows, and rows without an id
    rows += [(i, "the same text", "en") for i in range(500, 700)]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i in range(0, 600, 2)] + [(4, 1, 1)]
    docs = spark.createDataFrame([(i, t, lang, None, 0) for i, t, lang in rows], SCHEMA).repartition(5)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    want = plain_audit(plain_failures(rows, labels))
    assert audited(with_clashing_columns(docs), with_clashing_columns(marks)) == want
    assert audited(docs.where("false"), marks) == {}


def test_term_matrix_holds_every_word_once(spark):
    rows = corpus(4, 60)
    matrix, dictionary = term_matrix(documents(spark, rows).select("doc_id", "text"))
    words = {r.term: r.word for r in dictionary.collect()}
    assert min(words) >= 0 and max(words) < 3 * len(words) and len(set(words.values())) == len(words)
    got = {}
    for shard in matrix.collect():
        for row, a, b in zip(shard.rows, shard.starts, shard.starts[1:]):
            got[row.doc_id] = {words[t]: n for t, n in zip(shard.terms[a:b], shard.counts[a:b])}
    want = {i: dict(Counter(WORD.findall(t or ""))) for i, t in rows}
    assert got == want
    totals = {r.doc_id: (r.n_words, r.n_terms) for r in row_totals(matrix).collect()}
    assert totals == {i: (sum(c.values()), len(c)) for i, c in want.items()}


def plain_shards(sizes: list[int], shards: int) -> list[tuple[int, int]]:
    total, before, used, places = sum(sizes), 0, Counter(), []
    for size in sizes:
        shard = min(shards - 1, (2 * before + size) * shards // max(1, 2 * total))
        places.append((shard, used[shard]))
        used[shard] += 1
        before += size
    return places


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards_are_contiguous_and_balanced(spark, shards):
    rnd = random.Random(shards)
    sizes = [rnd.choice([0, 1, 5, 30, 31, 400]) for _ in range(700)]
    rows = with_clashing_columns(spark.createDataFrame(list(enumerate(sizes)), "id2 long, w long").repartition(6))
    got = cut_into_shards(rows, ["id2"], F.col("w"), shards).orderBy("id2").collect()
    assert [(r.shard, r.slot) for r in got] == plain_shards(sizes, shards)
    assert [r.size for r in got] == sizes and got[0].words == "mine"
    loads = Counter()
    for r in got:
        loads[r.shard] += r.size
    assert all(abs(loads[s] - sum(sizes) / shards) <= 400 for s in range(shards))


def test_shards_of_odd_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "k long, w long")
    assert cut_into_shards(empty, ["k"], F.col("w"), 3).count() == 0
    same = empty.union(spark.range(900).selectExpr("cast(null as long)", "1"))  # one key for all rows
    got = cut_into_shards(same, ["k"], F.col("w"), 9).groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"))
    assert sorted(map(tuple, got.collect())) == [(s, 100, 99) for s in range(9)]
    weightless = cut_into_shards(same, ["k"], F.col("w") * 0, 9)
    assert weightless.agg(F.max("shard")).first()[0] == 0
    rows = spark.range(100).withColumn("text", F.repeat(F.lit("x"), F.col("id").cast("int")))
    write_shards(cut_into_shards(rows, ["id"], F.length("text"), 4), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 100 and back.select("shard").distinct().count() == 4


def test_document_shards_cover_all_rows(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = document_shards_job(spark, sf0001).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == sorted(docs)
    assert all(r["size"] == len((docs[r.doc_id] or "").encode()) + 16 and r.grown_shard is None for r in got)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(s == list(range(len(s))) for s in slots.values())


def plain_codes(rows, entries: int, rounds: int = 4, parts: int = 4):
    """Codes and errors by comparing every part with every entry, in Python's own whole numbers."""
    points = {i: np.array([math.floor(1024 * x) for x in v], object).reshape(parts, -1) for i, v in rows}
    first = [points[i] for i in sorted(points)[:entries]]
    books = [[tuple(p[at]) for p in first] for at in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for at, book in enumerate(books):
            members = defaultdict(list)
            for p in points.values():
                members[nearest(p[at], book)[1]].append(p[at])
            books[at] = [
                tuple(sum(x) // len(members[n]) for x in zip(*members[n])) if n in members else entry for n, entry in enumerate(book)
            ]
    found = {i: [nearest(p[at], books[at]) for at in range(parts)] for i, p in points.items()}
    return {i: ([n for _, n in f], sum(d for d, _ in f)) for i, f in found.items()}, books


def test_vector_codes_against_all_comparisons(spark):
    rnd = random.Random(9)
    centres = [[rnd.uniform(-1, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, [c + rnd.gauss(0, 0.02) for c in rnd.choice(centres)], rnd.choice([1, 2, None])) for i in range(400)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(50)] + [(2000 + i, [rnd.choice([0.0, 0.5, -0.5])] * 8, 3) for i in range(40)]
    odd = [(3000, None, 1), (3001, [], 1), (3002, [None] * 8, 1), (3003, [math.nan] * 8, 1), (3004, [math.inf] + [0.0] * 7, 1), (3005, [0.5] * 4, 1)]
    table = with_clashing_columns(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, kind int").repartition(4))
    for entries in (20, 600):
        coded, books = compress_vectors(table, entries=entries, label_column="kind")
        want, want_books = plain_codes([r[:2] for r in rows], entries)
        assert {r.id: (r.codes, r.error) for r in coded.collect()} == want
        assert [b.tolist() for b in books] == [[list(e) for e in b] for b in want_books]
    coded, books = compress_vectors(table.where("vec_id >= 3000 and vec_id < 3005"), label_column="kind")
    assert coded.count() == 0 and books == []


def test_far_components_and_uneven_lengths(spark):
    rows = [(i, [float(i), 1e30, -1e30, 0.0, 0.25], 1) for i in range(6)]
    coded, books = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted(r.error for r in coded.collect()) == [0] * 6
    assert books[0][:, 0].tolist() == [1024 * i for i in range(6)] and books[0][0, 1] == component_bound(2)


def test_balls_skip_no_closer_entry():
    rnd = np.random.default_rng(3)
    parts = rnd.integers(-300, 300, (3000, 2))
    book = Codebook(parts[:40])
    codes, _ = book.assign(parts, None)
    for _ in range(5):
        errors = ((parts - book.entries[codes]) ** 2).sum(1)
        counts = np.bincount(codes, minlength=40)
        sums = np.stack([np.bincount(codes, parts[:, d], 40) for d in range(2)], 1).astype(np.int64)
        reach = np.array([errors[codes == n].max(initial=0) for n in range(40)])
        book = book.moved(counts, sums, reach)
        compared = sum(len(n) for n in book.neighbours)
        codes, errors = book.assign(parts, codes)
        again, least = Codebook(book.entries).assign(parts, None)
        assert (codes == again).all() and (errors == least).all() and compared < 40 * 39 / 2


def test_registered_vector_codes(spark, sf0001):
    got = vector_codes_job(spark, sf0001).collect()
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    want, books = plain_codes([(r.vec_id, r.embedding) for r in rows], 256)
    labels = {r.vec_id: r.label for r in rows}
    totals = Counter()
    for i, (_, error) in want.items():
        totals[labels[i]] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    assert {r.vec_id: tuple(r)[1:] for r in got} == {
        i: (bytes(codes).hex(), error, totals[labels[i]], digest) for i, (codes, error) in want.items()
    }


def test_large_rows_of_the_matrix_are_read_one_by_one(spark, monkeypatch):
    """A shard takes megabytes, and a reader decodes a whole Parquet row group at once."""
    monkeypatch.setattr(matrix_module, "SHARD_BYTES", 10)
    stored = []
    monkeypatch.setattr(matrix_module, "written", lambda *a, **k: stored.append(written(*a, **k)) or stored[-1])
    docs = spark.createDataFrame([(i, "some made up words") for i in range(6)], "doc_id long, text string").coalesce(1)
    assert row_totals(matrix_module.term_matrix(docs)[0]).where("n_words = 4").count() == 6
    files = [pq.ParquetFile(url2pathname(urlparse(f).path)) for f in stored[0].inputFiles()]
    assert [f.metadata.row_group(g).num_rows for f in files for g in range(f.num_row_groups)] == [1] * 6
