"""Word-based operators against plain Python versions of the same definitions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from almanac.llm import jaccard_join
from almanac.llm.components import connected_components
from almanac.llm.jaccard_join import group_similar
from almanac.llm.license_scan import PHRASES, label_licenses
from almanac.llm.quality_rules import judge_quality, measure_quality
from almanac.llm.sketch import sketch_repeats
from almanac.llm.substring_dedup import remove_repeated_passages
from almanac.llm.wordhash import hash_words
from almanac.sources.store import gathered
from tests.llm.rows import corpus, documents, with_clashing_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def stripped(rows: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    first: dict[tuple, int] = {}
    for i, text in rows:
        words = words_of(text)
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            first[key] = min(i, first.get(key, i))
    result = {}
    for i, text in rows:
        words = words_of(text)
        keep = [True] * len(words)
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < i:
                keep[at : at + window] = [False] * window
        kept = [w for w, k in zip(words, keep) if k]
        result[i] = (len(words), len(words) - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest())
    return result


@pytest.mark.parametrize("bits", [8, 20])
def test_repeated_passages(spark, bits):
    """A tiny sketch reports every window, a larger one few; the result is the same."""
    rows = corpus(3)
    got = remove_repeated_passages(with_clashing_columns(documents(spark, rows)), 13, bits).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in got} == stripped(rows, 13)
    assert sum(r.n_removed > 0 for r in got) > 20


def grouped(rows: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        words = [w.translate(LOWER) for w in words_of(text)]
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize(("width", "percent", "bits"), [(3, 90, 20), (3, 90, 6), (5, 80, 20), (1, 50, 20)])
def test_similar_groups(spark, width, percent, bits):
    rows = corpus(5)
    got = group_similar(with_clashing_columns(documents(spark, rows)), width, percent, bits).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == grouped(rows, width, percent)
    assert len({r.component_id for r in got}) < len(rows) - 20


def test_components_keep_their_number_of_partitions(spark):
    """Rounds that add partitions write ever more small files."""
    rnd = random.Random(5)
    links = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(260)] + [(k, k + 1) for k in range(500, 560)]
    least = {node: node for link in links for node in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = connected_components(spark.createDataFrame(links * 3, "a long, b long"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found.collect())) == sorted((node, root) for node, root in least.items() if node != root)
    assert found.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_few_links_take_few_files(spark):
    """The number of links, not that of shuffle partitions, decides how many tasks write them."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "60"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = connected_components(spark.createDataFrame([(k, k + 1) for k in range(0, 600, 2)], "a long, b long"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(map(tuple, found.collect())) == [(k + 1, k) for k in range(0, 600, 2)]
    assert found.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    many = gathered(spark.range(0, 3000, 1, 60), rows_a_task=100)
    assert many.rdd.getNumPartitions() == max(30, spark.sparkContext.defaultParallelism) and many.distinct().count() == 3000


def test_chain_of_similar_texts(spark):
    """Neighbours link, ends don't: all are one group. Many texts share most runs without linking."""
    base = [f"w{i}" for i in range(60)]
    rows = [(k, " ".join([*(f"new{i}" for i in range(k)), *base[k:]])) for k in range(25)]
    rows += [(100 + k, " ".join([*base, *(f"own{k}-{i}" for i in range(12))])) for k in range(30)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(documents(spark, rows), 3, 90, 16).collect()}
    assert got == grouped(rows, 3, 90)
    assert len({c for i, (_, c) in got.items() if i < 100}) == 1


def test_similar_groups_in_long_lists(spark, monkeypatch):
    """Two families around the threshold, and a passage that half of all texts share, with lists cut into small squares."""
    monkeypatch.setattr(jaccard_join, "LIST", 3)
    rnd = random.Random(4)
    base = [f"w{i}" for i in range(80)]
    other = [*base[:75], *(f"x{i}" for i in range(8))]
    rows = []
    for k in range(60):
        words = list(rnd.choice((base, other)))
        for _ in range(rnd.randint(0, 2)):
            words[rnd.randrange(len(words))] = f"new{rnd.randrange(40)}"
        rows.append((k, " ".join(words)))
    rows += [(100 + k, " ".join([f"own{k}-{i}" for i in range(rnd.randint(0, 9))] + base[:20])) for k in range(60)]
    for width, percent in ((3, 90), (3, 80), (1, 90)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(documents(spark, rows), width, percent, 16).collect()}
        assert got == grouped(rows, width, percent)


def test_sketch_ranks_keys_by_how_common_they_are(spark):
    rows = [(k, " ".join(["all"] + ["many"] * (k < 40) + ["pair"] * (k < 2) + [f"own{k}"])) for k in range(600)]
    keys_of = lambda texts: np.concatenate([np.unique(hash_words(texts.slice(i, 1), True)[0]) for i in range(len(texts))])
    sketch = sketch_repeats(documents(spark, rows, 20).select("text"), keys_of, 20, 1, True)
    assert sketch.ranks(hash_words(pa.array(["own7 pair many all"]), True)[0]).tolist() == [0, 1, 2, 3]


def test_quality_counts(spark):
    rows = corpus(7) + [(900, "a b c d e f a b c d e f a b c d e"), (901, "# * $ % & | < > !"), (902, "x\n\nx\n x\nx")]
    got = {r.doc_id: r for r in measure_quality(with_clashing_columns(documents(spark, rows))).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        words = words_of(text)
        windows = defaultdict(list)
        for at in range(len(words) - 4):
            windows[tuple(words[at : at + 5])].append(at)
        covered = {at + k for starts in windows.values() if len(starts) > 1 for at in starts for k in range(5)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text


def test_quality_rules_name_what_fails(spark):
    clean = "The cat of the house went to the garden and was happy with it all day long"
    rows = [(1, clean), (2, clean.replace(" ", "## ")), (3, clean.upper().replace(" ", "!! ")), (4, None), (5, "zq " * 30), (6, "zq " * 29)]
    failed = {r.doc_id: r.failed_rules for r in judge_quality(measure_quality(documents(spark, rows))).collect()}
    assert failed[1] == []
    assert "symbols" in failed[2] and "exclamations" in failed[3] and "stop words" in failed[5] and "stop words" not in failed[6]
    assert judge_quality(measure_quality(documents(spark, rows)), ()).where("size(failed_rules) > 0").count() == 0


def test_license_places_and_labels(spark):
    notice = "Permission is hereby granted, free of charge, to any individual person obtaining a copy of this software"
    rows = corpus(2, 60) + [
        (900, "Licensed under CC BY-NC 4 and cc\nby; CC BY!"),
        (901, "the GNU General Public License, or the gnu general public LICENSE; general public license"),
        (902, "MIT License. Apache License. mit-license"), (903, notice), (904, "éapache license apache licenseé"), (905, "cc"),
    ]
    got = {r.doc_id: r for r in label_licenses(with_clashing_columns(documents(spark, rows))).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [
            (at, n.label) for n in PHRASES for at in range(len(words)) if words[at : at + len(n.text.split())] == n.text.split()
        ]
        starts = [at for at, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want, text
    assert got[903].labels == "mit" and got[903].base_labels == "" and 0.8 <= got[903].score < 1  # a word was added
    assert got[902].labels == "apache,mit" and got[902].score == 1


def test_rows_repeated_or_without_id(spark):
    """Copies of a row don't remove each other's words; rows without an id stay as they are."""
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs, 13, 16).collect())
    assert removed == [(0, 0), (1, 0), (1, 0), (2, 20)]
    groups = sorted((r.doc_id or 0, r.component_id) for r in group_similar(docs, 3, 90, 16).collect())
    assert groups == [(0, 1), (1, 1), (1, 1), (2, 1)]
    assert measure_quality(docs).count() == 4
    assert label_licenses(docs).count() == 3  # one row for each id and text


def test_empty_tables(spark):
    docs = documents(spark, [])
    for result in (remove_repeated_passages(docs, 13, 16), group_similar(docs, 3, 90, 16), measure_quality(docs), label_licenses(docs)):
        assert result.count() == 0
