"""URL rules, languages, toxicity, packing, benchmark items, repeated lines and the whole pipeline."""

from __future__ import annotations

import gc
import random
import re
import zlib
from fnmatch import fnmatchcase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from almanac.llm.decontaminate import ItemFinder, best_match, cut_item, find_benchmark_items, normalized, without_benchmark
from almanac.llm.language_id import fit_language_model, identify_language
from almanac.llm.line_dedup import drop_repeated_lines
from almanac.llm.packing import pack_documents, plan_packing
from almanac.llm.queries import tokenizer_file
from almanac.llm.toxicity import SEPARATORS, LexiconAutomaton, fit_toxicity, toxicity_score
from almanac.llm.url_filter import UrlAutomaton, glob_rule, judge_urls, site_rule
from almanac.llm.wordhash import word_spans
from tests.llm.rows import corpus, documents, with_clashing_columns


def swapped(word: str, term: str) -> bool:
    """Whether swapping two neighbours of `word` gives `term`."""
    return any(word[:i] + word[i + 1] + word[i] + word[i + 2 :] == term for i in range(len(word) - 1))


def edits(a: str, b: str, anywhere: bool = False) -> int:
    """Edit distance by the textbook table; with `anywhere`, to the nearest substring of b."""
    row = [0] * (len(b) + 1) if anywhere else list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row) if anywhere else row[-1]


def test_url_rules(spark):
    rules = (site_rule("org/", "allow"), site_rule("a.org/es/", "block"), site_rule("com/de/", "block"))
    urls = [None, "", "no scheme", "http://A.org", "http://a.ORG/es/1", "http://x.a.org/es", "https://ba.org/es/?q", "x://b.com/de/#t",
            "http://b.com/x.org/", "http://ads-1.b.com/", "http://b.com?http://a.org/", "http://é.org/ü"]
    pages = with_clashing_columns(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got[0] == got[1] == got[2] == ("", "", None, "allow")
    assert got[3] == ("a.org", "", None, "allow") and got[4] == ("a.org", "/es/1", "a.org/es/", "block")
    assert got[5][2] == "org/" and got[6] == ("ba.org", "/es/", "org/", "allow")
    assert got[7] == ("b.com", "/de/", "com/de/", "block") and got[8][2] is None and got[10] == ("b.com", "", None, "allow")
    assert got[9] == ("ads-1.b.com", "/", None, "block") and got[11][2] == "org/"


def test_glob_automaton_against_plain_matching():
    rnd = random.Random(4)
    globs = ["".join(rnd.choice("ab?*") for _ in range(rnd.randint(1, 8))) for _ in range(60)]
    texts = ["".join(rnd.choice("abc") for _ in range(rnd.randint(1, 12))) for _ in range(300)]
    found = UrlAutomaton(tuple(glob_rule(g, "block") for g in globs)).winners(pa.array(texts))
    for text, rule in zip(texts, found):
        fits = [i for i, g in enumerate(globs) if fnmatchcase(text, g)]
        assert rule == min(fits, key=lambda i: (-len(globs[i]), i), default=-1), (text, rule)


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.col("doc_id") % 4 == 1
    model = fit_language_model(docs.where(~held))
    right = docs.where(held).select((identify_language(docs, model, F.col("text"))["lang_pred"] == F.col("lang")).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.97
    odd = documents(spark, [(1, None), (2, ""), (3, "12 !?"), (4, "the"), (5, "x" * 100_000)])
    got = {r.doc_id: r.p for r in with_clashing_columns(odd).select("doc_id", identify_language(odd, model, F.col("text")).alias("p")).collect()}
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (1, 2, 3))
    assert got[4].lang_pred == "en" and 0 <= got[5].score <= 1
    empty = fit_language_model(docs.where("false"))
    assert odd.select(identify_language(odd, empty, F.col("text"))["lang_pred"].alias("l")).distinct().collect()[0].l == "und"


def test_lexicon_automaton_against_edit_distance():
    rnd = random.Random(2)
    terms = ["idiot", "loser", "dumb", "moron", "imbécil", "rott*"]
    words = [*terms[:5], "rotten", "rott", "rot", "rbtten", "idoit", "imbecil", "imb€cil", "imbé😀cil", "imébcil", "ìdiot"]
    for _ in range(4000):
        word = list(rnd.choice(terms[:5]))
        for _ in range(rnd.randint(0, 3)):
            at = rnd.randrange(len(word) + 1)
            word[at : at + rnd.randint(0, 1)] = rnd.choice(["", *"idlosemxéè€"])
        if rnd.random() < 0.3:
            at = rnd.randrange(len(word) + 1)
            word[at : at + 2] = word[at : at + 2][::-1]
        if word:
            words.append("".join(word))
    words = [w for w in words if w]
    raw, _, starts, ends = word_spans(pa.array([" ".join(words)]), SEPARATORS)
    got = dict(zip(*(x.tolist() for x in LexiconAutomaton(terms).matches(raw, starts, ends))))
    for i, word in enumerate(words):
        near = [e for t in terms[:5] if (e := min(edits(word, t), 2 - swapped(word, t))) <= (len(t) >= 5)] + [0] * word.startswith("rott")
        assert got.get(i) == min(near, default=None), word


def test_toxicity(spark, data_root):
    """The sentences with insults are made up for the test."""
    docs, labels = (spark.read.parquet(str(data_root / "sf0.1" / f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.col("doc_id") % 5 == 1
    model = fit_toxicity(docs, labels.where(~held))
    scored = docs.join(labels.where(held), "doc_id").select("toxic", toxicity_score(docs, model, F.col("text")).alias("s"))
    rows = scored.collect()
    pairs = [(a.s > b.s) + (a.s == b.s) / 2 for a in rows if a.toxic == 1 for b in rows if b.toxic == 0]
    assert np.mean(pairs) > 0.85
    texts = [None, "", "A fine day at the sea.", "You are a complete idiiot and a moron", 'She wrote the word "idiot" on the board']
    odd = documents(spark, list(enumerate(texts)))
    got = {r.doc_id: r.s for r in odd.select("doc_id", toxicity_score(odd, model, F.col("text")).alias("s")).collect()}
    assert got[0] == got[1] == got[2] < 0.5 <= got[3] and got[4] < got[3]
    assert fit_toxicity(docs, labels.where("false")).levels[0] < 0.5


def test_packing_plans_place_every_piece_once():
    rnd = random.Random(3)
    for _ in range(200):
        room = rnd.choice([20, 64])
        counts = {rnd.randint(1, rnd.choice([room, room // 4])): rnd.randint(1, 9) for _ in range(rnd.randint(1, 12))}
        seen, sequences = {n: set() for n in counts}, {}
        for length, rank, bins, each, first, offset in plan_packing(counts, room):
            for i in range(bins * each):
                seen[length].add(rank + i)
                sequences.setdefault(first + i // each, []).append((offset + i % each * length, length))
        assert all(seen[n] == set(range(k)) for n, k in counts.items())
        assert sum(map(len, sequences.values())) == sum(counts.values())
        for pieces in sequences.values():
            ends = np.cumsum([n for _, n in sorted(pieces)])
            assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= room
        least = -(-sum(n * k for n, k in counts.items()) // room)
        assert len(sequences) <= 1.5 * least + 1


def fewest_sequences(pieces: tuple[int, ...], room: int) -> int:
    """The least number of sequences, by trying every place for every piece."""
    best = len(pieces)

    def place(number: int, loads: tuple[int, ...]) -> None:
        nonlocal best
        if len(loads) >= best:
            return
        if number == len(pieces):
            best = len(loads)
            return
        for i, load in enumerate(loads):
            if load + pieces[number] <= room:
                place(number + 1, (*loads[:i], load + pieces[number], *loads[i + 1 :]))
        place(number + 1, (*loads, pieces[number]))

    place(0, ())
    return best


def test_packing_is_optimal_where_dominance_settles_all_pieces():
    rnd = random.Random(6)
    for _ in range(400):
        room = 30
        large = [rnd.randint(11, 30) for _ in range(rnd.randint(1, 8))]  # no three fit together
        small = [rnd.randint(1, 10)] * rnd.randint(0, 1)
        plan = plan_packing({n: (large + small).count(n) for n in large + small}, room)
        sequences = {first + i for _, _, bins, _, first, _ in plan for i in range(bins)}
        assert len(sequences) == fewest_sequences(tuple(sorted(large + small, reverse=True)), room), (large, small)


def test_packed_documents(spark):
    rows = corpus(8) + [(900, "it's <|endoftext|> O'Neil 12% don't"), (901, "ΣΑΣ Σ\u0301 ﬁ İ e\u0301"), (902, "word\u00a0joined\u2003here")]
    got = pack_documents(with_clashing_columns(documents(spark, rows)), tokenizer_file(), 100).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want = set()
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for k, start in enumerate(range(0, len(ids), 100)):
            piece = np.array(ids[start : start + 100], "<u4")
            want.add((i, k, start, len(piece), zlib.crc32(piece.tobytes())))
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    places = sorted((r.sequence_id, r.offset, r.length) for r in got)
    for (s, o, n), (s2, o2, _) in zip(places, places[1:]):
        assert (s2, o2) == (s, o + n) if s2 == s else o2 == 0
    assert pack_documents(documents(spark, []), tokenizer_file()).count() == 0


def test_workers_drop_tokenized_words(spark):
    """Python workers outlive a query; once they turn to other work, the words it cached must not fill their memory."""

    def cached(batches):
        gc.collect()
        held = sum(type(x).__name__ == "WordCache" for x in gc.get_objects())
        yield pa.RecordBatch.from_arrays([pa.array([held], pa.int64())], ["held"])

    assert pack_documents(documents(spark, corpus(8)), tokenizer_file()).count()
    others = spark.range(0, 64, 1, 64).mapInArrow(cached, "held long")
    assert others.agg(F.sum("held")).first()[0] == 0


def test_benchmark_items(spark):
    rnd = random.Random(6)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 8))) for _ in range(500)]
    items = [(i, " ".join(rnd.choice(words) for _ in range(25))) for i in range(12)] + [(90, None), (91, ""), (92, "short one")]
    rows: list = [(0, None), (1, ""), (2, "a Short  ONE here")]
    for k in range(60):
        item = list(rnd.choice(items[:12])[1])
        for _ in range(rnd.randint(0, 20)):
            item[rnd.randrange(len(item))] = rnd.choice("xyz ")
        rows.append((10 + k, " ".join(rnd.choice(words) for _ in range(20)) + "\n" + "".join(item).upper()))
    docs = with_clashing_columns(documents(spark, rows))
    found = find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    norm = lambda t: re.sub(r"\s+", " ", t.lower()).strip()
    want = set()
    for i, text in rows:
        for item, pattern in items:
            if text and pattern:
                fewest = edits(norm(pattern), norm(text), True)
                if fewest <= (int(len(norm(pattern)) * 0.06) if len(pattern) >= 24 else 0):
                    want.add((i, item, fewest))
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == want and len(want) > 20
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    long = documents(spark, [(1, " ".join(rnd.choice(words) for _ in range(200_000)) + " " + items[3][1])])
    assert [(r.item_id, r.edits) for r in find_benchmark_items(long, benchmark.where("item_id < 90")).collect()] == [(3, 0)]
    assert without_benchmark(documents(spark, rows), benchmark).count() == len(rows) - len({i for i, _, _ in want})
    assert find_benchmark_items(documents(spark, rows), benchmark.where("false")).count() == 0
    assert "".join(p for _, p in cut_item("abcdefg", 2)) == "abcdefg" and best_match("abc", "xabdc") == (1, 3)


def test_benchmark_items_cut_at_either_end():
    rnd = random.Random(8)
    for _ in range(1500):
        alphabet = rnd.choice(["ab ", "abcdefgh "])
        pattern = normalized("".join(rnd.choice(alphabet) for _ in range(rnd.randint(30, 70))))
        if rnd.random() < 0.3:
            pattern = (pattern[:12] * 5).strip()  # repeats itself
        allowed = rnd.randint(1, 4)
        item = list(pattern)
        for _ in range(rnd.randint(0, 3)):
            at = rnd.randrange(len(item))
            item[at : at + rnd.randint(0, 1)] = rnd.choice(["", "x", "a"])
        item = "".join(item)[rnd.choice([0, 0, 1, 2, 3, 4]) :]
        item = item[: len(item) - rnd.choice([0, 0, 1, 2, 4])]
        before, after = (rnd.choice(["", "", "ab", "abcab " * 5]) for _ in range(2))
        text = before + item + after
        found = ItemFinder([(7, pattern, allowed)]).search(text)
        fewest = edits(pattern, text, True)
        assert [e for _, e, _ in found] == [fewest] * (fewest <= allowed), (pattern, text)


def test_repeated_lines(spark):
    passage = "\n".join(f"line {i} of it" for i in range(5))
    rows = [
        (1, f"start\n{passage}\nend"), (2, f"other\n\n{passage}\nlast"), (3, f"start\n{passage}\nend"), (4, "line 1 of it\nline 2 of it"),
        (5, None), (6, ""), (7, "\n".join(f"{k}" for k in "abcxyzabcd")), (8, "same\n" * 8), (9, "one\ntwo\n" + passage.replace("\n", "\n\n")),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = drop_repeated_lines(docs)
    assert result.columns == docs.columns and result.count() == len(rows)
    got = {r.doc_id: r.text for r in result.select("doc_id", "text").collect()}
    assert got[1] == rows[0][1] and got[2] == "other\n\nlast" and got[3] == "" and got[4] == rows[3][1]
    assert got[5] is None and got[6] == "" and got[7] == "\n".join("abcxyzd") and got[8] == "same\n"
    assert got[9] == "one\ntwo\n\n\n\n"
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_every_repeated_run_of_lines_goes(spark):
    """Random documents of few different lines: runs whose parts first stand in different documents."""
    rng = random.Random(3)
    texts = {i: [rng.choice("abcdefgh") for _ in range(rng.randrange(12))] for i in range(60)}
    seen, want = set(), {}
    for i, lines in texts.items():
        gone = set()
        for at in range(len(lines) - 2):
            run = tuple(lines[at:at + 3])
            gone |= {at, at + 1, at + 2} if run in seen else set()
            seen.add(run)
        want[i] = "\n".join(line for at, line in enumerate(lines) if at not in gone)
    result = drop_repeated_lines(documents(spark, [(i, "\n".join(lines)) for i, lines in texts.items()]))
    assert {r.doc_id: r.text for r in result.collect()} == want


def test_repeated_passages_of_one_or_two_lines_go(spark):
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    one, short, left, right = words("a", 50), words("b", 49), words("c", 30), words("d", 20)
    texts = {
        1: one, 2: f"new\n{one}", 3: one, 4: short, 5: short, 6: f"{left}\n\n{right}\nend", 7: f"{left}\n{right}", 8: f"{right}\n{left}",
        9: f"top\n{left}\n{right}", 10: f"{left}\nbetween\n{right}", 11: f"twice {one}\ntwice {one}",
    }
    result = drop_repeated_lines(documents(spark, list(texts.items())))
    gone = {2: "new", 3: "", 7: "", 9: "top", 11: f"twice {one}"}
    assert {r.doc_id: r.text for r in result.collect()} == texts | gone


def test_every_repeated_long_run_of_lines_goes(spark):
    """Random documents of lines with 1, 26 and 60 words, compared with a plain search."""
    rng = random.Random(5)
    pool = [" ".join([name] * n) for name in "abcdefgh" for n in (1, 26, 60)]
    texts = {i: [rng.choice(pool) for _ in range(rng.randrange(1, 7))] for i in range(60)}
    seen, want = set(), {}
    for i, lines in texts.items():
        gone = set()
        for at in range(len(lines)):
            for size in range(1, min(3, len(lines) - at) + 1):
                run = tuple(lines[at:at + size])
                if size == 3 or len(" ".join(run).split()) >= 50:
                    gone |= set(range(at, at + size)) if run in seen else set()
                    seen.add(run)
        want[i] = "\n".join(line for at, line in enumerate(lines) if at not in gone)
    result = drop_repeated_lines(documents(spark, [(i, "\n".join(lines)) for i, lines in texts.items()]))
    assert {r.doc_id: r.text for r in result.collect()} == want


def test_near_duplicates_with_repeated_rows_and_missing_ids(spark, sf0001):
    words = lambda name: " ".join(f"{name}{k}" for k in range(60))
    a, b, c, d, e = map(words, "abcde")
    rows = [(1, a), (1, a), (2, a + " end"), (None, a), (None, b), (None, b), (None, b + " end"), (3, c), (3, d), (4, d), (5, e), (3, a), (6, None)]
    docs = documents(spark, rows)
    kept = corpus_pipeline.one_of_each_group(spark, docs, sf0001)
    assert kept.columns == docs.columns
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(got) == len(set(got)) == 6 and (set(got) - {(None, b), (None, b + " end")}) == {(1, a), (3, c), (3, d), (5, e), (6, None)}


def test_benchmark_items_in_documents_without_an_id(spark, sf0001):
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("length(text) > 50").first().text
    docs = documents(spark, [(None, f"before {item} after"), (None, "clean"), (1, item), (1, "clean too")])
    kept = corpus_pipeline.without_benchmark_items(spark, docs, sf0001)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, "clean"), (1, "clean too")}


def test_pipeline(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = {r.doc_id for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        now = {r.doc_id for r in docs.collect()}
        assert now <= before and len(now) > 0.7 * len(before)
        before = now
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == before
