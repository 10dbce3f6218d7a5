"""Toxicity scores from a lexicon of insults, misspellings included, weighed by their context.

Levenshtein automata for the terms are intersected with the trie of the lexicon and determinised
into one table, so all words of a batch run through it together in numpy. Every hit is then weighed
by the words around it: an insult between quotation marks or after a word of reporting counts
little, one that addresses somebody counts more. Labelled rows turn the sum of weights into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.wordhash import LOWER, filled, text_blocks, word_spans
from almanac.sources.store import checkpointed

#: Common insults in English, German, French and Spanish; labelled rows add more.
INSULTS = (
    "bastard bitch clown coward cretin disgusting dumb filthy idiot imbecile liar loser moron pathetic scum stupid "
    "trash ugly vermin worthless abschaum arschloch dummkopf idiotin versager widerlich connard imbécile ordure "
    "salaud asqueroso basura estúpido idiota imbécil"
).split()
#: Words that report or discuss a term instead of using it.
REPORTING = frozenset(
    b"said says wrote called quote quoted word term insult slur sagte schrieb wort zitat dit mot cita dijo palabra".split()
)
#: Words that address or point at somebody.
ADDRESSING = frozenset("you your youre he she they them du dich ihr tu vous toi eres usted tú".encode().split())
QUOTES = ('"', "“", "”", "„", "«", "»", "‘", "’")
NEAR = 5
LEVELS = 24

#: Bytes that separate words: everything in ASCII but letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _edits_allowed(term: str) -> int:
    return 1 if len(term) >= 5 else 0


class LexiconAutomaton:
    """The words within the allowed edits of any term, as one deterministic automaton over bytes.

    Terms of five characters or more may have one character inserted, deleted or replaced, or two
    neighbours swapped. A term that ends with ``*`` is a stem: it must stand exactly and takes any
    ending. Upper and lower case differ outside ASCII. State 0 is dead.
    """

    def __init__(self, terms: list[str]):
        words = sorted({t.lower() for t in terms if t.strip("*")})
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        stems: set[int] = set()
        for word in words:
            node = 0
            for char in word.rstrip("*"):
                if char not in children[node]:
                    children[node][char] = len(children)
                    children.append({})
                node = children[node][char]
            if word.endswith("*"):
                stems.add(node)
            ends[node] = max(ends.get(node, 0), 0 if word.endswith("*") else _edits_allowed(word))

        # A state holds places in the trie as (node, awaited character) with the fewest edits. A character
        # is awaited after the first of two swapped ones; the place is then already behind both.
        def closed(places: dict[tuple[int, str], int]) -> tuple[tuple[tuple[int, str], int], ...]:
            """Add what a deleted character reaches."""
            for (node, awaited), edits in list(places.items()):
                if edits == 0 and not awaited:
                    for child in children[node].values():
                        places.setdefault((child, ""), 1)
            return tuple(sorted(places.items()))

        letters = sorted({char for word in words for char in word} - {"*"})
        start = closed({(0, ""): 0})
        numbers, queue = {(): 0, start: 1}, [start]
        steps: list[dict[str, int]] = [dict.fromkeys(["", *letters], 0)]  # "" stands for all other characters
        while queue:
            state = queue.pop(0)
            step = {}
            for char in ["", *letters]:
                reached: dict[tuple[int, str], int] = {}

                def reach(node: int, edits: int, awaited: str = "") -> None:
                    reached[node, awaited] = min(edits, reached.get((node, awaited), 9))

                for (node, awaited), edits in state:
                    if awaited:
                        if char == awaited:
                            reach(node, 1)
                        continue
                    if node in stems and edits == 0:
                        reach(node, 0)
                    if char in children[node]:
                        reach(children[node][char], edits)
                    if edits == 0:
                        reach(node, 1)  # inserted character
                        for other, child in children[node].items():
                            reach(child, 1)  # replaced character
                            if char in children[child]:
                                reach(children[child][char], 1, other)  # the second of two swapped ones
                after = closed(reached)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    queue.append(after)
                step[char] = numbers[after]
            steps.append(step)
        rows = _byte_rows(steps, letters)
        self.table = np.stack(rows)
        self.edits = np.full(len(rows), -1, np.int8)  # -1: no term ends here
        for state, number in numbers.items():
            self.edits[number] = min((e for (node, awaited), e in state if not awaited and e <= ends.get(node, -1)), default=-1)

    def matches(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words that lie near a term, by number, and their edits (0: the term itself)."""
        live, state, step = np.arange(len(starts)), np.ones(len(starts), np.int32), 0
        found, edits = [], []
        while len(live):
            state = self.table[state, LOWER[raw[starts[live] + step]]]
            step += 1
            over = starts[live] + step == ends[live]
            hit = over & (self.edits[state] >= 0)
            found.append(live[hit])
            edits.append(self.edits[state[hit]])
            going = ~over & (state > 0)
            live, state = live[going], state[going]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int8)
        order = np.argsort(np.concatenate(found), kind="stable")
        return np.concatenate(found)[order], np.concatenate(edits)[order]


def _byte_rows(steps: list[dict[str, int]], letters: list[str]) -> list[np.ndarray]:
    """The automaton's steps by character as steps by UTF-8 byte, with states inside longer characters added."""
    rows = [np.zeros(256, np.int32) for _ in steps]
    waiting: dict[tuple[int, int], int] = {}

    def wait(left: int, target: int) -> int:
        """The state that reaches `target` after `left` more bytes of any kind."""
        if left == 0 or target == 0:
            return target
        if (left, target) not in waiting:
            waiting[left, target] = len(rows)
            rows.append(np.full(256, wait(left - 1, target), np.int32))
        return waiting[left, target]

    wide = [(char.encode(), char) for char in letters if ord(char) >= 128]
    for number, step in enumerate(steps):
        row = rows[number]
        row[:192] = step[""]
        row[192:224], row[224:240], row[240:] = (wait(left, step[""]) for left in (1, 2, 3))
        for char in letters:
            if ord(char) < 128:
                row[ord(char)] = step[char]
        inside = {b"": number}
        for code, char in wide:
            if step[char] == step[""]:
                continue
            for size in range(1, len(code)):
                if code[:size] not in inside:
                    inside[code[:size]] = len(rows)
                    rows.append(np.full(256, wait(len(code) - size - 1, step[""]), np.int32))
                    rows[inside[code[: size - 1]]][code[size - 1]] = inside[code[:size]]
            rows[inside[code[:-1]]][code[-1]] = step[char]
    return rows


@dataclass(frozen=True)
class ToxicityModel:
    """The automaton, words near a term that clean texts use, and a probability for each level."""

    automaton: LexiconAutomaton
    harmless: frozenset[str]
    levels: np.ndarray


def _context_weight(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, word: int, low: int, high: int) -> float:
    """1 for a plain hit, a quarter for a quoted or reported one, 1.5 for one that addresses somebody."""
    before = [raw[starts[i] : ends[i]].tobytes().lower() for i in range(max(low, word - NEAR), word)]
    after = [raw[starts[i] : ends[i]].tobytes().lower() for i in range(word + 1, min(high, word + 3))]
    left = raw[max(0, starts[word] - 3) : starts[word]].tobytes().decode("utf-8", "ignore").rstrip()
    right = raw[ends[word] : ends[word] + 4].tobytes().decode("utf-8", "ignore").lstrip(".,;!? ")
    if (left.endswith(QUOTES) and right.startswith(QUOTES)) or REPORTING.intersection(before):
        return 0.25
    return 1.5 if ADDRESSING.intersection(before + after) else 1.0


def _hits(automaton: LexiconAutomaton, texts: pa.Array) -> list[list[tuple[str, int, float]]]:
    """For each text its hits: the word, its edits and its weight by context."""
    texts = filled(texts)
    out: list[list[tuple[str, int, float]]] = [[] for _ in range(len(texts))]
    for a, b in text_blocks(texts):
        raw, first, starts, ends = word_spans(texts.slice(a, b - a), SEPARATORS)
        words, edits = automaton.matches(raw, starts, ends)
        rows = np.searchsorted(first, words, "right") - 1
        for word, edit, row in zip(words, edits, rows):
            text = raw[starts[word] : ends[word]].tobytes().decode("utf-8", "replace").lower()
            weight = _context_weight(raw, starts, ends, word, first[row], first[row + 1])
            out[a + row].append((text, int(edit), weight * (1.0 if edit == 0 else 0.8)))
    return out


def _total_weights(hits: Iterable[Iterable[tuple[str, int, float]]], harmless: frozenset[str]) -> np.ndarray:
    """The summed weight of each text's hits, harmless look-alikes left out."""
    return np.array([sum(weight for word, edits, weight in row if edits == 0 or word not in harmless) for row in hits], float)


def _level(weights: np.ndarray) -> np.ndarray:
    """Half points of weight, rounded up, so that any hit lies above level 0."""
    return np.minimum(np.ceil(weights * 2), LEVELS - 1).astype(np.int32)


def learn_terms(docs: DataFrame, labels: DataFrame, sample_rows: int = 5_000) -> list[str]:
    """Words and stems that stand almost only in toxic texts.

    Reads a bounded sample, at most `sample_rows` toxic and as many clean texts, chosen by a hash of
    the id. A word counts once for each different word before it, not once for each text: words of
    a text that was copied a hundred times always follow the same words and don't add up.
    """
    kinds = [labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for kind in (0, 1)]
    some = docs.join(F.broadcast(kinds[0].union(kinds[1])), "doc_id").where("text IS NOT NULL")  # at most 2 * sample_rows ids
    words = F.filter(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    words = some.select("toxic", words.alias("words"))
    pairs = F.explode(F.zip_with(F.slice("words", F.lit(2), F.size("words")), "words", lambda w, before: F.struct(w.alias("word"), before.alias("before"))))
    places = words.select("toxic", pairs.alias("p")).where(F.length("p.word") >= 4).select("toxic", "p.*").distinct()
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in (4, 5, 6)]
    terms = places.select("toxic", F.explode(F.array_compact(F.array("word", *stems))).alias("term"))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    strong = counts.where("bad >= 8 AND bad >= 20 * good")
    found = sorted(r["term"] for r in strong.collect())
    stems = tuple(t[:-1] for t in found if t.endswith("*"))
    return [t for t in found if not any(t.rstrip("*") != stem and t.startswith(stem) for stem in stems)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, insults: tuple[str, ...] | list[str] = tuple(INSULTS)) -> ToxicityModel:
    """Learn terms, harmless look-alikes and the probability of each level of weight.

    `docs` has doc_id and text, `labels` doc_id and toxic; other values than 0 and 1 are no labels.
    Look-alikes and levels are counted over all labelled documents. Texts are read where they lie:
    only their hits are joined with the labels. Without labels, levels fall back to a plain guess.
    Look-alikes reach the driver; as each lies one edit from a term, the terms bound their number.
    """
    docs = docs.select("doc_id", "text")
    labels = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    automaton = LexiconAutomaton([*insults, *learn_terms(docs, labels)])
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    @F.arrow_udf("array<struct<word string, edits int, weight double>>")
    def hits(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("word", pa.string()), ("edits", pa.int32()), ("weight", pa.float64())]))
        rows = [[{"word": w, "edits": e, "weight": x} for w, e, x in row] for row in _hits(shared.value, texts)]
        return pa.array(rows, kind)

    found = checkpointed(docs.select("doc_id", hits("text").alias("hits")).join(labels, "doc_id"))
    near = found.select("toxic", F.explode("hits").alias("hit")).where("hit.edits > 0").groupBy("hit.word")
    harmless = near.agg(F.avg("toxic").alias("bad")).where("bad < 0.5")
    harmless = frozenset(r["word"] for r in harmless.collect())
    listed = docs.sparkSession.sparkContext.broadcast(harmless)

    @F.arrow_udf("int")
    def level(hits: pa.Array) -> pa.Array:
        return pa.array(_level(_total_weights([[h.values() for h in row] for row in hits.to_pylist()], listed.value)))

    totals: dict[int, list[float]] = {}
    for row in found.groupBy(level("hits").alias("level")).agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).collect():
        totals[row["level"]] = [row["bad"], row["n"]]
    return ToxicityModel(automaton, harmless, _rising(totals))


def _rising(totals: dict[int, list[float]]) -> np.ndarray:
    """Probability of each level, never falling from one level to the next.

    Two rows of prior belief a level keep levels without labelled rows at a plain guess. Neighbouring
    levels in the wrong order are merged.
    """
    prior = 1 - 0.5 ** (np.arange(LEVELS) / 2)
    prior[0] = 0.02
    blocks: list[list[float]] = []
    for level in range(LEVELS):
        bad, n = totals.get(level, (0.0, 0.0))
        blocks.append([bad + 2 * prior[level], n + 2, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(size), bad / n) for bad, n, size in blocks])


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: Column) -> Column:
    """The probability that a text is toxic. Null and empty texts get that of a text without hits."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = shared.value
        return pa.array(known.levels[_level(_total_weights(_hits(known.automaton, texts), known.harmless))])

    return score(text)
