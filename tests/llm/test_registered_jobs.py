"""The corpus jobs with production parameters: their folds, rules and labels on the small tables."""

from __future__ import annotations

import re
import zlib

from almanac.llm.queries import SITE_RULES, language_labels_job, quality_verdicts_job, toxicity_scores_job, url_verdicts_job

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_held_out_folds_follow_the_id(spark, sf0001):
    languages = language_labels_job(spark, sf0001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in languages)
    scores = toxicity_scores_job(spark, sf0001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scores)
    assert all(r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in scores)
    assert len(languages) == len(scores) == spark.read.parquet(f"{sf0001}/documents.parquet").count()


def test_quality_verdicts_apply_the_base_conditions(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in quality_verdicts_job(spark, sf0001).collect():
        words = WORD.findall(texts[r.doc_id] or "")
        places: dict[tuple, list[int]] = {}
        for at in range(len(words) - 4):
            places.setdefault(tuple(words[at : at + 5]), []).append(at)
        repeated = {at + k for starts in places.values() if len(starts) > 1 for at in starts for k in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert (r.n_words, r.n_repeat_words, r.base_failed) == (len(words), len(repeated), failed)
        assert r.kept == (not failed and not r.failed_rules)


def test_url_verdicts_use_the_longest_site_rule(spark, sf0001):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    assert len(SITE_RULES) == len(rules)
    for r in url_verdicts_job(spark, sf0001).collect():
        fits = [
            rule for rule in rules for host, path in [rule.split("/", 1)]
            if (r.host == host or r.host.endswith(f".{host}")) and r.path.startswith(f"/{path}" if path else "")
        ]
        best = max(fits, key=len, default=None)
        assert r.rule == best and (best is None or r.verdict == rules[best]), r
