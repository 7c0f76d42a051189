"""Phrase counts and set phrases against plain Python; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from emporium.llm.phrases import collocations, count_phrases

LEAST = 6


def plain_counts(rows) -> tuple[dict[str, Counter], Counter]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(" ".join(words[i:i + k]) for i in range(len(words) - k + 1))
    return counts, totals


def plain_collocations(rows, most: int) -> set[tuple]:
    counts, totals = plain_counts(rows)
    found = set()
    for lang, f in counts.items():
        frequent = [p for p in f if " " in p and f[p] >= LEAST]
        left = []
        for phrase in frequent:
            words, a = phrase.split(" "), f[phrase]
            if any(f" {phrase} " in f" {q} " and q != phrase and 100 * f[q] >= 80 * a for q in frequent):
                continue
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            left.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(left)[:most], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["New", "york", "city", "of", "the", "Äh", "x\x1fy", "it's", "a", "b", "c"]
    made = []
    for i in range(120):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(60))
        made.append((text + "in the end of it all", rng.choice(["en", "de", None])))
    return made + [(None, "en"), ("", "fr"), (" .,", "de"), ("word", "fr"), *[("say it again and again", "en")] * 9,
                   ("so so so so so so so so so so so so", "es")]


@pytest.mark.parametrize("shards", [1, 3])
def test_set_phrases_equal_brute_force(spark, rows, shards):
    table = spark.createDataFrame(rows, "text string, lang string").repartition(5).selectExpr("*", "1 AS n", "2 AS `key`")
    counts, totals = count_phrases(table, LEAST, shards=shards)
    plain, words = plain_counts(rows)
    assert {(r.group, r.phrase): (r.n, r.words) for r in counts.collect()} == {
        (lang, p): (n, p.count(" ") + 1) for lang, f in plain.items() for p, n in f.items() if n >= LEAST}
    assert {r.group: r.n_words for r in totals.collect()} == {k: n for k, n in words.items() if k != "x"}
    found = collocations(table, LEAST, most=25, shards=shards).collect()
    assert {tuple(r) for r in found} == plain_collocations(rows, 25) and len(found) > 60


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
