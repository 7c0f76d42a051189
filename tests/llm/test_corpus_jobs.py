"""The corpus jobs over small stored tables against plain Python; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from emporium.llm import jobs

BLANK = " \t\n\v\f\r"
ITEM = "Which river flows through the old town of Arlen, and where does it end?"


def made_up_texts() -> dict[int, str | None]:
    """Texts with copies, shared lines, test items, odd white space and nothing at all."""
    pick = random.Random(5)
    lines = ["Home | About", "  home | ABOUT\t", "", "Ünder the hill", "one two  three", "menu", "\x1cmenu", "MENU\r"]
    texts = {i: "\n".join(pick.choices(lines, k=pick.randrange(1, 7))) for i in range(100, 160)}
    odd = [None, "", " \n\t ", "a", "A", "a b", "a b", "a \t\n b", " a b", "one two three", "one\ttwo\nthree",
           f"Quiz. {ITEM} Answer now.", re.sub(r"\W+", "--", ITEM.upper()), ITEM[:40], "say vile zeta! eta", None, "\n",
           "x" * 50_000 + "\nmenu\n" + "long tail " * 20_000]
    return texts | dict(enumerate(odd, 3))


@pytest.fixture(params=["rows", "no rows"])
def tables(request, corpus, spark, tmp_path):
    """The folder of the tables, their texts and their test items."""
    texts = made_up_texts() if request.param == "rows" else {}
    items = [("q10", ITEM), ("q9", f"{ITEM} Name the lake."), ("s", "Zeta, eta"), ("none", None), (None, "one two three")]
    items = items if texts else []
    corpus(texts).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), texts, items


def rows_of(df, *columns) -> dict[int, tuple]:
    rows = df.select("doc_id", *columns).collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r[0]: tuple(r[1:]) for r in rows}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies(spark, tables):
    root, texts, _ = tables
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", x or "") for i, x in texts.items()}
    groups = defaultdict(list)
    for i, text in plain.items():
        groups[text].append(i)
    expected = {i: (min(groups[x]), len(groups[x]), min(groups[x]) == i, sha256(x)) for i, x in plain.items()}
    assert rows_of(jobs.exact_copies(spark, root), "keep_id", "group_size", "kept", "text_sha256") == expected


def test_benchmark_overlap(spark, tables):
    root, texts, items = tables

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for name, text in items:
        item = words(text)
        width = min(10, len(item))
        for k in range(len(item) - width + 1 if item else 0):
            windows[tuple(item[k:k + width])].add(name or "")
    expected = {}
    for i, text in texts.items():
        own, hit, found = words(text), set(), set()
        for width in {len(x) for x in windows}:
            for k in range(len(own) - width + 1):
                if names := windows.get(tuple(own[k:k + width])):
                    hit.update(range(k, k + width))
                    found |= names
        expected[i] = len(own), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit)
    assert rows_of(jobs.benchmark_overlap(spark, root), "n_words", "n_hit", "n_items", "items_sha256",
                   "contaminated") == expected


def test_boilerplate_lines(spark, tables):
    root, texts, _ = tables

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANK))

    lines = {i: (x or "").split("\n") for i, x in texts.items()}
    documents = Counter(k for own in lines.values() for k in {key(x) for x in own})
    expected = {}
    for i, own in lines.items():
        left = [x for x in own if not key(x) or documents[key(x)] < 10]
        expected[i] = len(own), len(own) - len(left), sha256("\n".join(left))
    assert rows_of(jobs.boilerplate_lines(spark, root), "n_lines", "n_dropped", "kept_sha256") == expected


def test_token_id_output(spark, tables):
    root, texts, _ = tables
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    expected, start = {}, 0
    for i, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected[i] = start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))
        start += len(ids)
    assert rows_of(jobs.token_id_output(spark, root), "start", "n_tokens", "ids_crc32") == expected
