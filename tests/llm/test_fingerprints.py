"""Fingerprint classes against plain Python; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from emporium.llm import fingerprints as P


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\v", " ").replace("\f", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(bits: dict[int, int], distance: int = 3) -> dict[int, int]:
    group = {i: i for i in bits}
    near = {i: [j for j in bits if (bits[i] ^ bits[j]).bit_count() <= distance] for i in bits}
    while (new := {i: min(group[j] for j in near[i]) for i in bits}) != group:
        group = new
    return group


def test_classes_equal_brute_force(corpus):
    texts = {1: None, 2: "", 3: " \n", 4: "One", 5: "one", 6: "É  b", 7: "a\x1cb c\td", 8: "x " * 70_000}
    for i in range(80):
        words = random.Random(i // 8).choices("ab cd ef gh ij kl mn op qr st".split(), k=300)
        words[i % 8 * 30] = f"edit{i}"
        texts[100 + i] = " ".join(words[:300 - i % 3])
    rows = P.fingerprint_groups(corpus(texts)).collect()
    bits = {i: plain_fingerprint(x) for i, x in texts.items()}
    group = components(bits)
    assert len(rows) == len(texts) and len(set(group.values())) < len(texts) - 20
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{bits[i]:016x}", group[i]) for i in texts}


def test_nothing_and_repeated_rows(spark, corpus):
    assert P.fingerprint_groups(corpus({})).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (None, "c")], "doc_id bigint, text string")
    found = P.fingerprint_groups(rows).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 7), (7, 7), (7, 7)]


@pytest.mark.parametrize("distance, top, front", [(3, 5, 1 << 18), (3, 7, 50), (2, 6, 9), (5, 5, 300), (0, 5, 300)])
def test_trie_finds_what_all_pairs_would(spark, monkeypatch, distance, top, front):
    monkeypatch.setattr(P, "TOP_LEVELS", (top, top))
    rng = random.Random(distance)
    bits = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):  # each differs in a few bits from one before
        bits.append(rng.choice(bits) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    bits = list(dict.fromkeys(bits))
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    links = P._links(spark.createDataFrame([(x,) for x in signed], "bits bigint"), distance).collect()
    assert all(0 < ((r.a ^ r.b) & (1 << 64) - 1).bit_count() for r in links)
    group = {x: x for x in signed}
    for _ in signed:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = {frozenset(x for x in signed if group[x] == g) for g in set(group.values())}
    true = components(dict(enumerate(bits)), distance)
    assert found == {frozenset(signed[i] for i in true if true[i] == g) for g in set(true.values())}
    if front < 100:
        monkeypatch.setattr(P, "FRONT", front)
        a, b = P.walk(np.sort(np.array(bits, np.uint64)), None, 0, distance)
        whole = np.sort(np.array(bits, np.uint64))
        monkeypatch.setattr(P, "FRONT", 1 << 18)
        assert all(np.array_equal(x, y) for x, y in zip((a, b), P.walk(whole, None, 0, distance)))
