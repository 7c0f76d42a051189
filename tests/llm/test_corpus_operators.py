"""Corpus operators against brute force, round trips and odd rows; all texts are made up."""

from __future__ import annotations

import glob
import os
import random
import tempfile
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_benchmark_text
from emporium.llm import quality, similarity_join, token_files
from emporium.llm.components import connected_components
from emporium.llm.decontamination import cut_spans, drop_contaminated, mark_benchmark_text
from emporium.llm.exact_dedup import find_copies
from emporium.llm.language import codewords, fit_languages, identify_language
from emporium.llm.line_dedup import apply_bitmaps, keep_bitmaps
from emporium.llm.mixing import leaf_budgets, mix_sources
from emporium.llm.passages import remove_passages, repeated_passages
from emporium.llm.quality import fit_quality, score_quality
from emporium.llm.similarity_join import Similarity, keep_one_of_each, similar_groups
from emporium.llm.storage import stored
from emporium.llm.token_files import PieceEncoder, TextEncoder, read_token_files, write_token_files
from emporium.llm.toxicity import fit_toxicity, score_toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "te", "ör") for b in ("ra", "sen", "ti", "vo", "x", "")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD = {1: None, 2: "", 3: " \n\t ", 4: "a", 5: "A", 6: "!?", 7: "\x00", 8: prose(8, 30_000)}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (9, 8), (8, 7), (7, 6), (4, 4), (None, 1)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(links).collect()} == {
        1: 1, 2: 1, 3: 1, 6: 6, 7: 6, 8: 6, 9: 6}


def test_similar_groups_equal_brute_force(spark, corpus):
    texts = dict(ODD)
    for i in range(60):
        base = prose(i % 12, 40 + i % 12).split()
        for k in range(i // 12):
            base[(7 * i + 11 * k) % len(base)] = "edit"
        texts[100 + i] = " ".join(base)
    rule = Similarity(words=3, percent=70)
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    component = {i: i for i in sets}
    links = {i: [j for j in sets if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= 70 * len(sets[i] | sets[j])]
             for i in sets}
    for _ in sets:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in sets}
    found = by_id(similar_groups(corpus(texts), rule))
    assert {i: (r.n_shingles, r.component_id, r.n_links) for i, r in found.items()} == {
        i: (len(sets[i]), component[i], len(links[i])) for i in sets}
    assert {r.doc_id for r in keep_one_of_each(corpus(texts), rule).collect()} == set(component.values())


def test_copies_take_no_part_in_the_search_for_candidates(corpus, monkeypatch):
    ties = []

    def candidates(*args):
        found = search(*args)
        ties.extend(found.collect())
        return found

    search = similarity_join._candidates
    monkeypatch.setattr(similarity_join, "_candidates", candidates)
    text = prose(1, 60)
    rows = by_id(similar_groups(corpus({**{i: text for i in range(50)}, 50: f"{text} end", 51: prose(2, 60)})))
    assert {x for tie in ties for x in tie} == {0, 50}
    assert {r.component_id for i, r in rows.items() if i <= 50} == {0} and rows[50].n_links == 50


def test_a_line_of_many_documents_ties_no_unrelated_ones(corpus, monkeypatch):
    ties = []

    def candidates(*args):
        found = search(*args)
        ties.extend(found.collect())
        return found

    search = similarity_join._candidates
    monkeypatch.setattr(similarity_join, "_candidates", candidates)
    # in a large corpus the table of counts tells nothing about a line like this
    monkeypatch.setattr(similarity_join, "_count_shingles",
                        lambda *args: np.zeros(1 << similarity_join.COUNT_BITS, np.uint32))
    line = "all words are protected forever"
    rows = by_id(similar_groups(corpus({**{i: f"{prose(i, 60)} end{i}\n{line}" for i in range(80)}, 80: f"{prose(7, 60)} end7\n{line} x"})))
    assert {(min(tie), max(tie)) for tie in ties} == {(7, 80)}
    assert all(r.component_id == (7 if i == 80 else i) for i, r in rows.items())


def test_stored_tables_leave_no_shuffle_files(spark, corpus):
    def files():
        top = spark.conf.get("spark.local.dir", tempfile.gettempdir())
        return set(glob.glob(f"{top}/**/shuffle_*.data", recursive=True))

    before = files()
    assert len(stored(corpus({i: "a" for i in range(50)}).repartition(3, "doc_id"), "spread").collect()) == 50
    for _ in range(50):  # executors delete them a moment later
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before


def test_similar_groups_of_nothing(corpus):
    assert similar_groups(corpus({})).count() == 0


def test_benchmark_text_is_marked_and_removed(spark, corpus):
    item = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([("i", item), ("short", "Zeta Eta!"), ("none", None)], "item_id string, text string")
    texts = {**ODD, 20: f"Äh, x {item.upper()} y", 21: "one two three four five six seven eight nine", 22: "zeta, eta theta"}
    docs = corpus(texts).withColumn("items", F.lit("clash"))
    marked = mark_benchmark_text(docs, items, block_bytes=1)
    rows = by_id(marked)
    assert (rows[20].n_hit, rows[20]["items"]) == (11, ["i"]) and (rows[22].n_hit, rows[22]["items"]) == (2, ["short"])
    assert rows[1].n_words == rows[6].n_words == 0 and rows[21].n_hit == 0
    assert {r.doc_id for r in drop_contaminated(marked).collect()} == set(texts) - {20, 22}
    cut = by_id(cut_spans(marked))
    assert cut[20].text == "Äh, x  y" and cut[22].text == " theta" and cut[8].text == texts[8] and cut[1].text is None


def test_only_full_windows_drop_documents_from_training(spark, corpus, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([("i", item), ("short", "Zeta Eta!")], "item_id string, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = corpus({1: f"x {item}", 2: "so says zeta eta here", 3: None})
    assert {r.doc_id for r in drop_benchmark_text(spark, docs, str(tmp_path)).collect()} == {2, 3}


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies_with_true_and_colliding_digests(spark, corpus, tmp_path, weak):
    path, state = str(tmp_path / "docs"), str(tmp_path / "state")
    texts = {**ODD, 20: "x  y", 21: "x\ty", 22: "x y ", 23: "q r"}
    digest = {"digest": lambda text: F.length(text).cast("string")} if weak else {}
    corpus({i: x for i, x in texts.items() if i != 4}).write.parquet(path)
    find_copies(spark, path, state, **digest)
    corpus([(4, "a"), (0, "x y")]).write.mode("append").parquet(path)
    rows = by_id(find_copies(spark, path, state, **digest))
    assert {i: (r.keep_id, r.group_size) for i, r in rows.items() if r.group_size > 1} == {
        0: (0, 3), 20: (0, 3), 21: (0, 3), 1: (1, 2), 2: (1, 2)}
    assert [i for i, r in rows.items() if not r.kept] and all(r.kept == (r.keep_id == i) for i, r in rows.items())


def test_resumed_run_takes_in_old_files(spark, corpus, tmp_path):
    path, state = tmp_path / "docs", str(tmp_path / "state")
    corpus({1: "a"}).write.parquet(str(path))
    find_copies(spark, str(path), state)
    known = set(path.glob("*.parquet"))
    corpus({2: "a", 3: "b"}).write.mode("append").parquet(str(path))
    for file in set(path.glob("*.parquet")) - known:
        os.utime(file, (10**9, 10**9))
    rows = by_id(find_copies(spark, str(path), state))
    assert {i: (r.keep_id, r.group_size) for i, r in rows.items()} == {1: (1, 2), 2: (1, 2), 3: (3, 1)}


def test_repeated_lines(corpus):
    long = "\n".join(f"own {i}" for i in range(200))
    docs = corpus({1: None, 2: "Same\nx", 3: " same \ny\n\n", 4: f"{long}\nSAME\n{long}", 5: "same"})
    rows = by_id(apply_bitmaps(docs, keep_bitmaps(docs)))
    assert rows[2].text == "Same\nx" and rows[3].text == "y\n\n" and rows[5].text == "" and rows[1].text == ""
    assert rows[4].text == f"{long}\n{long}" and (rows[4].n_lines, rows[4].n_dropped) == (401, 1)
    rows = by_id(apply_bitmaps(docs, keep_bitmaps(docs, min_documents=4, keep_first=False)))
    assert rows[2].text == "x" and rows[4].n_dropped == 1


def test_repeated_passages_keep_their_first_place(corpus):
    passage = ". ".join(prose(i, 9) for i in range(7)) + "."
    texts = {**ODD, 20: f"Start here. {passage} End.", 21: f"Other start.\n{passage.upper()} Tail 21.", 22: "End. Other start."}
    passages = repeated_passages(corpus(texts))
    (row,) = passages.where("doc_id > 10").collect()
    assert (row.doc_id, row.kept_in, row.n_words) == (21, 20, 63)
    assert texts[21][row.start:row.end] == passage.upper()
    assert by_id(remove_passages(corpus(texts), passages))[21].text == "Other start.\n Tail 21."


def test_repeated_lines_go_whatever_their_length(corpus):
    texts = {1: "Share this.\nNew here. Yes.\nAll of this was said before.", 2: "share  THIS.\nOwn text. Yes.\nMenu",
             3: "Menu\nYes. More of my own.\nShare this.", 4: "Well. All of this was said before. Yes, here."}
    left = by_id(remove_passages(corpus(texts), repeated_passages(corpus(texts))))
    assert {i: r.text for i, r in left.items()} == {
        1: texts[1], 2: "\nOwn text. Yes.\nMenu", 3: "\nYes. More of my own.\n", 4: "Well.  Yes, here."}


def test_shortages_go_to_siblings_first():
    tokens = {("web", "en"): 1000, ("web", "fr"): 10, ("book", "en"): 1000}
    budgets = leaf_budgets(tokens, 400, {("web",): 1, ("book",): 1, ("web", "en"): 1, ("web", "fr"): 1}, 1.0, 2)
    assert budgets == {("web", "en"): 180, ("web", "fr"): 20, ("book", "en"): 200}


def test_a_category_without_weight_holds_no_budget():
    tokens = {("web", "en"): 100, ("web", "fr"): 1000, ("book", "en"): 1000}
    budgets = leaf_budgets(tokens, 1000, {("web", "fr"): 0, ("web",): 1, ("book",): 1}, 1.0, 1)
    assert budgets == {("web", "en"): 100, ("web", "fr"): 0, ("book", "en"): 900}
    assert leaf_budgets({}, 0, {}, 1.0, 1) == {}


def test_mix_fills_leaves_with_whole_and_partial_epochs(spark):
    docs = spark.createDataFrame([(i, "w " * 10, None if i < 10 else "b") for i in range(110)],
                                 "doc_id int, text string, source string")
    mix = mix_sources(docs, ["source"], {(None,): 1, ("b",): 3}, budget=1000, max_epochs=3)
    counts = {(r.source, r.epoch): r["count"] for r in mix.groupBy("source", "epoch").count().collect()}
    assert counts == {(None, 0): 10, (None, 1): 10, (None, 2): 5, ("b", 0): 75}
    assert mix.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert mix_sources(docs.limit(0), ["source"]).count() == 0


def test_mix_starts_no_python_workers(spark, capsys):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("a few words").alias("text"), F.lit("s").alias("source"))
    mix_sources(docs, ["source"], budget=100).explain()
    assert "ExistingRDD" not in capsys.readouterr().out


def test_toxicity_fit_holds_only_features_of_the_examples(corpus):
    known = corpus({i: f"{'bad' if i % 2 else 'good'} words" for i in range(40)}).withColumn("label", F.col("doc_id") % 2)
    tracemalloc.start()
    try:
        fit_toxicity(known.select("doc_id", "text", "label"))
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_token_files_round_trip(corpus, spark, tmp_path):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    texts = {**ODD, 20: "it's O'Neil's 12.5€—.x é.b <3 ÉCOLE x\x1cy don't,stop'll", 21: "a<|endoftext|>b"}
    tokenizer = Tokenizer.from_file(path)
    whole = TextEncoder(tokenizer)
    some = pa.array([x for i, x in texts.items() if i != 21])
    assert all(np.array_equal(a, b) for a, b in zip(PieceEncoder(tokenizer).encode(some), whole.encode(some)))
    write_token_files(corpus(texts), str(tmp_path / "t"), path, metadata=["lang"], end_id=1, by_piece=True,
                      encoding="delta")
    start = 0
    for row in read_token_files(spark, str(tmp_path / "t")).orderBy("doc_id").collect():
        ids = whole.encode(pa.array([texts[row.doc_id]], pa.string()))[0].tolist() + [1]
        assert (row.token_ids, row.n_tokens, row.start) == (ids, len(ids), start)
        start += len(ids)


def test_frequent_pieces_are_encoded_once(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 40)
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    encoder, learned = PieceEncoder(tokenizer), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces: (learned.extend(pieces), learn(pieces))[1])
    for i in range(30):
        rare = " ".join("".join(chr(97 + int(digit)) for digit in str(1000 + 10 * i + k)) for k in range(10))
        texts = pa.array([f"Common words, {rare}", None, f"{rare} déjà common"])
        assert all(np.array_equal(a, b) for a, b in zip(encoder.encode(texts), TextEncoder(tokenizer).encode(texts)))
        assert len(encoder.known) <= 40
    assert len(learned) == 300 + 4 and len(set(learned)) == len(learned)


def test_classifiers_on_held_out_texts(spark, corpus):
    def toxic(i):
        return prose(i, 40) + (" vile wretch" if i % 3 == 0 else "")

    def poor(i):
        return " ".join(f"{w}%%%" for w in prose(i, 40).split()) if i % 3 == 0 else prose(i, 40)

    for text, fit, score, bad in ((toxic, fit_toxicity, score_toxicity, 1), (poor, fit_quality, score_quality, 0)):
        known = spark.createDataFrame([(text(i), bad if i % 3 == 0 else 1 - bad) for i in range(300)] + [("x", None)],
                                      "text string, label int")
        rows = by_id(score(corpus({**ODD, **{i: text(i) for i in range(300, 360)}}), fit(known), score="lang"))
        limit = 0.5 if bad else 0.3
        right = [(rows[i].lang >= limit) == (bad if i % 3 == 0 else 1 - bad) for i in range(300, 360)]
        assert np.mean(right) > 0.95 and all(0 <= r.lang <= 1 for r in rows.values())


def test_quality_learns_from_every_example(spark):
    rows = spark.range(20_100).withColumn("place", F.xxhash64(F.lit(0), "id"))
    last = rows.orderBy(F.desc("place")).first().id
    known = rows.select("id", F.lit("a few words").alias("text"), (F.col("id") != last).cast("int").alias("label"))
    assert fit_quality(known).edges  # the only poor document counts, though it comes last


def test_quality_joins_labels_with_measures_not_texts(spark, capsys, monkeypatch):
    texts = spark.range(60).select(F.col("id").alias("doc_id"), F.expr("repeat('some words ', int(id % 7))").alias("text"))
    labels = spark.range(10, 70).select(F.col("id").alias("doc_id"), (F.col("id") % 7 > 2).cast("int").alias("label"))
    joined = fit_quality(texts.join(labels, "doc_id"))
    monkeypatch.setattr(quality, "stored", lambda df, name: (df.explain() if name == "measures" else None, stored(df, name))[1])
    apart = fit_quality(texts, labels=labels)
    plan = capsys.readouterr().out
    assert 0 < plan.index("Join") < plan.index("MapInArrow")  # the join reads what the measuring step returns
    assert apart.middle == joined.middle and all(map(np.array_equal, apart.strengths, joined.strengths))


def test_language_codes(spark, corpus):
    assert len({tuple(c) for c in codewords(4)}) == 4 and len({tuple(c) for c in codewords(40)}) == 40
    kinds = {"aa": "kara losen miti", "bb": "quop wuxy zzik", "cc": "ščiř žluť ďábel"}
    known = [(" ".join(random.Random(i).choices(kinds[k].split(), k=9)), k) for i in range(60) for k in kinds]
    model = fit_languages(spark.createDataFrame([*known, ("x", None)], "text string, label string"))
    rows = by_id(identify_language(corpus({**ODD, 20: "zzik quop", 21: "žluť ščiř", 22: "miti kara"}), model))
    assert [rows[i].language for i in (20, 21, 22)] == ["bb", "cc", "aa"]
    assert {rows[i].language for i in (1, 2, 3, 6, 7)} == {"und"} and rows[1].language_score == 0
