"""Scores and filters: brute-force figures and held-out accuracy on made-up labels."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gridwatch.llm import decontamination
from gridwatch.llm.class_model import class_model_scores, exchange
from gridwatch.llm.decontamination import benchmark_matches
from gridwatch.llm.line_cleaning import clean_lines, line_fault
from gridwatch.llm.quality import isotonic, quality_scores
from gridwatch.llm.toxicity import toxicity_scores


def test_exchange_finds_alternating_classes():
    rng = np.random.default_rng(0)
    pairs = np.zeros((21, 21), int)
    for a in range(20):
        for b in range(20):
            pairs[a, b] = rng.integers(20, 40) if a % 2 != b % 2 else 0
    pairs[20, 0] = pairs[1, 20] = 5
    label = exchange(pairs, classes=2, rounds=10)
    assert len(set(label[0:20:2])) == len(set(label[1:20:2])) == 1 and len(set(label)) == 3


def test_class_model_scores(spark):
    rng = random.Random(5)  # every other word is one of the two kinds
    texts = {i: " ".join(f"{'ab'[k % 2]}{rng.randrange(30)}o" for k in range(200 + i)) for i in range(40)} | {40: "", 41: "never Seen"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = class_model_scores(df, F.col("doc_id") >= 30).collect()
    counts = Counter(w for i, t in texts.items() if i < 30 for w in t.lower().split())
    total, kinds = sum(counts.values()) + 30, len(counts) + 1
    counts[None] = 30
    for row in rows:
        tokens = [*texts[row.doc_id].lower().split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens))
    held_out = [r for r in rows if 30 <= r.doc_id < 40]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_rare_words_have_classes_of_their_own(spark):
    """Two kinds of words take turns; both have the same endings, and most words are rare."""
    rng = random.Random(6)
    texts = [(i, " ".join(f"{'ab'[k % 2]}{rng.randrange(4000)}o" for k in range(400))) for i in range(300)]
    rows = class_model_scores(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") >= 270).collect()
    gain = [(r.score - r.base_score) / r.n_tokens for r in rows if r.held_out]
    assert len(gain) == 30 and sum(gain) / 30 > 0.8 * math.log10(2)  # the kind of the next word is known


def test_line_rules(prose):
    assert line_fault(b"Home | Shop | News | About us") == "navigation"
    assert line_fault(b"BUY!! NOW!! here") == "punctuation"
    assert line_fault(b"All rights reserved by nobody.") == "boilerplate"
    assert line_fault(prose(1, 10).encode()) is None and line_fault(b"  ") is None


def test_clean_lines(spark, prose):
    rows = {1: prose(1, 90), 2: prose(2, 60) + "\nHome | Shop | News", 3: "Home | Shop | News\n" * 30, 4: "a b c " * 40, 5: "short"}
    got = {r.doc_id: r for r in clean_lines(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    assert {i: r.kept for i, r in got.items()} == {1: True, 2: True, 3: False, 4: False, 5: False}
    assert got[2].cleaned == prose(2, 60) and got[2].n_symbols == 2
    assert (got[4].n_words, got[4].n_repeat_words, got[4].word_chars) == (120, 120, 120) and got[3].n_dup_lines == 29


def test_benchmark_items_are_found_and_clean_texts_are_not(spark, prose):
    items = {i: " ".join(prose(1000 + i, 20 + i).split()) for i in range(12)}
    texts = {i: prose(i, 300) for i in range(30)}
    planted = {(i, i % 12) for i in range(0, 30, 3)}
    for i, k in planted:
        texts[i] = f"{texts[i][:400]} {items[k].upper()} {texts[i][400:]}"
    texts[50] = items[3].rsplit(" ", 9)[0]  # the question without its answer
    got = benchmark_matches(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                            spark.createDataFrame([*items.items(), (77, None), (78, "too short")], "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == planted


def test_short_benchmark_items_match_word_for_word(spark, prose):
    items = {1: "Who wrote Faust? Goethe", 2: "seven times eight", 3: "Oslo"}
    texts = {1: f"{prose(1, 90)} who wrote faust? goethe {prose(2, 90)}", 2: f"{prose(3, 50)} eight times seven",
             3: "seven times eight", 4: prose(4, 200), 5: f"faust? goethe who wrote {prose(5, 9)} OSLO"}
    got = benchmark_matches(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                            spark.createDataFrame([*items.items(), (4, " ")], "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 1), (3, 2), (5, 3)}


def test_item_scores_do_not_depend_on_the_split_into_indexes(spark, prose, monkeypatch):
    items = [(i, " ".join(prose(1000 + i, 20 + 3 * i).split())) for i in range(10)]
    edited = [(i, " ".join(w for k, w in enumerate(text.split()) if k % 11 != 5)) for i, text in items]
    docs = spark.createDataFrame([(i, f"{prose(i, 200)} {text} {prose(50 + i, 200)}") for i, text in edited], "doc_id long, text string")

    def found():
        rows = benchmark_matches(docs, spark.createDataFrame(items, "item_id int, text string").coalesce(1)).collect()
        return {(r.doc_id, r.item_id): round(r.score, 9) for r in rows}
    whole = found()
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 3)
    assert whole and found() == whole


def test_isotonic_is_the_closest_rising_curve():
    assert isotonic(np.array([1.0, 0.0, 2.0]), np.array([1.0, 3.0, 1.0])).tolist() == [0.25, 0.25, 2.0]


def test_quality_of_held_out_texts(spark, prose):
    def junk(i):
        return " ".join(w + "%%" for w in prose(i, 100).split())
    df = spark.createDataFrame([(i, prose(i, 60 + i) if i % 2 else junk(i)) for i in range(120)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(3, None), (None, 1)], "doc_id long, quality int")
    wrong = [r for r in quality_scores(df, labels).collect() if (r.score >= 0.5) != bool(r.doc_id % 2)]
    assert not wrong


def test_toxic_stems_are_found_in_unseen_forms(spark, prose):
    """The stem stands for an insult; it is made up for this test."""
    rng = random.Random(0)
    endings = ["ox", "olim", "ered", "ans", "ique", "or"]

    def toxic(i):
        words = prose(i, 80).split()
        for _ in range(4):
            words.insert(rng.randrange(len(words)), "zugrab" + (endings[i % 4] if i < 200 else endings[4 + i % 2]))
        return " ".join(words)
    df = spark.createDataFrame([(i, toxic(i) if i % 4 == 0 else prose(i, 80)) for i in range(280)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    wrong = [r for r in toxicity_scores(df, labels).collect() if (r.score >= 0.5) != (r.doc_id % 4 == 0)]
    assert len(wrong) <= 3


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 0, 1), (4, 1, 0), (6, 1, 0), (6, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for score in (lambda d: class_model_scores(d, F.lit(False)), clean_lines, lambda d: quality_scores(d, labels),
                  lambda d: quality_scores(d, labels.limit(0)), lambda d: toxicity_scores(d, labels),
                  lambda d: toxicity_scores(d, labels.limit(0))):
        assert len(score(odd_documents).collect()) == 10
        assert score(no_documents).collect() == []
    assert benchmark_matches(odd_documents, items).count() == 0


def test_toxicity_learns_from_rare_and_from_long_texts(spark, prose):
    """Made-up insults in one text of 200, and in labelled texts of 60,000 characters only."""
    rng = random.Random(8)
    rows = []
    for i in range(2400):
        words = prose(i, 40).split()
        toxic = i % 200 == 0
        for _ in range(5 if toxic else 0):
            words.insert(rng.randrange(len(words)), "zugrab" + rng.choice(["ox", "olim", "ered"]))
        rows.append((i, " ".join(words * 180 if toxic and i < 2000 else words), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    assert max(len(t) for _, t, _ in rows) > 50_000
    scored = toxicity_scores(df.drop("toxic"), df.filter("doc_id < 2000").drop("text")).filter("doc_id >= 2000").collect()
    assert {r.doc_id for r in scored if r.score >= 0.5} == {2000, 2200}
