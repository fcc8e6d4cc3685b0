"""Token counts against the library; spelling variants and ranked search against plain versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridwatch.llm.queries import tokenizer_file
from gridwatch.llm.ranked_search import Results, Segment, Weights, ranked_search
from gridwatch.llm.spelling_variants import letter_runs, spelling_variants
from gridwatch.llm.token_counts import CHUNK, TokenCounter, count_tokens

PARTS = ["a", "B", "the", "ing", " ", "  ", "     ", "\n", "\r\n", "\t", "é", "İ", "中", "😀", "²", "12", ".,", "'", "'s", "'re", "'ll", "'l",
         "s", "ve", "!", "<|endoftext|>", "<|endof", " ", " ", "́", "\x00", "\x85", "return", "("]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("byte_bpe_50k.json").decode()


def test_transducers_count_like_the_library(model):
    rng = random.Random(4)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(8000)]
    texts += ["x" * 5000, "中文" * 3000, " " * (CHUNK * 3), "'s" * CHUNK, " a" * (CHUNK * 5)]
    library, own = Tokenizer.from_str(model), TokenCounter(model)
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert own.count(texts).tolist() == expected
    assert own.count([]).tolist() == []
    own.pieces.clear()
    own.pieces._forget()  # transitions are compiled again
    assert own.count(texts[:500]).tolist() == expected[:500]


def test_token_counts_of_odd_rows(odd_documents, no_documents, model):
    library = Tokenizer.from_str(model)
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    rows = count_tokens(odd_documents, model, limit=70).collect()
    assert len(rows) == 10
    for row in rows:
        n = len(library.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), n, n > 70)
    assert count_tokens(no_documents, model).count() == 0


def _variants(counts: Counter) -> set[tuple]:
    """All pairs compared: lengths differ by one at most, and one change makes them equal."""
    def is_near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    near = {w: [v for v in counts if is_near(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(7)
    counts = Counter({"aaaaaaa": 2, "aaaaaaaa": 30, "aaaaaaab": 400, "baaaaaab": 5000, "éaaaaaa": 3, "z" * 400: 2, "z" * 401: 20})
    for _ in range(400):  # a small alphabet gives many neighbours
        counts["".join(rng.choice("abé") for _ in range(rng.randint(7, 9)))] += rng.choice([2, 3, 40])
    words = spark.createDataFrame([(w, n, "left") for w, n in [*counts.items(), (None, 5), ("rarely!", 1), ("short", 9)]],
                                  "word string, n int, id string")
    words = words.selectExpr("word", "id", "explode(sequence(1, n)) as form").repartition(5)
    rows = spelling_variants(words).collect()
    assert len(rows) == len(counts)
    assert {tuple(r) for r in rows} == _variants(counts)


def test_spelling_variants_of_odd_rows(odd_documents, no_documents):
    rows = spelling_variants(letter_runs(odd_documents)).collect()
    texts = [r.text or "" for r in odd_documents.collect()]
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(LOWER)) if len(w) >= 7)
    assert {r.word: r.n for r in rows} == {w: n for w, n in counts.items() if n > 1}
    assert spelling_variants(letter_runs(no_documents)).count() == 0


def _ranking(docs: list[tuple], queries: set[tuple], k: int) -> list[tuple]:
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))

    docs = [(i, t, sum(t.values())) for i, t in ((i, terms(text)) for i, text in docs) if t]
    found_in = Counter(t for _, own, _ in docs for t in own)
    total, out = sum(n for _, _, n in docs), []
    for item, text in queries:
        scored = []
        for i, own, n in docs:
            m = 25 + 75 * n * len(docs) // total
            score = sum(times * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * found_in[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t, times in terms(text).items() if t in own)
            if score:
                scored.append((-score, -1 if i is None else i))
        out += [(item, rank + 1, None if i < 0 else i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


def test_ranked_search_equals_scoring_every_text(spark, odd_documents, no_documents, prose):
    docs = [(i, prose(i % 90, 20 + i % 50)) for i in range(400)] + [(r.doc_id, r.text) for r in odd_documents.collect()]
    queries = {(1, prose(3, 15)), (2, "two né ONE two"), (3, ""), (4, None), (5, "unheard-of"), (6, prose(80, 60)), (6, "x" * 5000)}
    table = spark.createDataFrame([(i, t, 0.5, 1) for i, t in docs], "doc_id long, text string, score double, rank int").repartition(3)
    items = spark.createDataFrame([*queries, (2, "two né ONE two")], "item_id long, text string")
    found = [tuple(r) for r in ranked_search(table, items, k=7).collect()]
    assert sorted(found, key=str) == _ranking(docs, queries, 7)
    assert ranked_search(no_documents, items).count() == 0
    assert ranked_search(table, items.limit(0)).count() == 0


def test_blocks_below_the_results_stay_closed():
    rng = np.random.default_rng(2)
    subject = np.repeat(np.arange(8), 250)  # texts of one subject share their terms; all share term 0
    term = np.concatenate([[0, *np.sort(rng.choice(np.arange(1, 40), 8, replace=False) + 40 * s)] for s in subject])
    weights = Weights(np.bincount(term, minlength=320), len(subject), len(term))
    size = np.full(len(term), 9)
    segment = Segment(np.arange(len(subject)), np.arange(0, len(term) + 1, 9), term, weights(term, np.ones_like(term), size), weights)
    results, asked = Results(5), term[:9]
    scored = segment.search(asked, np.ones(9, np.int64), results)
    times = np.zeros(320, np.int64)
    times[asked] = 1
    every = segment.score(np.arange(len(subject)), times)
    best = np.lexsort((np.arange(len(subject)), -every))[:5]
    assert results.doc.tolist() == best.tolist() and results.score.tolist() == every[best].tolist()
    assert scored < len(subject) / 2
