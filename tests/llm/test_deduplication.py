"""Near duplicates, repeated passages and repeated lines against plain Python."""

import random

import numpy as np

from gridwatch.llm import near_duplicates as nd
from gridwatch.llm.near_duplicates import near_duplicates
from gridwatch.llm.repeated_lines import drop_repeated_lines
from gridwatch.llm.repeated_passages import drop_repeated_passages


def _sets(texts, width):
    def one(text):
        words = (text or "").encode().lower().split()
        if not words:
            return frozenset()
        n = min(width, len(words))
        return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return {i: one(t) for i, t in texts.items()}


def _groups(sets, percent):
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(0)
    for shared, own in [(900, 50), (20, 3), (1, 0)]:
        items = rng.integers(0, 2**63, shared + 2 * own, dtype=np.uint64)
        a, b = nd.sketch(items[:shared + own]), nd.sketch(np.concatenate([items[:shared], items[shared + own:]]))
        assert nd._EMPTY not in a
        assert abs((a == b).mean() - shared / (shared + 2 * own)) < 0.15


def test_near_duplicates_equal_all_pairs(spark, prose, monkeypatch):
    # Small blocks, so that a group spans several tasks.
    monkeypatch.setattr(nd, "BLOCK", 8)
    rng = random.Random(2)
    texts = {i: prose(i, 80) for i in range(10)}
    for i in range(10, 70):
        words = texts[i % 3].split()
        for _ in range(rng.choice([0, 1, 2, 4, 6])):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        texts[i] = " ".join(words)
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=4).collect()
    sets = _sets(texts, 4)
    expected = _groups(sets, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in texts}


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == 10 and all(r.kept for r in rows)
    assert {r.doc_id: r.component_id for r in rows} == {i: i for i in [None, *range(1, 9)]}
    assert near_duplicates(no_documents).count() == 0


def _without_passages(texts, width):
    first, out = {}, {}
    for i in sorted(texts):
        words = texts[i].split()
        for k in range(len(words) - width + 1):
            first.setdefault(tuple(words[k:k + width]), i)
    for i, text in texts.items():
        words = text.split()
        gone = {k + j for k in range(len(words) - width + 1) if first[tuple(words[k:k + width])] < i for j in range(width)}
        out[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    return out


def test_repeated_passages_equal_plain_search(spark, prose):
    shared = prose(99, 70)
    texts = {i: f"{prose(i, 40)} {shared if i % 2 else ''} {prose(i + 50, 30 + i)}" for i in range(12)}
    texts |= {20: texts[3], 21: shared[:200], 22: " ".join(shared.split()[:50]), 23: " ".join(shared.split()[:49])}
    got = drop_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    expected = _without_passages(texts, 50)
    assert {r.doc_id: len(texts[r.doc_id].split()) - r.n_removed for r in got} == {i: len(t.split()) for i, t in expected.items()}
    assert all(r.kept in (None, expected[r.doc_id]) and (r.kept is None) == (r.n_removed == 0) for r in got)


def test_repeated_passages_of_odd_rows(odd_documents, no_documents):
    rows = drop_repeated_passages(odd_documents).collect()
    assert len(rows) == 10 and all(r.n_removed == 0 for r in rows)
    assert drop_repeated_passages(no_documents).count() == 0


def test_repeated_lines(spark):
    rows = [(1, "a\nb\nc\nd", 7), (2, "x\n a\n\nb \nc\ny", 13), (3, "b\nc\nd\ne", 7), (4, "a\nb\nz", 5), (5, "a\nb\nc", 5), (5, "a\nb\nc", 5)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"))
    assert got.columns == ["doc_id", "text", "n_chars"]
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "a\nb\nc\nd", 7), (2, "x\ny", 3), (3, "e", 1), (4, "a\nb\nz", 5), (5, "", 0), (5, "", 0)]


def test_repeated_lines_of_odd_rows(odd_documents, no_documents):
    got = drop_repeated_lines(odd_documents)
    assert got.columns == odd_documents.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, odd_documents.collect()))
    assert drop_repeated_lines(no_documents).count() == 0


def _without_later_passages(docs: list[tuple], width: int = 3) -> dict:
    """Every line of a later occurrence goes, unless it belongs to a first one."""
    places = {}
    for doc, text in sorted(docs):
        lines = [(i, line.strip()) for i, line in enumerate(text.split("\n")) if line.strip()]
        for run in (lines[at:at + width] for at in range(len(lines) - width + 1)):
            places.setdefault(tuple(line for _, line in run), []).append((doc, range(run[0][0], run[-1][0] + 1)))
    places = [found for found in places.values() if len(found) > 1]
    stays = {(doc, i) for (doc, covered), *_ in places for i in covered}
    goes = {(doc, i) for _, *later in places for doc, covered in later for i in covered} - stays
    return {doc: "\n".join(line for i, line in enumerate(text.split("\n")) if (doc, i) not in goes) for doc, text in docs}


def test_repeated_lines_equal_a_plain_version(spark):
    rng = random.Random(5)
    docs = [(1, "a\na\na\na\na"), (2, "x\ny\nx\ny\nx\ny"), (3, "p\nq\n\nr\ns"), (4, "new\np\nq\nr\ns"), (5, "p\nq\nr\ns")]
    docs += [(i, "\n".join(rng.choice(["a", "b", " b ", "c", ""]) for _ in range(rng.randint(0, 12)))) for i in range(6, 60)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.text for r in drop_repeated_lines(frame).collect()}
    expected = _without_later_passages(docs)
    assert got == expected
    assert (got[1], got[2], got[5]) == ("a\na\na", "x\ny\nx\ny", "")
    kept = {r.doc_id: r.text for r in drop_repeated_lines(frame, drop_emptied=True).collect()}
    was_blank = {i for i, text in docs if not text.strip()}
    assert kept == {i: text for i, text in expected.items() if text.strip() or i in was_blank}
