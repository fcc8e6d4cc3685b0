"""Every stage of the corpus pipeline on odd rows, empty tables and planted faults."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

STAGE = dict(STAGES)


@pytest.fixture(scope="module")
def corpus(spark, prose, odd_documents, tmp_path_factory):
    """A made-up corpus: 1 to 8 are odd rows, 20 to 29 plain, 31 nearly copies 20, 32 holds a
    benchmark item, 33 repeats lines of 21, and every fourth text from 100 on has an invented insult."""
    rng = random.Random(1)
    item = " ".join(prose(900, 30).split())
    texts = {i: prose(i, 150) for i in range(20, 30)} | {
        31: prose(20, 150).replace(prose(20, 150).split()[70], "changed", 1),
        32: f"{prose(32, 90)} {item} {prose(33, 90)}", 33: "\n".join([prose(34, 60), *prose(21, 150).split("\n")[3:8]])}
    for i in range(100, 260):
        words = prose(i, 80).split()
        for _ in range(0 if i % 4 else 4):
            words.insert(rng.randrange(len(words)), "zugrab" + rng.choice(["ox", "olim", "ered"]))
        texts[i] = " ".join(words)
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "plain", 0.5, [2]) for i, t in texts.items()], odd_documents.schema)
    odd_documents.unionByName(docs).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100, 220)] + [(None, 1), (20, None)],
                          "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name,removed", [
    ("toxicity", set(range(100, 260, 4))), ("line dedup", set()), ("near duplicates", {31}), ("decontamination", {32})])
def test_stage_removes_only_what_it_should(spark, corpus, name, removed):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = STAGE[name](spark, docs, corpus)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id for r in docs.select("doc_id").collect() if r.doc_id not in removed), key=str)
    assert sorted((r.doc_id for r in kept.select("doc_id").collect()), key=str) == ids


def test_line_stage_cuts_the_later_copy(spark, corpus, prose):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").filter("doc_id in (21, 33)")
    kept = {r.doc_id: r.text for r in STAGE["line dedup"](spark, docs, corpus).collect()}
    assert kept == {21: prose(21, 150), 33: prose(34, 60)}


@pytest.mark.parametrize("name", list(STAGE))
def test_stage_of_an_empty_table(spark, corpus, name):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    assert STAGE[name](spark, docs, corpus).collect() == []


def test_whole_run_keeps_clean_texts(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    kept = {r.doc_id for r in rows}
    # The line stage leaves 31 only its changed line, which copies nothing.
    assert kept == {None, *range(1, 9), *range(20, 30), 31, 33, *[i for i in range(100, 260) if i % 4]}
    assert len(rows) == len(kept) + 1  # document 6 is there twice
