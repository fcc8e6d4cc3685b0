"""Remove word passages that an earlier document already has.

A passage is any run of 50 consecutive words.  Comparing every run of every text would
move each word's hash once per run, so the work goes in two steps:

1. Each run names the smallest hash among its short word groups (a minimizer).  Equal runs
   name the same one, and neighbouring runs mostly share it, so there is about one for
   twenty words.  Only those that two documents name are of interest.
2. Runs that name one of them are hashed whole, and the smallest document id of each hash
   is found.  Runs that also start in a document with a smaller id are removed.

Both steps only aggregate, so a passage that a third of all documents share
costs no more than others.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.text import documents, map_batches, may_contain, membership_filter, rolling, word_slices
from gridwatch.session import materialize

GROUP = 10


def minimizers(words: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` words the smallest hash of its groups of GROUP words."""
    least, span = rolling(words, min(GROUP, width)), width - min(GROUP, width) + 1
    done = 1
    while 2 * done <= span:
        least = np.minimum(least[:-done], least[done:])
        done *= 2
    return np.minimum(least[:len(least) - (span - done)], least[span - done:])


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def drop_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove each word inside a run of ``width`` words that also starts in a document
    with a smaller doc_id.

    Runs are judged on the texts as given.  Returns doc_id, n_words, n_removed, kept
    (the words that stay, joined by one space; null where nothing was removed) and
    kept_sha256, one row per input row.  A null text has no words.  Rows without an id stay whole and
    remove nothing; rows that repeat an id must repeat the text, and get the same result.
    """
    docs = documents(docs)
    with_id = docs.filter(F.col("doc_id").isNotNull())

    def name_runs(batch):
        ids = batch.column("doc_id").to_numpy()
        for a, b, words in word_slices(batch.column("text"), lower=False):
            named = [np.unique(minimizers(words.of(i), width)) if words.ptr[i + 1] - words.ptr[i] >= width
                     else np.zeros(0, np.uint64) for i in range(b - a)]
            yield {"doc_id": np.repeat(ids[a:b], [len(n) for n in named]), "run": np.concatenate(named).view(np.int64)}

    named = map_batches(with_id, name_runs, "doc_id long, run long")
    shared = membership_filter(named.groupBy("run").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                               .filter("a < b"), "run")

    def hash_runs(batch):
        ids = batch.column("doc_id").to_numpy()
        for a, b, words in word_slices(batch.column("text"), lower=False):
            owner, place, run = [], [], []
            for i in np.flatnonzero(np.diff(words.ptr) >= width):
                at = np.flatnonzero(may_contain(shared.value, minimizers(words.of(i), width).view(np.int64)))
                if len(at):
                    owner.append(np.full(len(at), ids[a + i]))
                    place.append(at)
                    run.append(rolling(words.of(i), width)[at].view(np.int64))
            if owner:
                yield {"doc_id": np.concatenate(owner), "place": np.concatenate(place), "run": np.concatenate(run)}

    runs = materialize(map_batches(with_id, hash_runs, "doc_id long, place int, run long"), "repeated-passages")
    # Written out so that a run with very many rows can be split in the join.
    first = materialize(runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                        .filter("first < last").select("run", "first"), "repeated-passages")
    repeated = materialize(runs.join(first, "run").filter("doc_id > first").groupBy("doc_id")
                           .agg(F.collect_set("place").alias("places")), "repeated-passages")
    affected = membership_filter(repeated, "doc_id")

    def only_affected(batch):
        rows = batch.filter(may_contain(affected.value, batch.column("doc_id").to_numpy()))
        yield {"doc_id": rows.column("doc_id"), "text": rows.column("text")}

    def cut(batch):
        kept = []
        for text, places in zip(batch.column("text"), batch.column("places")):
            words = (text.as_py() or "").encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            places = places.values.to_numpy()
            np.add.at(gone, places, 1)
            np.add.at(gone, places + width, -1)
            kept.append([w for w, covered in zip(words, np.cumsum(gone)) if not covered])
        yield {"doc_id": batch.column("doc_id"), "left": [len(k) for k in kept],
               "kept": [b" ".join(k).decode() for k in kept], "cut_sha256": [_digest(k) for k in kept]}

    cut_texts = map_batches(map_batches(with_id, only_affected, "doc_id long, text string").dropDuplicates(["doc_id"])
                            .join(repeated, "doc_id"), cut, "doc_id long, left long, kept string, cut_sha256 string")

    def whole(batch):
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            texts = [(t.as_py() or "").encode().split() for t in part.column("text")]
            yield {"doc_id": part.column("doc_id"), "n_words": [len(t) for t in texts], "sha256": [_digest(t) for t in texts]}

    return (map_batches(docs, whole, "doc_id long, n_words long, sha256 string").join(cut_texts, "doc_id", "left")
            .select("doc_id", "n_words", (F.col("n_words") - F.coalesce("left", "n_words")).alias("n_removed"), "kept",
                    F.coalesce("cut_sha256", "sha256").alias("kept_sha256")))
