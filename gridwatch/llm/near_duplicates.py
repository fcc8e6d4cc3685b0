"""Near-duplicate documents: fast similarity sketches, banding, exact verification.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; a group is everything reachable over links.

1. Every document becomes the set of its shingle hashes and a sketch of it (Dahlgaard,
   Knudsen and Thorup, "Fast Similarity Sketching", 2017).
2. Documents with the same set form one class with one representative, so exact copies
   cost one row however many there are.
3. Representatives that agree on a whole band of the sketch fall into one bucket.  Each
   points at its bucket's smallest member; the connected components of these pointers are
   *clusters*.  With 64 bands of 8 coordinates a pair at similarity 0.8 shares no bucket
   with probability 8e-6, and clusters can only be too large, never too small.
4. Inside clusters the full sets are compared.  Small clusters share a task; a large one is
   cut into blocks and each pair of blocks is a task, so no group is gathered in one place.
   A task returns at most one link per document, not the pairs it compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.text import documents, list_array, map_batches, may_contain, membership_filter, mix, rolling, word_slices
from gridwatch.operators.graph import connected_components
from gridwatch.session import materialize

BANDS, ROWS = 64, 8
BLOCK = 1024
_EMPTY = np.uint64(2**64 - 1)
_SEEDS = np.random.default_rng(5).integers(0, 1 << 63, 2 * BANDS * ROWS, dtype=np.uint64)
_ROW_FACTORS = np.random.default_rng(6).integers(0, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of all runs of ``width`` words; of the whole text if it is shorter."""
    return np.unique(rolling(words, min(width, len(words)))) if len(words) else np.zeros(0, np.uint64)


def sketch(items: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of hashes.

    In round r every item lands in one hashed bin with the value r plus a hashed fraction,
    and a bin keeps its least value.  Rounds ``size`` and up aim all items at one bin each, so
    every bin fills.  Once full, later rounds cannot change it, which lets several rounds
    run at once for small sets.
    """
    out = np.full(size, _EMPTY, np.uint64)
    step = max(1, 4096 // len(items))
    for first in range(0, 2 * size, step):
        rounds = np.arange(first, min(first + step, 2 * size))
        h = mix(items[None, :] ^ _SEEDS[rounds, None])
        bins = np.where(rounds[:, None] < size, h % np.uint64(size), (rounds[:, None] - size).astype(np.uint64))
        value = (rounds[:, None].astype(np.uint64) << np.uint64(48)) | (h >> np.uint64(16))
        np.minimum.at(out, bins.ravel().astype(np.int64), value.ravel())
        if out.max() != _EMPTY:
            break
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of the sketch."""
    rows = signature.reshape(BANDS, ROWS)
    return mix((mix(rows) * _ROW_FACTORS).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def run(batch):
        ids = batch.column("doc_id")
        for a, b, words in word_slices(batch.column("text"), lower=True):
            sets = [shingle_set(words.of(i), width) for i in range(b - a)]
            keys = [band_keys(sketch(s)) if len(s) else s for s in sets]
            yield {
                "doc_id": ids.slice(a, b - a),
                "n_shingles": [len(s) for s in sets],
                "set_a": np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "set_b": np.array([mix(s ^ _SEEDS[0]).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "bands": list_array(np.concatenate(keys).view(np.int64), np.cumsum([0, *map(len, keys)])),
            }

    return map_batches(docs, run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def links_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index it reaches over pairs at or above ``percent``."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner = np.repeat(np.arange(n), sizes)[shared]
    column = (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        least = np.where(linked, label[None, :], n).min(1)
        if (least == label).all():
            return label
        label = least


def _verified_links(docs: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (src, dst) between documents of one cluster, found on their full sets."""
    spark = docs.sparkSession
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = materialize(clusters.join(sizes, "component"), "near-duplicates")
    packs = members.count() // (BLOCK // 2) + 1
    wanted = membership_filter(members, "node")

    def run(batch):
        ids = batch.column("doc_id").fill_null(0).to_numpy()
        keep = np.flatnonzero(may_contain(wanted.value, ids) & batch.column("doc_id").is_valid().to_numpy(False))
        part = batch.take(keep)
        for a, b, words in word_slices(part.column("text"), lower=True):
            sets = [shingle_set(words.of(i), width) for i in range(b - a)]
            yield {"node": part.column("doc_id").slice(a, b - a),
                   "shingles": list_array(np.concatenate(sets).view(np.int64), np.cumsum([0, *map(len, sets)]))}

    sets = map_batches(docs, run, "node long, shingles array<long>")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = (sets.join(members, "node")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", "node", "shingles", F.least(block, "other").alias("low"),
                      F.greatest(block, "other").alias("high"), "blocks"))
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(
        F.xxhash64("component", "low", "high"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        src, dst = [], []
        for _, group in pdf.groupby(["component", "low", "high"], sort=False):
            group = group.drop_duplicates("node")
            nodes = group["node"].to_numpy()
            label = links_within([s.view(np.uint64) for s in group["shingles"]], percent)
            moved = np.flatnonzero(label != np.arange(len(label)))
            src.append(nodes[moved])
            dst.append(nodes[label[moved]])
        return pd.DataFrame({"src": np.concatenate(src), "dst": np.concatenate(dst)})

    return placed.withColumn("pack", pack).drop("blocks").groupBy("pack").applyInPandas(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` % in common.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are
    lower-cased (A-Z).  Returns one row per input row: doc_id, n_shingles, component_id
    (smallest id in the group) and kept (this document stands for its group).

    Texts that are null or have no word are alone in their group.  A repeated row is
    returned as often as it occurs, always with the same values.  A row without an id
    has no component and is kept.
    """
    docs = documents(docs)
    sketches = materialize(_sketches(docs, width), "near-duplicates")
    classes = materialize(
        sketches.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "near-duplicates")

    in_bucket = classes.select("node", F.explode("bands").alias("bucket"))
    heads = materialize(in_bucket.groupBy("bucket").agg(F.min("node").alias("head"), F.count("*").alias("n"))
                        .filter("n > 1").select("bucket", "head"), "near-duplicates")
    pointers = in_bucket.join(heads, "bucket").filter("node != head").select("node", "head").distinct()
    clusters = connected_components(pointers, src="node", dst="head")
    links = _verified_links(docs, clusters, width, percent)
    groups = connected_components(links)

    labelled = materialize(
        classes.select("set_a", "set_b", "node").join(groups, "node", "left")
        .select("set_a", "set_b", F.coalesce("component", "node").alias("component_id")), "near-duplicates")
    return (sketches.drop("bands").join(labelled, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
