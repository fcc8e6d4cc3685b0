"""Toxicity scores from subword embeddings averaged into a linear softmax.

A text is the bag of its character n-grams inside words, word boundaries included.  Each
n-gram is hashed to an embedding; their mean is the text's vector and feeds a softmax over
two classes.  Embeddings and softmax are trained together, so a misspelt or inflected word
that was never seen still shares most of its n-grams with known ones.

The model is fitted in numpy on a bounded sample of labelled rows and then scores every
text in one pass.  Because the softmax is linear in the mean, scoring needs one number per
bucket instead of its embedding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.text import ASCII_LOWER, IS_SPACE, documents, list_array, map_batches, text_slices
from gridwatch.session import materialize

SIZES = (4, 6, 8)
BUCKET_BITS = 20
LEAST_TEXTS = 5
LEAST_SIGNIFICANCE = 4.0
SAMPLE_ROWS = 4000


def ngrams(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position, bucket) of the n-grams of each size in SIZES.

    Texts must begin and end with a space: two spaces in a row end a text, and no
    n-gram has a space between its first and its last byte.
    """
    space = IS_SPACE[data]
    letters = np.where(space, 32, ASCII_LOWER[data]).astype(np.uint32)
    h = np.full(len(letters), 7, np.uint32)
    broken = np.zeros(len(letters), bool)
    for k in range(max(SIZES)):
        n = len(letters) - k
        h = h[:n] * np.uint32(0x01000193) ^ letters[k:] * np.uint32(0x9E3779B1)
        broken = broken[:n]
        if k > 1:
            broken = broken | space[k - 1:k - 1 + n]
        if k + 1 in SIZES:
            place = np.flatnonzero(~broken)
            yield place, ((h[place] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)


def _padded(text: Column) -> Column:
    return F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))


@dataclass
class ToxicityModel:
    """``weight`` per bucket and ``bias``: the log-odds of a text is their mean plus the bias."""

    weight: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for place, bucket in ngrams(data):
            running = np.concatenate([[0.0], np.cumsum(self.weight[bucket], dtype=np.float64)])
            at = np.searchsorted(place, offsets)
            total += running[at[1:]] - running[at[:-1]]
            count += at[1:] - at[:-1]
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def telling_buckets(with_it: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Buckets that clearly more texts of one class have than of the other.

    A text has far more n-grams than the sample has texts; with all of them the model
    would learn its sample by heart.  ``with_it[label]`` is the number of texts that have each bucket
    and ``texts[label]`` the number of all.
    """
    total = with_it.sum(0)
    share = total / texts.sum()
    spread = np.sqrt(share * (1 - share) * (1 / texts).sum()) + 1e-12
    return (total >= LEAST_TEXTS) & (np.abs(with_it[1] / texts[1] - with_it[0] / texts[0]) >= LEAST_SIGNIFICANCE * spread)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, share: float, dims: int = 4, epochs: int = 25,
        rate: float = 0.5, batch: int = 64, seed: int = 3) -> ToxicityModel:
    """Train embeddings and softmax jointly with Adagrad.

    ``rows`` has (buckets, their shares of the text's n-grams) of each text.  ``share`` is the share of label 1
    among all labels; the sample may hold more of it, which the bias makes up for.
    """
    sampled = labels.mean()
    size = 1 << BUCKET_BITS
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (size, dims)).astype(np.float32)
    unused = np.ones(size, bool)
    unused[np.concatenate([bucket for bucket, _ in rows])] = False
    embedding[unused] = 0
    softmax = rng.normal(0, 0.5, (dims, 2)).astype(np.float32)
    bias = np.log([1 - sampled, sampled]).astype(np.float32)
    seen_embedding, seen_softmax = np.full((size, dims), 1e-8, np.float32), np.full((dims, 2), 1e-8, np.float32)
    truth = np.eye(2, dtype=np.float32)[labels.astype(int)]
    for epoch in range(epochs):
        order = rng.permutation(len(rows))
        for first in range(0, len(order), batch):
            take = order[first:first + batch]
            bucket = np.concatenate([rows[i][0] for i in take])
            part = np.concatenate([rows[i][1] for i in take])
            owner = np.repeat(np.arange(len(take)), [len(rows[i][0]) for i in take])
            mean = np.stack([np.bincount(owner, part * embedding[bucket, d], len(take)) for d in range(dims)], 1)
            logit = mean @ softmax + bias
            p = np.exp(logit - logit.max(1, keepdims=True))
            error = p / p.sum(1, keepdims=True) - truth[take]
            step = mean.T @ error
            pull = (error @ softmax.T).astype(np.float32)
            used, slot = np.unique(bucket, return_inverse=True)
            grad = np.stack([np.bincount(slot, part * pull[owner, d], len(used)) for d in range(dims)], 1)
            seen_embedding[used] += grad ** 2
            embedding[used] -= rate * grad / np.sqrt(seen_embedding[used])
            seen_softmax += step ** 2
            softmax -= rate * 0.2 * step / np.sqrt(seen_softmax)
            bias -= 0.02 * error.mean(0)
    direction = softmax[:, 1] - softmax[:, 0]
    odds = np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return ToxicityModel(embedding @ direction, float(bias[1] - bias[0] + odds))


def learn(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on at most ``rows`` labelled texts, half of each class where there are as many.

    The texts, however long, are read in Spark tasks.  The driver gets one count for each bucket and class, then
    each text's telling buckets, so its memory has a bound.  Without examples of both classes
    the score is the share of label 1 (0 if there is none).
    """
    spark = docs.sparkSession
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 30.0 if 1 in counts else -30.0)
    rare = min(counts, key=counts.get)
    wanted = {rare: min(counts[rare], rows // 2)}
    wanted[1 - rare] = rows - wanted[rare]
    in_order = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for y, n in wanted.items()]
    chosen = in_order[0].unionByName(in_order[1])
    texts = docs.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "toxic", _padded(F.col("text")).alias("text"))

    def count(batch):
        for a, b, data, offsets in text_slices(batch.column("text")):
            found = [(np.searchsorted(place, offsets), bucket) for place, bucket in ngrams(data)]
            own = [np.unique(np.concatenate([bucket[at[i]:at[i + 1]] for at, bucket in found]), return_counts=True) for i in range(b - a)]
            ptr = np.cumsum([0, *[len(bucket) for bucket, _ in own]])
            yield {"doc_id": batch.column("doc_id").slice(a, b - a), "toxic": batch.column("toxic").slice(a, b - a),
                   "bucket": list_array(np.concatenate([bucket for bucket, _ in own]), ptr),
                   "part": list_array(np.concatenate([n / max(1, n.sum()) for _, n in own]).astype(np.float32), ptr)}

    grams = materialize(map_batches(texts, count, "doc_id long, toxic int, bucket array<int>, part array<float>"), "toxicity-sample")
    with_it, n_texts = np.zeros((2, 1 << BUCKET_BITS)), np.zeros(2)
    for r in grams.groupBy("toxic").count().collect():
        n_texts[r["toxic"]] = r["count"]
    if not n_texts.all():  # labels without texts
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 30.0 if n_texts[1] else -30.0)
    counted = grams.select("toxic", F.explode("bucket").alias("bucket")).groupBy("toxic", "bucket").count().toArrow()
    with_it[counted["toxic"].to_numpy(), counted["bucket"].to_numpy()] = counted["count"].to_numpy()
    telling = spark.sparkContext.broadcast(telling_buckets(with_it, n_texts))

    def keep(batch):
        bucket, ends = batch.column("bucket").flatten().to_numpy(), np.cumsum([0, *batch.column("bucket").value_lengths().to_pylist()])
        kept = telling.value[bucket]
        ptr = np.concatenate([[0], np.cumsum(kept)])[ends]
        yield {"doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"), "bucket": list_array(bucket[kept], ptr),
               "part": list_array(batch.column("part").flatten().to_numpy()[kept], ptr)}

    sample = map_batches(grams, keep, "doc_id long, toxic int, bucket array<int>, part array<float>").orderBy("doc_id").toArrow()
    pairs = [(b.values.to_numpy(), p.values.to_numpy()) for b, p in zip(sample["bucket"], sample["part"])]
    return fit(pairs, sample["toxic"].to_numpy(), counts[1] / (counts[0] + counts[1]))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs`` between 0 and 1 for toxicity.

    ``labels`` holds doc_id and toxic (0 or 1) of the rows to learn from; rows with other
    values are ignored, and an id labelled twice counts as toxic if either row says so.
    Returns doc_id and score, one row per input row; null and empty texts get the
    score of a text without n-grams.
    """
    docs = documents(docs)
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))

    def run(batch):
        for a, b, data, offsets in text_slices(batch.column("text")):
            yield {"doc_id": batch.column("doc_id").slice(a, b - a), "score": model.value.score(data, offsets)}

    return map_batches(docs.select("doc_id", _padded(F.col("text")).alias("text")), run, "doc_id long, score double")
