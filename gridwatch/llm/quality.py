"""Quality scores: random Fourier features, ridge regression and isotonic calibration.

Statistics of each text are lifted into random cosine features, whose inner products
approximate a Gaussian kernel.  Ridge regression on them needs only the normal equations,
which every partition sums for its own rows; the driver solves one system of fixed size.
An isotonic curve then turns raw predictions into probabilities.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.line_cleaning import per_text, repeated_words
from gridwatch.llm.text import IS_SPACE, documents, map_batches, split_words, text_slices
from gridwatch.session import materialize

FEATURES = 192
BANDWIDTH = 4.0
RIDGE = 1e-2
CURVE_BINS = 256

_BYTE = np.arange(256)
_CLASSES = {
    "upper": (_BYTE >= 65) & (_BYTE <= 90),
    "digit": (_BYTE >= 48) & (_BYTE <= 57),
    "symbol": np.isin(_BYTE, list(b"#*$%&<>@=_{}[]^~\\")),
    "bar": np.isin(_BYTE, list(b"|/")),
    "loud": np.isin(_BYTE, list(b"!?")),
    "stop": np.isin(_BYTE, list(b".,;:")),
    "line": _BYTE == 10,
}
N_STATISTICS = len(_CLASSES) + 8


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers per text: sizes, shares of character classes and repetition."""
    words = split_words(data, offsets, lower=True)
    n = np.diff(words.ptr)
    some = np.maximum(n, 1)
    length = np.concatenate([[0], np.cumsum(words.end - words.start)])[words.ptr]
    short = np.concatenate([[0], np.cumsum(words.end - words.start <= 3)])[words.ptr]
    by_text = np.lexsort((words.hash, np.repeat(np.arange(len(n)), n)))
    new = np.r_[True, words.hash[by_text][1:] != words.hash[by_text][:-1]][:len(by_text)]
    new[words.ptr[:-1][n > 0]] = True
    distinct = np.diff(np.concatenate([[0], np.cumsum(new)])[words.ptr])
    repeated = np.array([repeated_words(words.of(i)) for i in range(len(n))])
    adjacent = np.concatenate([[0], np.cumsum(np.r_[False, words.hash[1:] == words.hash[:-1]][:len(words.hash)])])[words.ptr]
    shares = [np.sqrt(per_text(kind[data], offsets) / some) for kind in _CLASSES.values()]
    spaces = per_text(IS_SPACE[data], offsets)
    return np.column_stack([
        np.log1p(n), np.log1p(np.minimum(n, 60)), np.diff(length) / some, np.diff(short) / some,
        np.log(np.maximum(distinct, 1)) / np.log(some + 1), repeated / some, np.diff(adjacent) / some,
        spaces / some, *shares])


class Lift:
    """Standardised statistics to cosine features, the last of them constant."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 17) -> None:
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.direction = rng.normal(0, 1 / BANDWIDTH, (len(mean), FEATURES))
        self.phase = rng.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -8, 8)
        waves = np.cos(z @ self.direction + self.phase) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(x))])


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Non-decreasing sequence closest to ``value`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for v, w in zip(value, weight):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools.pop()
            pools.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _matrix(batch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, N_STATISTICS)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs`` between 0 and 1; higher means label 1 is likelier.

    ``labels`` holds doc_id and quality (0 or 1) of the rows to learn from; rows with other
    values are ignored, and of an id labelled twice the smaller label counts.  Every labelled
    row counts.  Returns doc_id and score, one row per input row.  Null and
    empty texts are scored like any text with these statistics.  Without labels every
    score is 0.5.
    """
    spark = docs.sparkSession

    def measure(batch):
        for a, b, data, offsets in text_slices(batch.column("text")):
            yield {"doc_id": batch.column("doc_id").slice(a, b - a), "x": list(statistics(data, offsets))}

    measured = materialize(map_batches(documents(docs), measure, "doc_id long, x array<double>"), "quality")
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
             .groupBy("doc_id").agg(F.min("quality").cast("double").alias("y")))
    training = materialize(measured.join(known, "doc_id").select("x", "y"), "quality")

    moments = training.agg(*[f(F.get("x", F.lit(i))).alias(f"{f.__name__}{i}")
                             for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]).first()
    if moments[0] is None:
        return measured.select("doc_id", F.lit(0.5).alias("score"))
    lift = Lift(np.array(moments[:N_STATISTICS], float), np.array(moments[N_STATISTICS:], float))

    def equations(batches):
        import pyarrow as pa

        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in batches:
            z = np.column_stack([lift(_matrix(batch)), batch.column("y").to_numpy()])
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = (training.mapInArrow(equations, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow())
    system = np.zeros((FEATURES + 2, FEATURES + 2))
    system.ravel()[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    rows = system[-2, -2]
    weight = np.linalg.solve(system[:-1, :-1] + RIDGE * rows * np.eye(FEATURES + 1) / FEATURES, system[:-1, -1])

    def predict(batch):
        raw = np.clip(lift(_matrix(batch)) @ weight, 0, 1)
        yield {name: batch.column(name) for name in batch.schema.names if name != "x"} | {"raw": raw}

    slot = F.least(F.floor(F.col("raw") * CURVE_BINS), F.lit(CURVE_BINS - 1)).cast("int")
    bins = (map_batches(training, predict, "y double, raw double").groupBy(slot.alias("slot"))
            .agg(F.avg("y").alias("y"), F.count("*").alias("n"), F.avg("raw").alias("raw")).orderBy("slot").toPandas())
    curve = isotonic(bins["y"].to_numpy(), bins["n"].to_numpy())
    known_raw = bins["raw"].to_numpy()

    def score(batch):
        raw = np.clip(lift(_matrix(batch)) @ weight, 0, 1)
        yield {"doc_id": batch.column("doc_id"), "score": np.interp(raw, known_raw, curve)}

    return map_batches(measured, score, "doc_id long, score double")
