"""Ranked full-text search that skips what cannot reach the results.

Texts become vectors over the terms of the queries.  Every task then indexes its texts in segments:

1. A term's posting list holds the texts that have the term.  A long list is clustered: some of its
   texts are picked as centres, and every text joins the most similar one.
2. Each cluster is a block and stores a summary, the coordinatewise maximum of its vectors.  A summary has a
   fixed number of coordinates; rare terms share one, which can only raise it.
3. A query adds up its terms' coordinates in the summaries of its terms' blocks.  No text of a block
   can score more, so blocks are opened from the highest bound down until the bound is below
   the lowest score among the results so far.  The texts of open blocks are scored exactly.

Every text with a positive score is in a block of one of the query's terms, so the results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridwatch.llm.text import documents, list_array, map_batches, text_slices
from gridwatch.session import materialize

SEGMENT_TEXTS = 4096
BLOCK_TEXTS = 64
COORDINATES = 512
QUERY_CHARS = 4_000_000
NO_ID = -2**63  # stands for a missing id, which comes first among equal scores

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = bytes((b | 32 if 65 <= b <= 90 else b) if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


class Weights:
    """What a term adds to a text's score, in whole numbers.

    Terms that fewer texts have weigh more, and the gain from further occurrences levels off, sooner in
    short texts.
    """

    def __init__(self, found_in: np.ndarray, texts: int, terms: int) -> None:
        self.texts, self.terms = texts, terms
        self.rarity = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in found_in.tolist()], np.int64)
        # The most frequent terms have a coordinate each.
        self.coordinate = np.empty(len(found_in), np.int64)
        self.coordinate[np.argsort(-found_in, kind="stable")] = np.arange(len(found_in)) % COORDINATES
        self.unit = int(self.rarity.max(initial=1)) * 1_000_000 // 65535 + 1

    def __call__(self, term: np.ndarray, times: np.ndarray, size: np.ndarray) -> np.ndarray:
        length = 25 + 75 * size * self.texts // self.terms
        return self.rarity[term] * (1_000_000_000 * times // (1000 * times + 8 * length))


class Results:
    """The ``k`` best texts so far: highest score first, then lowest id."""

    def __init__(self, k: int) -> None:
        self.k, self.score, self.doc = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, score: np.ndarray, doc: np.ndarray) -> None:
        score, doc = np.append(self.score, score[score > 0]), np.append(self.doc, doc[score > 0])
        best = np.lexsort((doc, -score))[:self.k]
        self.score, self.doc = score[best], doc[best]

    @property
    def least(self) -> int:
        """A text below this score cannot be a result."""
        return int(self.score[-1]) if len(self.score) == self.k else 1


class Segment:
    """Posting lists of some texts, in blocks of similar texts with their summaries."""

    def __init__(self, docs: np.ndarray, ptr: np.ndarray, term: np.ndarray, value: np.ndarray, weights: Weights) -> None:
        self.docs, self.ptr, self.term, self.value = docs, ptr, term, value
        self.coordinate, self.unit = weights.coordinate, weights.unit
        text = np.repeat(np.arange(len(docs)), np.diff(ptr))
        rounded = -(-value // self.unit)  # up, so that no bound is too low
        vectors = np.zeros((len(docs), COORDINATES), np.uint16)
        np.maximum.at(vectors, (text, self.coordinate[term]), rounded.astype(np.uint16))
        self.highest = np.zeros(len(weights.rarity), np.int64)
        np.maximum.at(self.highest, term, rounded)

        order = np.argsort(term, kind="stable")
        lists = np.searchsorted(term[order], np.arange(len(weights.rarity) + 1))
        cluster = np.zeros(len(order), np.int64)
        direction = vectors.astype(np.float32)
        direction /= np.maximum(np.linalg.norm(direction, axis=1, keepdims=True), 1)
        for t in np.flatnonzero(np.diff(lists) > BLOCK_TEXTS):
            own = direction[text[order[lists[t]:lists[t + 1]]]]
            cluster[lists[t]:lists[t + 1]] = (own @ own[::BLOCK_TEXTS].T).argmax(1)
        regroup = np.lexsort((cluster, term[order]))
        order, cluster = order[regroup], cluster[regroup]
        self.member = text[order]
        starts = np.flatnonzero(np.diff(term[order] * len(docs) + cluster, prepend=-1))
        self.block = np.append(starts, len(order))
        self.blocks_of = np.searchsorted(term[order][starts], np.arange(len(weights.rarity) + 1))
        self.summary = np.zeros((len(starts), COORDINATES), np.uint16)
        step = 1024
        for first in range(0, len(starts), step):
            own = self.block[first:first + step + 1]
            self.summary[first:first + step] = np.maximum.reduceat(vectors[self.member[own[0]:own[-1]]], own[:-1] - own[0])

    def score(self, texts: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Exact scores; ``times`` is how often the query has each term."""
        size = self.ptr[texts + 1] - self.ptr[texts]
        ends = np.cumsum(size)
        at = np.arange(ends[-1]) + np.repeat(self.ptr[texts] - ends + size, size)
        return np.add.reduceat(self.value[at] * times[self.term[at]], ends - size)

    def search(self, term: np.ndarray, times: np.ndarray, results: Results) -> int:
        """Add this segment's texts to the results of a query; returns how many were scored."""
        blocks = np.concatenate([np.arange(self.blocks_of[t], self.blocks_of[t + 1]) for t in term])
        bound = np.minimum(self.summary[blocks[:, None], self.coordinate[term]], self.highest[term]) @ times * self.unit
        order = np.argsort(-bound, kind="stable")
        blocks, bound = blocks[order], bound[order]
        every = np.zeros(len(self.highest), np.int64)
        every[term] = times
        seen = np.zeros(len(self.docs), bool)
        first, step = 0, 4
        while first < len(blocks) and bound[first] >= results.least:
            opened = blocks[first:first + step][bound[first:first + step] >= results.least]
            texts = np.unique(np.concatenate([self.member[self.block[b]:self.block[b + 1]] for b in opened]))
            texts = texts[~seen[texts]]
            seen[texts] = True
            if len(texts):
                results.add(self.score(texts, every), self.docs[texts])
            first, step = first + step, step * 2
        return int(seen.sum())


def _query_sets(queries: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """(item id, terms) of the queries, in sets of about QUERY_CHARS characters."""
    found, chars = [], 0
    for row in queries.filter(F.col("text").isNotNull()).select("item_id", "text").distinct().toLocalIterator():
        found.append((row[0], terms_of(row[1].encode())))
        chars += len(row[1])
        if chars >= QUERY_CHARS:
            yield found
            found, chars = [], 0
    if found:
        yield found


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, size, term, times) of every text with a term; only terms of the queries are listed."""
    shared = docs.sparkSession.sparkContext.broadcast({term: i + 1 for term, i in vocabulary.items()})

    def run(batch):
        known, n = shared.value, len(shared.value) + 1
        for a, b, data, offsets in text_slices(batch.column("text")):
            body, size, found = data.tobytes(), [], []
            for i in range(b - a):
                terms = terms_of(body[offsets[i]:offsets[i + 1]])
                size.append(len(terms))
                found.append(np.fromiter(filter(None, map(known.get, terms)), np.int64) + i * n)
            key, times = np.unique(np.concatenate(found), return_counts=True)
            ptr = np.searchsorted(key, np.arange(b - a + 1) * n)
            yield {"doc_id": batch.column("doc_id").slice(a, b - a), "size": size,
                   "term": list_array((key % n - 1).astype(np.int32), ptr), "times": list_array(times.astype(np.int32), ptr)}

    return map_batches(docs, run, "doc_id long, size long, term array<int>, times array<int>").filter("size > 0")


def _search(vectors: DataFrame, queries: list[tuple[object, np.ndarray, np.ndarray]], weights: Weights, k: int,
            id_type: str) -> DataFrame:
    """The ``k`` best texts of every partition for every query."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, weights))
    schema = f"query int, item_id {id_type}, doc_id long, score long"
    target = to_arrow_schema(StructType.fromDDL(schema))

    def segments(batches, weights: Weights) -> Iterator[Segment]:
        for batch in batches:
            for a in range(0, len(batch), SEGMENT_TEXTS):
                part = batch.slice(a, SEGMENT_TEXTS)
                term = part.column("term").flatten().to_numpy().astype(np.int64)
                if not len(term):
                    continue
                counts = np.array(part.column("term").value_lengths())
                size = np.repeat(part.column("size").to_numpy(), counts)
                value = weights(term, part.column("times").flatten().to_numpy().astype(np.int64), size)
                has = counts > 0
                yield Segment(part.column("doc_id").fill_null(NO_ID).to_numpy()[has],
                              np.concatenate([[0], np.cumsum(counts[has])]), term, value, weights)

    def run(batches):
        queries, weights = shared.value
        results = [Results(k) for _ in queries]
        for segment in segments(batches, weights):
            for (_, term, times), best in zip(queries, results):
                segment.search(term, times, best)
        n = [len(best.doc) for best in results]
        doc = np.concatenate([best.doc for best in results])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(queries), dtype=np.int32), n)),
            pa.array([item for (item, _, _), m in zip(queries, n) for _ in range(m)], target.field("item_id").type),
            pa.array(doc, mask=doc == NO_ID), pa.array(np.concatenate([best.score for best in results]))], schema=target)

    return vectors.mapInArrow(run, schema)


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring texts of ``docs`` for every query, fewer if fewer have one of its terms.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and ``text``; other columns are
    ignored.  Returns item_id, rank (from 1), doc_id and score.  Equal scores rank by ascending id.

    Null texts and texts without terms are never found and do not count in the statistics.  A
    repeated row of ``docs`` is a text of its own, and one without an id ranks first among
    equals.  Repeated rows of ``queries`` count once; one id with two texts gives two rankings.
    Queries are read in sets of bounded size, and each set is searched in all texts.
    """
    spark, docs = docs.sparkSession, documents(docs)
    id_type = queries.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for own in _query_sets(queries):
        vocabulary = {term: i for i, term in enumerate(sorted({term for _, terms in own for term in terms}))}
        if not vocabulary:
            continue
        vectors = materialize(_vectors(docs, vocabulary), "ranked-search")
        texts, terms = vectors.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        if not texts:
            continue
        # One count for each term of this set of queries.
        counted = vectors.select(F.explode("term").alias("term")).groupBy("term").count().toArrow()
        found_in = np.zeros(len(vocabulary), np.int64)
        found_in[counted["term"].to_numpy()] = counted["count"].to_numpy()
        numbered = []
        for item, words in own:
            times = Counter(vocabulary[w] for w in words)
            if times:
                numbered.append((item, np.array([*times], np.int64), np.array([*times.values()], np.int64)))
        best = _search(vectors, numbered, Weights(found_in, texts, terms), k, id_type)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
        result = result.unionByName(best.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
    return result
