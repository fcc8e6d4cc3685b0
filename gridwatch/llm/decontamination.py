"""Find benchmark items inside training texts.

The items are indexed with BM25 weights, and every passage of every text is a query.
Weights are divided by the item's score against itself, so a passage that holds the whole
item scores 1 and one threshold serves all items.  Items are stored in blocks with each
term's largest weight in the block.  As in block-max WAND, the sum of those bounds tells
which blocks can reach the threshold; only their items are scored.  This runs for many
passages at once.  Each retrieved pair is then checked on its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.text import Words, documents, list_array, map_batches, rolling, word_slices

K1, B = 1.2, 0.75
ITEMS_PER_BLOCK = 2
ANSWER_RUN = 2  # answers are short, so they are compared in shorter runs than questions
INDEX_ITEMS = 2048
INDEX_CHARS = 4_000_000


@dataclass
class Item:
    """An item's words, the hashed word runs of its question and of its answer, and how long these runs are."""

    item_id: object
    words: np.ndarray
    question: np.ndarray
    answer: np.ndarray
    question_run: int
    answer_run: int


def read_items(table: pa.Table, width: int) -> list[Item]:
    """Split each item into question and answer: the last quarter of its words is the answer.

    An item shorter than twice ``width`` words is not split; all its words are the one run of both.
    """
    items = []
    for a, b, words in word_slices(table["text"].combine_chunks(), lower=True):
        for i in range(b - a):
            own = words.of(i)
            if len(own) >= 2 * width:
                cut = min(len(own) - width, len(own) - len(own) // 4)
                runs = rolling(own[:cut], width), rolling(own[cut:], ANSWER_RUN), width, ANSWER_RUN
            elif len(own):
                runs = rolling(own, len(own)), rolling(own, len(own)), len(own), len(own)
            else:
                continue
            items.append(Item(table["item_id"][a + i].as_py(), own, *runs))
    return items


@dataclass
class Terms:
    """Figures over all items: in how many each word is found, how many items have words, and how many."""

    words: np.ndarray
    found_in: np.ndarray
    items: int
    mean_size: float
    longest: int


def count_terms(benchmark: DataFrame) -> Terms:
    def run(batch):
        for a, b, words in word_slices(batch.column("text"), lower=True):
            own = [np.unique(words.of(i)).view(np.int64) for i in range(b - a)]
            yield {"size": np.diff(words.ptr), "word": list_array(np.concatenate(own), np.cumsum([0, *map(len, own)]))}

    items = map_batches(benchmark.select("text"), run, "size long, word array<long>").filter("size > 0")
    n, mean_size, longest = items.agg(F.count("*"), F.avg("size"), F.max("size")).first()
    found = items.select(F.explode("word").alias("word")).groupBy("word").count().toArrow()
    words = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return Terms(words[order], found["count"].to_numpy()[order], n, mean_size, longest)


class Index:
    """Inverted index of items: for each term its weight in every item that has it, and the
    largest weight in every block of items.  Weights and passages follow from ``terms``, so an item
    scores the same whatever other items share its index."""

    def __init__(self, items: list[Item], terms: Terms) -> None:
        # Items of like length share a block, which keeps the block's bounds tight.
        self.items = items = sorted(items, key=lambda item: len(item.words))
        n, size = len(items), np.array([len(item.words) for item in items])
        self.terms, term = np.unique(np.concatenate([item.words for item in items]), return_inverse=True)
        pair, count = np.unique(term * n + np.repeat(np.arange(n), size), return_counts=True)
        self.posting_term, self.posting_item = pair // n, pair % n
        found_in = terms.found_in[np.searchsorted(terms.words, self.terms)]
        rarity = np.log1p((terms.items - found_in + 0.5) / (found_in + 0.5))[self.posting_term]
        weight = rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * (size / terms.mean_size)[self.posting_item]))
        own_score = np.bincount(self.posting_item, weight, n)
        self.weight = weight / own_score[self.posting_item]
        self.first_posting = np.searchsorted(self.posting_term, np.arange(len(self.terms) + 1))
        self.n_blocks = -(-n // ITEMS_PER_BLOCK)
        self.bound = np.zeros((self.n_blocks, len(self.terms)), np.float32)
        np.maximum.at(self.bound, (self.posting_item // ITEMS_PER_BLOCK, self.posting_term), self.weight)
        self.longest = terms.longest

    def term_of(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, len(self.terms))

    def search(self, words: Words, threshold: float) -> Iterator[tuple[int, int, float]]:
        """(text, item, score) of all passages that reach the threshold.

        Texts are cut into runs of ``longest`` words and a passage is two neighbouring runs,
        so every stretch as long as the longest item lies whole in one passage.
        """
        n_words = np.diff(words.ptr)
        text = np.repeat(np.arange(len(n_words)), n_words)
        first_run = np.concatenate([[0], np.cumsum(-(-n_words // self.longest))])
        run = first_run[text] + (np.arange(len(text)) - words.ptr[text]) // self.longest
        term = self.term_of(words.hash)
        known = term < len(self.terms)
        run, term = np.divmod(np.unique(run[known] * len(self.terms) + term[known]), len(self.terms))
        if not len(run):
            return
        filled, start = np.unique(run, return_index=True)
        bounds = np.zeros((self.n_blocks, first_run[-1] + 1), np.float32)
        for block, bound in enumerate(self.bound):
            bounds[block, filled] = np.add.reduceat(bound[term], start)
        bounds = bounds.T
        goes_on = np.ones(first_run[-1], bool)
        goes_on[first_run[1:][n_words > 0] - 1] = False
        bounds[:-1][goes_on] += bounds[1:][goes_on]
        passages, blocks = np.nonzero(bounds >= threshold - 1e-4)
        for passage, at in zip(*np.unique(passages, return_index=True)):
            a, b = np.searchsorted(run, [passage, passage + 1 + goes_on[passage]])
            last = np.searchsorted(passages, passage, "right")
            own = np.unique(term[a:b])
            length = self.first_posting[own + 1] - self.first_posting[own]
            posting = np.arange(length.sum()) + np.repeat(self.first_posting[own] - np.cumsum(length) + length, length)
            item = self.posting_item[posting]
            score = np.bincount(item, self.weight[posting], len(self.items))
            open_block = np.zeros(self.n_blocks, bool)
            open_block[blocks[at:last]] = True
            for item in np.flatnonzero((score >= threshold) & open_block[np.arange(len(self.items)) // ITEMS_PER_BLOCK]):
                yield int(np.searchsorted(first_run, passage, "right")) - 1, int(item), float(score[item])


def _indexes(benchmark: DataFrame, width: int) -> Iterator[Index]:
    """Indexes of at most INDEX_ITEMS items and about INDEX_CHARS characters each."""
    benchmark = benchmark.filter(F.col("text").isNotNull())
    terms = count_terms(benchmark)

    def build(rows: list) -> Iterator[Index]:
        items = read_items(pa.table({"item_id": [r[0] for r in rows], "text": pa.array([r[1] for r in rows], pa.string())}), width)
        if items:
            yield Index(items, terms)

    rows, chars = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        rows.append(row)
        chars += len(row[1])
        if len(rows) >= INDEX_ITEMS or chars >= INDEX_CHARS:
            yield from build(rows)
            rows, chars = [], 0
    if rows:
        yield from build(rows)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.5,
                      width: int = 4) -> DataFrame:
    """All pairs of a text and a benchmark item that it contains.

    A pair is retrieved when a passage of the text reaches ``threshold`` of the item's own
    BM25 score.  It counts when the text has at least ``overlap`` of the ``width``-word runs of
    the item's question and of its answer.  Words are lower-cased (A-Z).

    A large benchmark is cut into several indexes of bounded size, and each one
    is sent to all texts in turn.  Returns doc_id, item_id, score, question_overlap and
    answer_overlap, one row per pair; a text without items has no row.  Items shorter
    than twice ``width`` words match where a text has all their words in a row.  Null
    and blank texts match nothing.
    """
    spark = docs.sparkSession
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {id_type}, score double, question_overlap double, answer_overlap double"
    docs = documents(docs)

    def matches(index) -> DataFrame:
        def run(batch):
            ids, found = batch.column("doc_id"), []
            for a, b, words in word_slices(batch.column("text"), lower=True):
                best: dict[tuple[int, int], float] = {}
                for i, item, score in index.value.search(words, threshold):
                    best[i, item] = max(score, best.get((i, item), 0.0))
                for (i, item), score in best.items():
                    entry = index.value.items[item]
                    question = float(np.isin(entry.question, rolling(words.of(i), entry.question_run)).mean())
                    answer = float(np.isin(entry.answer, rolling(words.of(i), entry.answer_run)).mean())
                    if min(question, answer) >= overlap:
                        found.append((ids[a + i].as_py(), entry.item_id, score, question, answer))
            if found:
                yield dict(zip(["doc_id", "item_id", "score", "question_overlap", "answer_overlap"], map(list, zip(*found))))

        return map_batches(docs, run, schema)

    result = spark.createDataFrame([], schema)
    for index in _indexes(benchmark, width):
        result = result.unionByName(matches(spark.sparkContext.broadcast(index)))
    return result
