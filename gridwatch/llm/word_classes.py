"""Classes of all words of a corpus, chosen in Spark tasks from tables of neighbouring words.

Words are dealt into blocks by their hash.  A block's row holds its words and, for either side,
which words stand next to them and how often.  In each round every word takes the class under which
its neighbours are likeliest, while all other words keep theirs.  The driver sees the class-by-class
counts and one byte, the class, for each word.

A word's number is its block in the upper 32 bits and its place among the block's sorted words in the
lower.  Every text is a ring that starts and ends at the same END, so each word has as many
neighbours on its left as on its right, and either side alone shows all words of a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridwatch.llm.text import map_batches
from gridwatch.session import materialize

LEAST_BLOCKS = 64
BLOCK_TOKENS = 1 << 19  # a block has up to twice as many, whatever the size of the corpus
TASK_TOKENS = 1 << 20
CHOOSE_WORDS = 4096
PART = "block int, kind string, data binary"
BLOCK = "block int, words binary, after binary, before binary"
PART_ARROW = pa.schema({"block": pa.int32(), "kind": pa.string(), "data": pa.binary()})
BLOCK_ARROW = pa.schema({"block": pa.int32(), "words": pa.binary(), "after": pa.binary(), "before": pa.binary()})
PLACE = (1 << 32) - 1
_zstd = pa.Codec("zstd", 1)


def pack(first: np.ndarray, *rest: np.ndarray) -> bytes:
    """Compress 64-bit columns of one length, the first one sorted; bytes of equal weight lie together."""
    first = first.view(np.uint64)
    columns = [np.concatenate([first[:1], first[1:] - first[:-1]]), *rest]
    planes = np.stack([np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8).T for c in columns])
    return len(first).to_bytes(8, "little") + _zstd.compress(planes.tobytes(), asbytes=True)


def unpack(blobs: list[bytes], width: int) -> np.ndarray:
    """The ``width`` columns of all blobs, one after the other."""
    parts = [np.zeros((width, 0), np.uint64)]
    for blob in blobs:
        n = int.from_bytes(blob[:8], "little")
        planes = np.frombuffer(_zstd.decompress(blob[8:], n * 8 * width, asbytes=True), np.uint8).reshape(width, 8, n)
        columns = planes.transpose(0, 2, 1).copy().view(np.uint64).reshape(width, n)
        np.cumsum(columns[0], out=columns[0])
        parts.append(columns)
    return np.concatenate(parts, axis=1)


def pack_pairs(word: np.ndarray, after: np.ndarray, *rest: np.ndarray) -> bytes:
    """:func:`pack` with each different hash of ``after`` written once."""
    values, at = np.unique(after, return_inverse=True)
    listed = pack(values)
    return len(listed).to_bytes(8, "little") + listed + pack(word, at, *rest)


def unpack_pairs(blobs: list[bytes], width: int) -> np.ndarray:
    parts = []
    for blob in blobs:
        end = 8 + int.from_bytes(blob[:8], "little")
        columns = unpack([blob[end:]], width)
        columns[1] = unpack([blob[8:end]], 1)[0][columns[1].view(np.int64)]
        parts.append(columns)
    return np.concatenate(parts, axis=1)


def _merge(left: np.ndarray, right: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each different pair of word hashes stands first, and the sum of its counts (1 each by default)."""
    key = left * np.uint64(3) + right
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    total = np.diff(first, append=len(key)).astype(np.uint64) if n is None else np.add.reduceat(n[order], first)
    return order[first], total


def _deal(kind: str, shift: int, first: np.ndarray, *rest: np.ndarray, write=pack) -> Iterator[tuple[int, str, bytes]]:
    """One part for each block, which is the first column without its last ``shift`` bits."""
    order = np.argsort(first)
    first = first[order]
    block = first >> np.uint64(shift)
    bounds = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1], [True]]))
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield int(block[a]), kind, write(first[a:b], *(c[order[a:b]] for c in rest))


def _table(parts: list[tuple], schema: pa.Schema = PART_ARROW) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*parts), schema)], schema=schema)


def _number(key: tuple, place: np.ndarray) -> np.ndarray:
    """Numbers of words at these places of the block that ``key`` names."""
    return place.astype(np.uint64) | np.uint64(key[0].as_py() << 32)


def word_blocks(texts: DataFrame, tokens_of, n_bytes: int) -> DataFrame:
    """Blocks of words with their neighbours.

    ``tokens_of(record batch)`` yields (hash, ending) of all tokens of some texts, END after each
    text; ``n_bytes`` is the length of all texts and sets the number of blocks.
    """
    shift = 64 - int(np.log2(max(LEAST_BLOCKS, n_bytes // 6 // BLOCK_TOKENS)))

    def pairs(batches):
        def flush():
            word, ending = (np.concatenate(c) for c in zip(*held))
            held.clear()
            after = np.roll(word, -1)
            first, n = _merge(word, after)
            parts = _deal("pair", shift, word[first], after[first], ending[first].astype(np.uint64), n, write=pack_pairs)
            yield from _table(list(parts)).to_batches()

        held, size = [], 0
        for batch in batches:
            for word, ending in tokens_of(batch):
                held.append((word, ending))
                size += len(word)
                if size >= TASK_TOKENS:
                    yield from flush()
                    size = 0
        if held:
            yield from flush()

    def number_left(key, table):
        word, after, ending, n = unpack_pairs(table["data"].to_pylist(), 4)
        first, n = _merge(word, after, n)
        word, ending, after = word[first], ending[first], after[first]
        words, place = np.unique(word, return_index=True)
        at = np.searchsorted(words, word)
        own = (key[0].as_py(), "words", pack(words, ending[place], np.bincount(at, n).astype(np.uint64)))
        return _table([own, *_deal("pair", shift, after, _number(key, at), n)])

    def number_right(key, table):
        parts = list(zip(*(table[c].to_pylist() for c in ("block", "kind", "data"))))
        word, left, n = unpack([p[2] for p in parts if p[1] == "pair"], 3)
        order = np.argsort(word)
        word, left, n = word[order], left[order], n[order]
        at = np.cumsum(np.concatenate([[0], word[1:] != word[:-1]]))
        return _table([*(p for p in parts if p[1] == "words"), (key[0].as_py(), "before", pack(at, left, n)),
                       *_deal("after", 32, left, _number(key, at), n)])

    def gather(key, table):
        kind, data = table["kind"].to_pylist(), table["data"].to_pylist()
        of = {k: [d for x, d in zip(kind, data) if x == k] for k in ("words", "after", "before")}
        after = unpack(of["after"], 3)
        after[0] &= np.uint64(PLACE)
        return _table([(key[0].as_py(), of["words"][0], pack(*after[:, np.argsort(after[0])]), of["before"][0])], BLOCK_ARROW)

    parts = texts.mapInArrow(pairs, PART)
    for step, schema in ((number_left, PART), (number_right, PART), (gather, BLOCK)):
        parts = parts.groupBy("block").applyInArrow(step, schema)
    return materialize(parts, "word-blocks")


def _rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch.column(c).to_pylist() for c in ("block", *columns)))


def words_of(blocks: DataFrame) -> DataFrame:
    """One row per word, END included: word (its hash), number, ending and n."""
    def run(batch):
        for block, data in _rows(batch, "words"):
            word, ending, n = unpack([data], 3).view(np.int64)
            yield {"word": word, "number": np.arange(len(word)) | block << 32, "ending": ending, "n": n}

    return map_batches(blocks.select("block", "words"), run, "word long, number long, ending int, n long")


def label_of(labels: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Labels of the words with these numbers; ``labels`` has a row for each block."""
    return labels.reshape(-1)[(number >> 32) * labels.shape[1] + (number & PLACE)]


def word_labels(blocks: DataFrame, run, kind: type) -> np.ndarray:
    """What ``run(record batch)`` yields as (block, labels of its words), as one array."""
    def write(batch):
        for block, labels in run(batch):
            yield {"block": [block], "label": [labels.astype(kind).tobytes()]}

    rows = [(r["block"], np.frombuffer(r["label"], kind)) for r in map_batches(blocks, write, "block int, label binary").toArrow().to_pylist()]
    out = np.zeros((max(b for b, _ in rows) + 1, max(len(x) for _, x in rows)), kind)
    for block, labels in rows:
        out[block, :len(labels)] = labels
    return out


def label_pairs(blocks: DataFrame, labels, size: int) -> np.ndarray:
    """How often label b stands after label a, for broadcast labels below ``size``."""
    target = to_arrow_schema(StructType.fromDDL("pair int, n long"))

    def run(batches):
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for block, data in _rows(batch, "after"):
                at, after, n = unpack([data], 3).view(np.int64)
                np.add.at(total, labels.value[block][at].astype(np.int64) * size + label_of(labels.value, after), n)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], schema=target)

    counted = blocks.select("block", "after").mapInArrow(run, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size, np.int64)
    table[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return table.reshape(size, size)


def likelihood(table: np.ndarray) -> float:
    """Log likelihood of the class bigrams, but for what is the same for all classes."""
    return sum(sign * float((x * np.log(np.maximum(x, 1))).sum()) for sign, x in ((1, table), (-1, table.sum(0)), (-1, table.sum(1))))


def best_classes(after: np.ndarray, before: np.ndarray, own: np.ndarray, table: np.ndarray, strength: float = 20.0) -> np.ndarray:
    """Best class of each word, given how often each class stands after and before it.

    The word's own counts are taken out of its present class ``own`` first.  The last class is END's
    and does not change.
    """
    score = np.zeros((len(own), len(table)))
    stay = np.zeros(len(own))
    for near, pairs in ((after, table), (before, table.T)):
        prior = strength * (pairs.sum(0) + 1) / (pairs.sum() + len(pairs))
        score += near @ np.log((pairs + prior) / (pairs.sum(1, keepdims=True) + strength)).T
        rest = np.maximum(pairs[own] - near, 0)
        stay += (near * np.log((rest + prior) / (rest.sum(1, keepdims=True) + strength))).sum(1)
    score[np.arange(len(own)), own] = stay
    return np.where(own == len(table) - 1, own, score[:, :-1].argmax(1))


def learn_classes(blocks: DataFrame, labels: np.ndarray, classes: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """(class of each word, class bigram counts), from the first classes ``labels`` on; END has class ``classes``.

    Rounds end when few words move or the likelihood no longer rises.
    """
    context, size = blocks.sparkSession.sparkContext, classes + 1
    shared = context.broadcast(labels)
    table = label_pairs(blocks, shared, size)
    for _ in range(rounds):
        def choose(batch, shared=shared, table=table):
            for i in range(len(batch)):  # one block at a time, and some of its words at a time
                (block, *data), = _rows(batch.slice(i, 1), "after", "before")
                sides = [unpack([side], 3).view(np.int64) for side in data]
                own = shared.value[block, :int(sides[0][0][-1]) + 1].astype(np.int64)
                best = np.empty_like(own)
                for first in range(0, len(own), CHOOSE_WORDS):
                    some, near = own[first:first + CHOOSE_WORDS], []
                    for at, other, n in sides:
                        a, b = np.searchsorted(at, [first, first + len(some)])
                        cell = (at[a:b] - first) * size + label_of(shared.value, other[a:b])
                        near.append(np.bincount(cell, n[a:b], len(some) * size).reshape(len(some), size))
                    best[first:first + len(some)] = best_classes(*near, some, table)
                yield block, best

        found = word_labels(blocks.drop("words"), choose, np.uint8)
        moved = np.count_nonzero(found != labels)
        new = context.broadcast(found)
        new_table = label_pairs(blocks, new, size)
        if likelihood(new_table) <= likelihood(table):
            break
        labels, shared, table = found, new, new_table
        if moved <= found.size // 200:
            break
    return labels, table
