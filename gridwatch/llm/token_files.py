"""Token ids in files of patched frame-of-reference blocks.

Ids are cut into blocks of 128.  A block stores its smallest id, the distances to it packed
at a width that holds nine tenths of them, and the distances that need more bits
apart, as exceptions.  An index of block starts lets a reader unpack any single block.

A file row is a *segment*: the ids of consecutive whole documents.  Segments are written
through Spark, so a lost executor's part is written again and a failed job leaves no
half-written table.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridwatch.llm.text import documents, map_batches, text_slices

BLOCK = 128
PACKED_PERCENT = 90
CACHED_WORDS = 800_000
_HEADER = np.dtype("<u4")


def pack(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids.

    Layout, little-endian: number of ids, blocks and exceptions (3 x u4); per block its
    smallest id (u4), bit width (u1) and, with one entry more, where its packed distances
    start (u4) and how many exceptions come before it (u4); the packed distances; the
    exceptions' places in their blocks (u1) and their upper bits (u4).
    """
    n_blocks = -(-len(ids) // BLOCK)
    rows = np.resize(ids, n_blocks * BLOCK).astype(np.uint32)
    rows[len(ids):] = ids[-1] if len(ids) else 0
    rows = rows.reshape(n_blocks, BLOCK)
    least = rows.min(1, initial=2**32 - 1)
    away = rows - least[:, None]
    bits = np.frexp(away.astype(np.float64))[1].astype(np.uint8)
    width = np.sort(bits, 1)[:, BLOCK * PACKED_PERCENT // 100]
    start = np.concatenate([[0], np.cumsum(width.astype(np.int64) * (BLOCK // 8))])
    packed = np.zeros(start[-1], np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        every_bit = np.unpackbits(away[own].astype(">u4").view(np.uint8).reshape(len(own), BLOCK, 4), axis=2)
        packed[start[own][:, None] + np.arange(w * (BLOCK // 8), dtype=np.int64)] = np.packbits(
            every_bit[:, :, 32 - w:].reshape(len(own), -1), axis=1)
    block, place = np.nonzero(bits > width[:, None])
    before = np.searchsorted(block, np.arange(n_blocks + 1))
    upper = away[block, place] >> width[block]
    return b"".join([np.array([len(ids), n_blocks, len(block)], _HEADER).tobytes(), least.astype("<u4").tobytes(),
                     width.tobytes(), start.astype("<u4").tobytes(), before.astype("<u4").tobytes(), packed.tobytes(),
                     place.astype(np.uint8).tobytes(), upper.astype("<u4").tobytes()])


def unpack(data: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """Ids of a packed segment, or only those of blocks ``first_block`` up to ``last_block``."""
    n, n_blocks, n_exceptions = (int(v) for v in np.frombuffer(data, _HEADER, 3))
    at = 12

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(data, kind, count, at)
        at += part.nbytes
        return part

    least, width = take("<u4", n_blocks), take("u1", n_blocks)
    start, before = take("<u4", n_blocks + 1).astype(np.int64), take("<u4", n_blocks + 1)
    packed, place, upper = take("u1", int(start[-1])), take("u1", n_exceptions), take("<u4", n_exceptions)
    last_block = n_blocks if last_block is None else last_block
    chosen = np.arange(first_block, last_block)
    rows = np.zeros((len(chosen), BLOCK), np.uint32)
    for w in np.unique(width[chosen][width[chosen] > 0]).tolist():
        own = np.flatnonzero(width[chosen] == w)
        every_bit = np.zeros((len(own), BLOCK, 32), np.uint8)
        every_bit[:, :, 32 - w:] = np.unpackbits(
            packed[start[chosen[own]][:, None] + np.arange(w * (BLOCK // 8), dtype=np.int64)], axis=1).reshape(len(own), BLOCK, w)
        rows[own] = np.packbits(every_bit, axis=2).view(">u4")[:, :, 0]
    a, b = before[first_block], before[last_block]
    block = np.repeat(np.arange(n_blocks), np.diff(before.astype(np.int64)))[a:b]
    rows[block - first_block, place[a:b]] |= upper[a:b] << width[block]
    return (rows + least[chosen, None]).ravel()[:n - first_block * BLOCK]


class WordTokens(dict):
    """Ids of a word as little-endian 32-bit integers, by the word's bytes.

    The tokenizer drops white space and never joins tokens across it, so words can be encoded
    one by one and remembered.  Marks after a word are tokens of their own, and words of
    Latin letters need neither normalisation nor splitting and go straight to the model.
    """

    MARKS = b".,;:!?|%&$*#"

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        # Byte-level models write a byte as this character.
        self.characters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.coded = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.older: dict[bytes, bytes] = {}

    def _encode(self, word: bytes) -> bytes:
        coded = self.coded
        if word.isalpha():  # only A-Z and a-z
            if word.islower():
                return b"".join([coded[t.id] for t in self.tokenizer.model.tokenize(word.decode())])
            return self[word.lower()]
        core = word.rstrip(self.MARKS)
        if core != word and core[-1:].isalpha():
            return self[core] + self[word[len(core):]]
        text = word.decode()
        if text.isalpha() and max(text) < "ɐ" and "İ" not in text and unicodedata.is_normalized("NFC", text):
            letters = "".join([self.characters[b] for b in text.lower().encode()])
            return b"".join([coded[t.id] for t in self.tokenizer.model.tokenize(letters)])
        return b"".join([coded[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(self) >= CACHED_WORDS:  # two generations: the newer one replaces the older one
            self.older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """The encoder of this Python worker, with the words that its earlier tasks met."""
    return WordTokens(tokenizer)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encode every text and write all ids, in ascending order of doc_id, below ``path``.

    ``tokenizer`` is the JSON text of a word-level-splitting tokenizers model.  ``end_id`` ends
    every document.  Rows without an id come first; a null text has only its end id.
    The table has one row per segment: part and start (ids before it in its part), doc_ids,
    sizes (ids per document) and ids (packed).
    """
    schema = "part int, start long, doc_ids array<long>, sizes array<long>, ids binary"
    target = to_arrow_schema(StructType.fromDDL(schema))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, start = word_tokens(shared.value), 0
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column("text")):
                texts = [data[offsets[i]:offsets[i + 1]].tobytes() for i in range(b - a)]
                coded = [b"".join([*map(words.__getitem__, text.split()), end]) for text in texts]
                ids = np.frombuffer(b"".join(coded), "<u4")
                yield pa.RecordBatch.from_arrays([
                    pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([start]),
                    pa.array([batch.column("doc_id").slice(a, b - a).to_pylist()], pa.list_(pa.int64())),
                    pa.array([[len(c) // 4 for c in coded]], pa.list_(pa.int64())), pa.array([pack(ids)], pa.binary())],
                    names=target.names).cast(target)
                start += len(ids)

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (documents(docs).repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, schema).write.parquet(path))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of a table that :func:`write_token_files` wrote.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of its
    ids as little-endian 32-bit integers).
    """
    # One row per part of the range split: small whatever the table holds.
    sizes = files.groupBy("part").agg(F.max(F.col("start") + F.aggregate("sizes", F.lit(0).cast("long"), lambda s, x: s + x))
                                      .alias("n")).orderBy("part").collect()
    before = dict(zip([r["part"] for r in sizes], np.cumsum([0, *[r["n"] for r in sizes]]).tolist()))

    def run(batch):
        for part, start, doc_ids, n, data in zip(*[batch.column(c) for c in ("part", "start", "doc_ids", "sizes", "ids")]):
            ids = unpack(data.as_py()).astype("<u4")
            n = np.array(n.as_py(), np.int64)
            ends = np.cumsum(n)
            yield {"doc_id": doc_ids.as_py(), "start": before[part.as_py()] + start.as_py() + ends - n, "n_tokens": n,
                   "ids_crc32": [zlib.crc32(ids[b - k:b].tobytes()) for b, k in zip(ends, n)]}

    return map_batches(files, run, "doc_id long, start long, n_tokens long, ids_crc32 long")
