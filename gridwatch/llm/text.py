"""Words of whole texts as numpy arrays, for code that runs inside tasks.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  Words are hashed to 64 bits for a slice of
documents at a time, so memory follows the slice and not the partition; a text
longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = np.full(n, _BASE, np.uint64)
            self.down = np.full(n, _BASE_INVERSE, np.uint64)
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values (order matters)."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    up, down = _powers.get(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up, out=total[1:])
    return mix((total[width:] - total[:-width]) * down[:len(values) - width + 1])


@dataclass
class Words:
    """Words of consecutive documents: ``hash`` per word, ``ptr`` where each
    document's words begin (one more entry than documents), and byte positions."""

    hash: np.ndarray
    ptr: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hash[self.ptr[i]:self.ptr[i + 1]]


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    """Words of the documents whose bytes are ``data[offsets[i]:offsets[i + 1]]``."""
    if lower:
        data = ASCII_LOWER[data]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), data, none, none)
    inside = ~IS_SPACE[data]
    edge = np.zeros(n + 1, bool)  # a word never crosses from one document into the next
    edge[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:n]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:n]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers.get(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up, out=total[1:])
    h = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(h, np.searchsorted(start, offsets), data, start, end)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields (first row, row after the last, bytes, offsets); null texts are empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, "right")) - 1)
        yield a, b, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        a = b


def word_slices(column: pa.Array, lower: bool) -> Iterator[tuple[int, int, Words]]:
    """:func:`text_slices` with the words of each slice."""
    for a, b, data, offsets in text_slices(column):
        yield a, b, split_words(data, offsets, lower)


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``; a null id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def documents(df: DataFrame) -> DataFrame:
    """Only the id and the text of a document table, whatever else it holds."""
    return df.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """Run ``function(record batch) -> iterable of dicts of columns`` over ``df``."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            for columns in function(batch):
                yield pa.RecordBatch.from_arrays(
                    [columns[f.name].cast(f.type) if isinstance(columns[f.name], pa.Array)
                     else pa.array(columns[f.name], type=f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)


def list_array(values: np.ndarray, ptr: np.ndarray) -> pa.Array:
    """Rows ``values[ptr[i]:ptr[i + 1]]`` as one list column."""
    return pa.ListArray.from_arrays(pa.array(ptr, pa.int32()), pa.array(values))


def membership_filter(df: DataFrame, column: str, bits: int = 1 << 26) -> Broadcast:
    """A bitmap of fixed size that holds every value of a 64-bit column, broadcast.

    :func:`may_contain` never misses a value; it also lets some others through,
    the more the fuller the bitmap, so use it only ahead of an exact join.  The
    size is the same for any input (8 MB by default).
    """
    slot = df.select(F.pmod(F.col(column), F.lit(bits)).alias("slot"))
    words = slot.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("mask")).toArrow()
    bitmap = np.zeros(bits // 64, np.uint64)
    bitmap[words["word"].to_numpy()] = words["mask"].to_numpy().view(np.uint64)
    return df.sparkSession.sparkContext.broadcast(bitmap)


def may_contain(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = values.astype(np.int64, copy=False) & (len(bitmap) * 64 - 1)
    return (bitmap[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) == 1
