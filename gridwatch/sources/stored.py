"""Stored result tables: plain Parquet that jobs replace, append to or merge into by key.

A table is a folder with one subfolder for each write, named by its number.  The one with the highest
number and Spark's success marker is current, so readers never see a write that failed half-way.
Older ones stay until someone expires them.

Tables that are merged by key are Spark bucketed tables.  A merge shuffles the changes to the
buckets; the stored side, which is far larger, is read where it lies.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.operators.cdc import latest_by_key
from gridwatch.session import materialize

_BUCKETS = "-buckets-"


def _writes(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished writes, oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root)]
    return sorted(n for n in names if n[:8].isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS")))


def _next_write(spark: SparkSession, path: str) -> str:
    done = _writes(spark, path)
    return f"{int(done[-1][:8]) + 1 if done else 1:08d}-{uuid.uuid4().hex[:8]}"


def _table_name(path: str) -> str:
    return f"stored_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def _bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """Read a bucketed write with its buckets, which Parquet files alone do not declare."""
    name, location = _table_name(path), path.replace("'", "\\'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
              f"INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(name)


def read_stored(spark: SparkSession, path: str, key: str | None = None) -> DataFrame | None:
    """The current rows of a stored table, or None before its first write.

    With the ``key`` that the table is merged by, joins and aggregates on it need no shuffle.
    """
    done = _writes(spark, path)
    if not done:
        return None
    current = f"{path}/{done[-1]}"
    if key and _BUCKETS in done[-1]:
        return _bucketed(spark, current, key, int(done[-1].split(_BUCKETS)[1]))
    return spark.read.parquet(current)


def replace_stored(rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` in place of all earlier ones."""
    spark = rows.sparkSession
    rows.write.parquet(f"{path}/{_next_write(spark, path)}")
    return read_stored(spark, path)


def append_stored(rows: DataFrame, path: str) -> DataFrame:
    """Add ``rows`` to a stored table."""
    spark = rows.sparkSession
    rows.write.mode("append").parquet(f"{path}/{_writes(spark, path)[-1]}")
    return read_stored(spark, path)


def merge_stored(changes: DataFrame, path: str, key: str = "id", order: str = "seq", start: DataFrame | None = None,
                 complete: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Merge ``changes`` into a stored table with one row per ``key``; the highest ``order`` wins.

    The stored rows keep their ``order``, so messages may come in any number of parts, in any order and
    repeatedly, and the table ends up the same.  When nothing is newer nothing is written.

    ``start`` has the rows of the first write, below every change.  ``complete`` adds further columns to the
    changes that take effect, and only to those.
    """
    spark = changes.sparkSession
    latest = latest_by_key(changes, key, order)
    stored = read_stored(spark, path, key)
    if stored is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        merged = complete(latest)
        if start is not None:
            columns = start.columns + [order]
            merged = latest_by_key(start.withColumn(order, F.lit(-1).cast("bigint")).unionByName(merged.select(columns)), key, order)
        merged = merged.repartition(buckets, key)
    else:
        buckets = int(_writes(spark, path)[-1].split(_BUCKETS)[1])
        known = stored.select(key, F.col(order).alias("stored_order"))
        newer = latest.join(known, key, "left").filter(F.coalesce(F.col(order) > F.col("stored_order"), F.lit(True)))
        newer = materialize(complete(newer.drop("stored_order")).select(stored.columns), "newer-rows")
        if newer.isEmpty():
            return stored
        old = stored.select(key, F.struct(*stored.columns).alias("old"))
        new = newer.select(key, F.struct(*stored.columns).alias("new"))
        merged = old.join(new, key, "full_outer").select(F.coalesce("new", "old").alias("row")).select("row.*")
    target = f"{path}/{_next_write(spark, path)}{_BUCKETS}{buckets}"
    merged.write.bucketBy(buckets, key).sortBy(key).option("path", target).format("parquet").saveAsTable(_table_name(target))
    return spark.table(_table_name(target))
