"""Change data capture: last-writer-wins upserts and change labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep, per ``key``, the row with the highest ``order``.

    ``max_by`` is a partial aggregate, so a key holding a large share of the
    rows is reduced on the map side before the shuffle.
    """
    cols = [c for c in df.columns if c != key]
    return (df.groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
            .select(key, "_row.*"))


def upsert(current: DataFrame, changes: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Merge ``changes`` into ``current`` by ``key``; the highest ``order`` wins.

    Rows of ``current`` rank below every change.  Columns are those of
    ``current``; ``changes`` must carry them plus ``order``.
    """
    cols = current.columns
    base = current.select(*cols, F.lit(None).cast("bigint").alias("_order"))
    incoming = changes.select(*cols, F.col(order).cast("bigint").alias("_order"))
    merged = base.unionByName(incoming).withColumn("_order", F.coalesce("_order", F.lit(-1)))
    return latest_by_key(merged, key, "_order").select(*cols)


def first_seen(changes: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Lowest ``order`` per key (partial aggregate)."""
    return changes.groupBy(key).agg(F.min(order).alias("_first_order"))


def previous_image(changes: DataFrame, key: str, order: str, cols: list[str],
                   seed: DataFrame | None = None) -> DataFrame:
    """Attach ``prev_<col>`` = the same key's row with the next lower ``order``.

    When ``seed`` (the stored table before the changes) is given, the first
    change of a key sees the stored row as its previous image, and
    ``was_known`` tells whether any previous image exists.
    """
    rows = changes.select(key, order, *cols, F.lit(True).alias("_change"))
    if seed is not None:
        # Only stored rows of changed keys matter: the window then sorts the
        # changes, not the whole stored table.
        seed = seed.join(changes.select(key).distinct(), key, "left_semi")
        rows = rows.unionByName(
            seed.select(key, F.lit(None).cast("bigint").alias(order), *cols,
                        F.lit(False).alias("_change")))
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_first())
    out = rows
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    out = out.withColumn("was_known", F.row_number().over(w) > 1)
    return out.filter("_change").drop("_change")
