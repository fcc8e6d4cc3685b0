"""Serial numbers and running totals over ordered rows without a single-task window."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.session import materialize

# A key with more rows than this is too much for one window partition.
WINDOW_ROWS = 1 << 20

_AGGREGATES = {"sum": F.sum, "max": F.max}


def number_in_order(df: DataFrame, order_cols: list[str], id_col: str,
                    start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order_cols`` ascending.

    The rows are range-partitioned on the order columns, numbered within each
    partition, and shifted by the row counts of the earlier partitions.  The
    partition assignment is written out once so both passes see the same split.
    Order columns must make the order total (ties get an arbitrary order).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.row_number().over(
                  Window.partitionBy("_part").orderBy(*order_cols))))
    ranged = materialize(ranged, "numbering")
    sizes = ranged.groupBy("_part").agg(F.max("_local").alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    # One row per partition of the range split: small by construction.
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")
                                 + F.lit(start - 1)).cast("bigint"))
            .drop("_part", "_local", "_before"))


def running_total(df: DataFrame, part_cols: list[str], order_cols: list, values: dict[str, str],
                  block: F.Column, how: str = "sum", most_rows: int = WINDOW_ROWS) -> DataFrame:
    """For every ``out: value`` pair add ``out``, the running ``sum`` or
    ``max`` of ``value`` within ``part_cols`` along ``order_cols`` (current
    row included).  Rows with a null key or ``block`` are left out.

    ``max`` ignores nulls; struct values compare field by field.  See :func:`along_keys` for ``block``.
    """
    return along_keys(df, part_cols, order_cols, block, lambda rows, total: total(rows, values, how), most_rows)


def along_keys(df: DataFrame, part_cols: list[str], order_cols: list, block: F.Column,
               work: Callable[[DataFrame, Callable], DataFrame], most_rows: int = WINDOW_ROWS) -> DataFrame:
    """``work(rows, total)`` for rows that are totalled in order, where ``total(rows, values, how="sum")`` adds running totals.

    A key with up to ``most_rows`` rows is one window partition, so all its totals need one shuffle.  A hot
    key, such as one asset that sends a large share of all messages, would be too much for one task.  Its rows
    are cut into blocks (``block``, a column that grows with the order, for example the seq
    divided by a width).  ``df`` is read more than once, so write it out first.  Columns that only
    ``work`` needs are best added there: it runs after the shuffle.
    """
    df = df.withColumn("_block", block).dropna(subset=[*part_cols, "_block"])
    window = Window.partitionBy(*part_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def whole(rows: DataFrame, values: dict[str, str], how: str = "sum") -> DataFrame:
        return rows.select("*", *[_AGGREGATES[how](v).over(window).alias(o) for o, v in values.items()])

    def in_blocks(rows: DataFrame, values: dict[str, str], how: str = "sum") -> DataFrame:
        return _blocked_total(materialize(rows, "hot-keys"), part_cols, order_cols, values, how)

    hot = materialize(df.groupBy(*part_cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > most_rows).drop("_n"), "hot-keys")
    def at_once(rows: DataFrame) -> DataFrame:
        return work(rows.drop("_block").repartition(*part_cols), whole)

    if hot.isEmpty():
        return at_once(df)
    hot = F.broadcast(hot)  # at most one key for every ``most_rows`` rows
    return (at_once(df.join(hot, part_cols, "left_anti"))
            .unionByName(work(df.join(hot, part_cols, "left_semi"), in_blocks).drop("_block")))


def _blocked_total(df: DataFrame, part_cols: list[str], order_cols: list, values: dict[str, str], how: str) -> DataFrame:
    """Running totals of keys whose rows are cut into blocks.

    Each block is summed in its own window, the block totals are carried forward over the much
    shorter list of blocks, and each row adds the carry of its block.
    """
    agg = _AGGREGATES[how]
    inside = Window.partitionBy(*part_cols, "_block").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*part_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*part_cols, "_block").agg(*[agg(v).alias(f"_total_{o}") for o, v in values.items()])
    carry = totals.select(*part_cols, "_block",
                          *[agg(f"_total_{o}").over(before).alias(f"_carry_{o}") for o in values])
    df = df.select("*", *[agg(v).over(inside).alias(f"_in_{o}") for o, v in values.items()])
    df = df.join(carry, [*part_cols, "_block"])
    for o in values:
        if how == "sum":
            total = F.coalesce(F.col(f"_carry_{o}"), F.lit(0)) + F.col(f"_in_{o}")
        else:
            total = F.greatest(F.col(f"_carry_{o}"), F.col(f"_in_{o}"))
        df = df.withColumn(o, total).drop(f"_in_{o}", f"_carry_{o}")
    return df


def previous_value(df: DataFrame, part_cols: list[str], order_col: str, out: str,
                   block: F.Column) -> DataFrame:
    """Add ``out``, the ``order_col`` value of the previous row within
    ``part_cols`` in ``order_col`` order (null on the first row).

    Like :func:`running_total`, the rows of a key are cut into blocks so a
    hot key is not one window partition: inside a block it is a lag, and the
    first row of a block takes the largest value of the earlier blocks.
    """
    df = df.withColumn("_block", block)
    inside = Window.partitionBy(*part_cols, "_block").orderBy(order_col)
    before = Window.partitionBy(*part_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = (df.groupBy(*part_cols, "_block").agg(F.max(order_col).alias("_last"))
             .select(*part_cols, "_block", F.max("_last").over(before).alias("_carry")))
    return (df.withColumn("_lag", F.lag(order_col).over(inside))
            .join(carry, [*part_cols, "_block"])
            .withColumn(out, F.coalesce(F.col("_lag"), F.col("_carry")))
            .drop("_block", "_lag", "_carry"))


def quantiles(df: DataFrame, key: str, value: str, percents: dict[str, int], block: F.Column) -> DataFrame:
    """Exact nearest-rank quantiles of ``value`` for every ``key``.

    ``percents`` names each result column and its percentage.  Equal values are counted
    first and ranked with :func:`running_total`, so a key with most of the rows
    is spread over its blocks.
    """
    counts = materialize(df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")), "quantiles")
    ranked = running_total(counts, [key], [value], {"_upto": "_n"}, block)
    return ranked.join(counts.groupBy(key).agg(F.sum("_n").alias("_all")), key).groupBy(key).agg(
        *[F.min(F.when(100 * F.col("_upto") >= p * F.col("_all"), F.col(value))).alias(out) for out, p in percents.items()])
