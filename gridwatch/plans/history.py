"""Past states: versions of assets, what fault messages met, and groups day by day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwatch.config import MIN_GROUP_SIZE, MOVE_EPSILON_DEG
from gridwatch.functions.timeutil import epoch_micros
from gridwatch.operators.geocode import nearest_address
from gridwatch.operators.graph import connected_components
from gridwatch.operators.numbering import running_total
from gridwatch.plans.common import asset_records, fault_records, store_table, table
from gridwatch.plans.faults import FEED_PERIOD_END, FEED_PERIOD_START
from gridwatch.plans.network import network_edges
from gridwatch.session import materialize

_DAY_MICROS = 86_400_000_000

# Daily groups are searched in blocks of this many days, and about this many edges at a time in a task.
DAYS_PER_BLOCK = 16
EDGES_PER_TASK = 50_000


def asset_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image of every asset with its street in lower case.

    The stored row has seq -1 and no arrival time, so it comes before all feed records.
    """
    records = materialize(asset_records(spark, data_dir, keep=("arrived_at",)).select(
        "seq", "id", "latitude", "longitude", "is_deleted", "arrived_at"), "asset-records")
    streets = nearest_address(records.select("seq", "latitude", "longitude"), table(spark, data_dir, "gazetteer"), key="seq")
    stored = table(spark, data_dir, "asset_registry").select(
        F.lit(-1).cast("bigint").alias("seq"), "id", "latitude", "longitude", "is_deleted",
        F.lit(None).cast("timestamp_ntz").alias("arrived_at"), F.lower("street_name").alias("street_name"))
    changed = records.join(streets.select("seq", F.lower("street_name").alias("street_name")), "seq")
    return materialize(stored.unionByName(changed), "asset-images")


def asset_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Versions of every asset: a new one opens when it moves, changes street or is (un)deleted.

    The history is stored as table ``asset_history`` in ``folder``.
    """
    in_order = Window.partitionBy("id").orderBy("seq")
    seen = ["latitude", "longitude", "is_deleted", "street_name"]
    images = asset_images(spark, data_dir).withColumn("before", F.lag(F.struct(*seen)).over(in_order))
    moved = [F.abs(F.col(c) - F.col(f"before.{c}")) >= F.lit(MOVE_EPSILON_DEG) for c in seen[:2]]
    other = [~F.col(c).eqNullSafe(F.col(f"before.{c}")) for c in seen[2:]]
    opening = images.filter(F.col("before").isNull() | moved[0] | moved[1] | other[0] | other[1])
    versions = opening.select(
        F.col("id").alias("asset_id"), F.row_number().over(in_order).alias("version"), *seen,
        F.when(F.col("seq") >= 0, F.col("seq")).alias("from_seq"), F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(in_order).alias("valid_to"))
    return store_table(versions, "asset_history", folder)


def fault_street_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state and street of each fault message's asset when the message arrived, and its street now.

    Images and messages of an asset run through one order of time; each message takes the
    highest seq so far.  Days are blocks, so an asset with very many messages is not one task.
    """
    images = asset_images(spark, data_dir)
    known = images.select(F.col("id").alias("asset_id"), F.coalesce(epoch_micros(F.col("arrived_at")), F.lit(0)).alias("t"),
                          F.struct("seq", "is_deleted", "street_name").alias("image"))
    messages = fault_records(spark, data_dir, keep=("arrived_at",)).select(
        "asset_id", epoch_micros(F.col("arrived_at")).alias("t"), F.struct("seq", F.col("id").alias("fault_id")).alias("message"))
    both = materialize(known.unionByName(messages, allowMissingColumns=True), "fault-street")
    both = running_total(both, ["asset_id"], ["t", F.col("message").isNotNull()], {"latest": "image"},
                         F.expr(f"t div {_DAY_MICROS}"), how="max")
    now = images.groupBy(F.col("id").alias("asset_id")).agg(F.max_by("street_name", "seq").alias("street_now"))
    state = (F.when(F.col("latest").isNull(), "unknown").when(F.col("latest.is_deleted"), "deleted").otherwise("live"))
    return (both.filter(F.col("message").isNotNull()).join(now, "asset_id", "left")
            .select("message.seq", "message.fault_id", "asset_id", state.alias("asset_state"),
                    F.coalesce("latest.street_name", F.lit("")).alias("street_name"),
                    F.coalesce("street_now", F.lit("")).alias("street_now")))


def _group_sizes_by_day(pieces: pd.DataFrame) -> pd.DataFrame:
    """Sizes of the groups on each day of whole pieces of the network: error_key, day_number, n_assets."""
    graph = pieces.groupby(["error_key", "block"], sort=False).ngroup()
    ends = pd.concat([pd.DataFrame({"graph": graph, "asset": pieces[c]}) for c in ("src", "dst")])
    src, dst = ends.groupby(["graph", "asset"], sort=False).ngroup().to_numpy().reshape(2, -1)
    found = []
    for day in range(DAYS_PER_BLOCK):
        today = (pieces["days"].to_numpy() >> day & 1).astype(bool)
        u, v, label = src[today], dst[today], np.arange(len(ends))
        while (label[u] != label[v]).any():
            low = np.minimum(label[u], label[v])
            np.minimum.at(label, u, low)
            np.minimum.at(label, v, low)
            label = label[label]
        rows = pieces.loc[today, ["error_key", "block"]].assign(group=label[u])
        members = np.bincount(label[np.unique(np.concatenate([u, v]))], minlength=len(ends))
        rows = rows.drop_duplicates("group")
        found.append(pd.DataFrame({"error_key": rows["error_key"], "day_number": rows["block"] * DAYS_PER_BLOCK + day,
                                   "n_assets": members[rows["group"]]}))
    return pd.concat(found)


def daily_open_groups(spark: SparkSession, data_dir: str, start: str = FEED_PERIOD_START,
                      end: str = FEED_PERIOD_END) -> DataFrame:
    """Open fault groups at each midnight from ``start`` to ``end``, as known by then.

    A fault image counts from the midnight after it arrived until a later one (by seq) has arrived.  The days
    are taken in blocks: an asset has one row per key and block, with a bit for every day on which it was faulty.
    Assets connected at any time in a block form a piece, and the groups of each day are found inside the pieces.
    """
    first, last = F.lit(start[:10]).cast("date"), F.lit(end[:10]).cast("date")
    columns = ["id", "seq", "error_key", "asset_id", "closed_on", "day"]
    stored = table(spark, data_dir, "fault_registry").withColumns({"seq": F.lit(-1).cast("bigint"), "day": first})
    arrived = fault_records(spark, data_dir, keep=("arrived_at",)).withColumn("day", F.date_add(F.to_date("arrived_at"), 1))
    later = Window.partitionBy("id").orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    images = stored.select(columns).unionByName(arrived.select(columns)).withColumn("until", F.min("day").over(later))
    opened = (images.filter(F.col("closed_on").isNull() & F.col("error_key").isNotNull() & F.col("asset_id").isNotNull())
              .select("error_key", "asset_id", F.date_diff(F.greatest("day", first), first).alias("a"),
                      F.date_diff(F.least(last, F.date_sub(F.col("until"), 1)), first).alias("b")).filter("a <= b"))
    n = DAYS_PER_BLOCK
    blocks = opened.withColumn("block", F.explode(F.sequence(F.expr(f"a div {n}"), F.expr(f"b div {n}"))))
    # Bits a to b of the block: all below b + 1 without all below a.
    days = F.expr(f"shiftleft(1L, int(least(b - block * {n} + 1, {n}))) - shiftleft(1L, int(greatest(a - block * {n}, 0)))")
    faulty = materialize(blocks.groupBy("error_key", "block", "asset_id").agg(F.bit_or(days).alias("days")), "daily-faults")
    edges = materialize(network_edges(spark, data_dir).select("src", "dst"), "network")
    at_src, at_dst = (faulty.select("error_key", "block", F.col("asset_id").alias(c), F.col("days").alias(f"{c}_days")) for c in ("src", "dst"))
    linked = (edges.join(at_src, "src").join(at_dst, ["error_key", "block", "dst"])
              .select("error_key", "block", "src", "dst", F.col("src_days").bitwiseAND(F.col("dst_days")).alias("days")))
    linked = materialize(linked.filter("days != 0"), "daily-fault-edges")
    pieces = connected_components(linked, ["error_key", "block"]).withColumnRenamed("node", "src")
    n_tasks = linked.count() // EDGES_PER_TASK + 1
    found = (linked.join(pieces, ["error_key", "block", "src"])
             .groupBy(F.pmod(F.xxhash64("error_key", "block", "component"), F.lit(n_tasks)).alias("part"))
             .applyInPandas(_group_sizes_by_day, "error_key string, day_number long, n_assets long"))
    return (found.filter(F.col("n_assets") >= MIN_GROUP_SIZE)
            .groupBy(F.date_add(first, F.col("day_number").cast("int")).alias("day"), "error_key")
            .agg(F.count("*").alias("n_groups"), F.sum("n_assets").alias("n_assets"), F.max("n_assets").alias("largest")))
