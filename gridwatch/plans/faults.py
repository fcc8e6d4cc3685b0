"""Fault analytics over the current faults table and the fault feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwatch.functions.timeutil import ceil_hour, epoch_micros, hours_between
from gridwatch.operators.cdc import upsert
from gridwatch.operators.numbering import previous_value, quantiles, running_total
from gridwatch.operators.streets import attach_street, build_streets
from gridwatch.plans.common import asset_records, fault_records, store_table, table, upserted_faults
from gridwatch.plans.state import label_fault_changes
from gridwatch.session import materialize

# Period covered by the change feeds, for hourly backlog snapshots.
FEED_PERIOD_START = "2026-01-01 00:00:00"
FEED_PERIOD_END = "2026-07-01 00:00:00"


def _open(faults: DataFrame) -> DataFrame:
    return faults.filter(F.col("closed_on").isNull())


def open_faults_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open fault count, distinct assets and oldest open report per error key."""
    return open_faults_summary(upserted_faults(spark, data_dir))


def open_faults_summary(faults: DataFrame) -> DataFrame:
    return (_open(faults).filter(F.col("error_key").isNotNull()).groupBy("error_key")
            .agg(F.count(F.lit(1)).alias("n_open"), F.count_distinct("asset_id").alias("n_assets"),
                 F.min("first_reported_on").alias("oldest_open")))


def _repair_times(faults: DataFrame) -> DataFrame:
    return (faults.filter(F.col("closed_on").isNotNull())
            .select(F.col("id").alias("fault_id"), "error_key", "asset_id",
                    hours_between(F.col("first_reported_on"), F.col("closed_on")).alias("repair_hours")))


def fault_repair_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair hours of every closed fault, negative values kept."""
    return _repair_times(upserted_faults(spark, data_dir))


def _valid_repairs(spark, data_dir) -> DataFrame:
    return (_repair_times(upserted_faults(spark, data_dir))
            .filter(F.col("error_key").isNotNull() & (F.col("repair_hours") >= 0)))


def repair_time_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair statistics per error key; quantiles by nearest rank."""
    repairs = materialize(_valid_repairs(spark, data_dir).select("error_key", "repair_hours"), "repair-times")
    by_rank = quantiles(repairs, "error_key", "repair_hours", {"median_hours": 50, "p90_hours": 90}, F.floor("repair_hours"))
    return (repairs.groupBy("error_key").agg(
        F.count(F.lit(1)).alias("n_closed"), F.avg("repair_hours").alias("mean_hours"), F.max("repair_hours").alias("max_hours"))
        .join(by_rank, "error_key").select("error_key", "n_closed", "mean_hours", "median_hours", "p90_hours", "max_hours"))


def approx_repair_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 repair hours per key (rank error about 1/accuracy)."""
    q = F.percentile_approx("repair_hours", [0.5, 0.9, 0.99], accuracy)
    return (_valid_repairs(spark, data_dir).groupBy("error_key")
            .agg(F.count(F.lit(1)).alias("n_closed"), q.alias("_q"))
            .select("error_key", "n_closed", F.col("_q")[0].alias("p50_hours"),
                    F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours")))


def daily_fault_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults first reported per calendar day and error key."""
    f = upserted_faults(spark, data_dir).filter(F.col("error_key").isNotNull())
    return (f.groupBy(F.to_date("first_reported_on").alias("day"), "error_key")
            .agg(F.count(F.lit(1)).alias("n_faults"), F.count_distinct("asset_id").alias("n_assets"),
                 F.sum(F.col("closed_on").isNull().cast("long")).alias("n_still_open")))


def approx_daily_faulty_assets(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct assets with a new fault per day and key."""
    f = upserted_faults(spark, data_dir).filter(F.col("error_key").isNotNull())
    return (f.groupBy(F.to_date("first_reported_on").alias("day"), "error_key")
            .agg(F.approx_count_distinct("asset_id", rsd).alias("n_assets_approx")))


def open_fault_backlog_hourly(spark: SparkSession, data_dir: str,
                              start: str = FEED_PERIOD_START, end: str = FEED_PERIOD_END) -> DataFrame:
    """Open faults per error key at every whole hour of the period.

    Each fault contributes +1 at the first hour at or after its report and -1
    at the first hour at or after its close; a running sum per key over the
    hours that carry a change, spread over the hours up to the next change,
    gives the backlog without expanding every fault over its open hours.
    """
    t0 = F.lit(start).cast("timestamp_ntz")
    t1 = F.lit(end).cast("timestamp_ntz")
    f = upserted_faults(spark, data_dir).filter(F.col("error_key").isNotNull())
    opens = F.greatest(ceil_hour(F.col("first_reported_on")), t0)
    closes = ceil_hour(F.col("closed_on"))
    f = f.select("error_key", opens.alias("s"), closes.alias("e"))
    f = f.filter((F.col("s") <= t1) & (F.col("e").isNull() | (F.col("e") > F.col("s"))))
    deltas = (f.select("error_key", F.col("s").alias("hour"), F.lit(1).alias("d"))
              .unionByName(f.filter(F.col("e").isNotNull() & (F.col("e") <= t1))
                           .select("error_key", F.col("e").alias("hour"), F.lit(-1).alias("d")))
              .groupBy("error_key", "hour").agg(F.sum("d").alias("d")))
    w = Window.partitionBy("error_key").orderBy("hour")
    level = (deltas.withColumn("n_open", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_next", F.lead("hour").over(w)))
    last = F.coalesce(F.col("_next") - F.expr("INTERVAL 1 HOUR"), t1)
    spans = level.filter(F.col("n_open") > 0).select(
        "error_key", "n_open", F.explode(F.sequence("hour", last, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return spans.select("hour", "error_key", F.col("n_open").cast("bigint").alias("n_open"))


def chattering_assets(spark: SparkSession, data_dir: str, window_hours: int = 24,
                      threshold: int = 10) -> DataFrame:
    """Assets whose faults peak at ``threshold`` or more within ``window_hours``.

    A window starting at a fault of day D only reaches faults of D and D+1
    (for windows up to a day), so each fault is counted inside its own day
    bucket and, as look-ahead, the previous day's bucket.  A chattering
    asset is spread over its days instead of one window partition.
    """
    if window_hours > 24:
        raise ValueError("window_hours above 24 is not supported")
    f = upserted_faults(spark, data_dir).filter(F.col("asset_id").isNotNull()) \
        .select("asset_id", "first_reported_on", epoch_micros(F.col("first_reported_on")).alias("t"))
    day = F.to_date("first_reported_on")
    starts = f.withColumn("bucket", day).withColumn("is_start", F.lit(True))
    ahead = f.withColumn("bucket", F.date_sub(day, 1)).withColumn("is_start", F.lit(False))
    width = window_hours * 3_600_000_000 - 1
    w = Window.partitionBy("asset_id", "bucket").orderBy("t").rangeBetween(0, width)
    counted = (starts.unionByName(ahead).withColumn("n", F.count(F.lit(1)).over(w))
               .filter("is_start"))
    per_asset = counted.groupBy("asset_id").agg(
        F.max("n").alias("peak"),
        F.min_by("first_reported_on", F.struct(-F.col("n"), F.col("t"))).alias("peak_start"),
        F.count(F.lit(1)).alias("n_faults"))
    return per_asset.filter(F.col("peak") >= threshold).select(
        "asset_id", F.col("peak").cast("bigint"), "peak_start", "n_faults")


def asset_fault_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: faults, open faults, repaired hours and last report."""
    assets = (table(spark, data_dir, "asset_registry").select(F.col("id").alias("asset_id"))
              .union(asset_records(spark, data_dir).select("id")).distinct())
    f = upserted_faults(spark, data_dir).filter(F.col("asset_id").isNotNull())
    closed = F.col("closed_on").isNotNull()
    per = f.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_faults"),
        F.sum((~closed).cast("long")).alias("n_open"),
        F.sum(F.when(closed, hours_between(F.col("first_reported_on"), F.col("closed_on")))).alias("repaired_hours"),
        F.max("first_reported_on").alias("last_reported_on"))
    return (assets.join(per, "asset_id", "left").select(
        "asset_id", F.coalesce("n_faults", F.lit(0)).cast("bigint").alias("n_faults"),
        F.coalesce("n_open", F.lit(0)).cast("bigint").alias("n_open"),
        F.coalesce("repaired_hours", F.lit(0.0)).alias("repaired_hours"), "last_reported_on"))


def fault_hotspot_grid(spark: SparkSession, data_dir: str, cell_deg: float = 0.01) -> DataFrame:
    """Open registry faults per map cell of ``cell_deg`` degrees."""
    assets = table(spark, data_dir, "asset_registry").select(
        F.col("id").alias("asset_id"),
        F.floor(F.col("latitude") / F.lit(cell_deg)).cast("bigint").alias("cell_lat"),
        F.floor(F.col("longitude") / F.lit(cell_deg)).cast("bigint").alias("cell_lon"))
    f = _open(table(spark, data_dir, "fault_registry")).join(assets, "asset_id")
    return f.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("n_open"), F.count_distinct("asset_id").alias("n_assets"),
        F.count_distinct("error_key").alias("n_keys"))


def fault_reopen_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of faults per current error key that reopened after a close."""
    kinds = label_fault_changes(fault_records(spark, data_dir), table(spark, data_dir, "fault_registry"))
    per_fault = kinds.groupBy("id").agg(
        F.max((F.col("kind") == "reopen").cast("int")).alias("reopened"),
        F.max(F.col("key_changed").cast("int")).alias("rekeyed"))
    keys = upserted_faults(spark, data_dir).select("id", "error_key").filter(F.col("error_key").isNotNull())
    return (per_fault.join(keys, "id").groupBy("error_key").agg(
        F.count(F.lit(1)).alias("n_faults"), F.sum("reopened").cast("bigint").alias("n_reopened"),
        F.sum("rekeyed").cast("bigint").alias("n_rekeyed"))
        .withColumn("reopen_share", F.col("n_reopened") / F.col("n_faults")))


def fault_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per asset, runs of faults whose reports are at most ``gap_minutes`` apart.

    A fault starts a session when the asset's previous report is more than
    the gap earlier; each fault belongs to the latest session start at or
    before it.  Both steps run on hour blocks of each asset (see
    ``previous_value`` and ``running_total``), so an asset that reports a
    large share of all faults is spread over its hours, not one task.
    """
    f = materialize(upserted_faults(spark, data_dir).filter(F.col("asset_id").isNotNull())
                    .select("asset_id", "first_reported_on", "error_key",
                            epoch_micros(F.col("first_reported_on")).alias("t")), "fault-sessions")
    hour = F.expr(f"t div {3_600_000_000}")
    # Distinct report times give a total order, so faults reported at the
    # same instant always share a session.
    times = f.select("asset_id", "t").distinct()
    times = materialize(previous_value(times, ["asset_id"], "t", "_prev", hour), "fault-sessions")
    is_start = F.col("_prev").isNull() | (F.col("t") - F.col("_prev") > F.lit(gap_minutes * 60_000_000))
    times = times.withColumn("_start_t", F.when(is_start, F.col("t")))
    times = running_total(times, ["asset_id"], ["t"], {"_session": "_start_t"}, hour, how="max")
    sess = f.join(times.select("asset_id", "t", "_session"), ["asset_id", "t"])
    return sess.groupBy("asset_id", "_session").agg(
        F.min("first_reported_on").alias("session_start"), F.max("first_reported_on").alias("session_end"),
        F.count(F.lit(1)).alias("n_faults"), F.count_distinct("error_key").alias("n_keys")).drop("_session")


def fault_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact error keys sharing a trimmed upper-case form with another key."""
    per_key = (upserted_faults(spark, data_dir).filter(F.col("error_key").isNotNull())
               .groupBy("error_key").agg(F.count(F.lit(1)).alias("n_faults"))
               .withColumn("canonical_key", F.upper(F.trim(F.col("error_key")))))
    shared = per_key.groupBy("canonical_key").count().filter(F.col("count") > 1)
    return per_key.join(shared.select("canonical_key"), "canonical_key").select(
        "error_key", "canonical_key", "n_faults")


def faults_on_deleted_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open faults whose asset is deleted in the current asset table."""
    state = table(spark, data_dir, "asset_registry").select("id", "is_deleted", "last_modified_on")
    deleted = (upsert(state, asset_records(spark, data_dir), "id").filter(F.col("is_deleted"))
               .select(F.col("id").alias("asset_id"), F.col("last_modified_on").alias("deleted_since")))
    f = _open(upserted_faults(spark, data_dir))
    return f.join(deleted, "asset_id").select(F.col("id").alias("fault_id"), "asset_id", "error_key",
                                                 "first_reported_on", "deleted_since")


def fault_street_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current fault with its asset's street (registry assets, deleted too)."""
    registry = table(spark, data_dir, "asset_registry")
    streets = build_streets(registry)
    assets = registry.filter(F.col("street_name") != "").select(F.col("id").alias("asset_id"), "street_name")
    located = attach_street(assets, streets).select("asset_id", "street_id", F.lower("street_name").alias("street_name"))
    f = upserted_faults(spark, data_dir)
    return f.join(located, "asset_id").select(
        F.col("id").alias("fault_id"), "asset_id", "error_key", F.col("closed_on").isNull().alias("open"),
        "street_id", "street_name")


def unresolved_fault_warnings(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One warning per valid fault change on an unknown or street-less asset, stored as ``fault_warnings``."""
    rec = fault_records(spark, data_dir).select("seq", F.col("id").alias("fault_id"), "asset_id")
    warnings = fault_warnings(rec, table(spark, data_dir, "asset_registry"))
    return store_table(warnings, "fault_warnings", folder)


def fault_warnings(rec: DataFrame, assets: DataFrame) -> DataFrame:
    a = assets.select(F.col("id").alias("asset_id"), (F.col("street_name") == "").alias("_no_street"))
    joined = rec.join(a, "asset_id", "left")
    reason = F.when(F.col("_no_street").isNull(), "unknown_asset").when(F.col("_no_street"), "no_street")
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("seq", "fault_id", "asset_id", "reason"))
