"""Jobs over the raw change feeds: validation, rejects and feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwatch.functions import parsing as P
from gridwatch.functions.timeutil import seconds_between
from gridwatch.plans.common import asset_records, fault_records, store_table, table
from gridwatch.sources import feeds


def _stored_messages(spark: SparkSession, data_dir: str, feed: str, folder: str | None) -> DataFrame:
    """Check every message of a feed once and store the outcome as one table."""
    check = {"asset": feeds.check_asset_feed, "fault": feeds.check_fault_feed}[feed]
    return store_table(check(table(spark, data_dir, f"{feed}_feed")), f"{feed}_messages", folder)


def asset_feed_parse(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Typed asset change records of the messages that pass validation.

    All messages are stored as ``asset_messages`` in ``folder``, rejects with the rule they break.
    """
    return feeds.accepted(_stored_messages(spark, data_dir, "asset", folder))


def asset_feed_rejects(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Asset messages that fail validation, with the first rule broken; stored like the accepted ones."""
    return feeds.rejected(_stored_messages(spark, data_dir, "asset", folder))


def fault_feed_parse(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Typed fault change records of the messages that pass validation.

    All messages are stored as ``fault_messages`` in ``folder``, rejects with the rule they break.
    """
    return feeds.accepted(_stored_messages(spark, data_dir, "fault", folder))


def fault_feed_rejects(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fault messages that fail validation, with the first rule broken; stored like the accepted ones."""
    return feeds.rejected(_stored_messages(spark, data_dir, "fault", folder))


def _feed_counts(feed: DataFrame, name: str) -> DataFrame:
    return feed.agg(
        F.lit(name).alias("feed"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("seq").alias("n_seq"),
        F.count_distinct("value").alias("_n_values"))


def duplicate_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-deliveries (same seq) and producer retries (same text, new seq) per feed."""
    both = _feed_counts(table(spark, data_dir, "asset_feed"), "asset").unionByName(
        _feed_counts(table(spark, data_dir, "fault_feed"), "fault"))
    return both.select("feed", "n_rows", "n_seq",
                       (F.col("n_rows") - F.col("n_seq")).alias("n_redelivered"),
                       (F.col("n_seq") - F.col("_n_values")).alias("n_retries"))


def late_fault_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault messages describing an older state than an earlier-arrived one."""
    rec = fault_records(spark, data_dir).select(
        "seq", F.col("id").alias("fault_id"),
        F.coalesce("closed_on", "first_reported_on").alias("event_time"))
    w = Window.partitionBy("fault_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rec = rec.withColumn("max_earlier_event_time", F.max("event_time").over(w))
    late = rec.filter(F.col("max_earlier_event_time") > F.col("event_time"))
    return late.select("seq", "fault_id", "event_time", "max_earlier_event_time",
                       F.floor(seconds_between(F.col("event_time"), F.col("max_earlier_event_time")))
                       .cast("bigint").alias("lag_seconds"))


def late_asset_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset messages whose last_modified_on is older than an earlier message's."""
    rec = asset_records(spark, data_dir).select("seq", "id", "last_modified_on")
    by_id = Window.partitionBy("id")
    w = by_id.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rec = (rec.withColumn("max_earlier_modified", F.max("last_modified_on").over(w))
           .withColumn("_last_seq", F.max("seq").over(by_id)))
    late = rec.filter(F.col("last_modified_on").isNotNull()
                      & (F.col("max_earlier_modified") > F.col("last_modified_on")))
    return late.select("seq", "id", "last_modified_on", "max_earlier_modified",
                       (F.col("seq") == F.col("_last_seq")).alias("overwrites_newer"))


def fault_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid fault messages per reporting source, error key and severity."""
    rec = fault_records(spark, data_dir, keep=("value",))
    parts = P.fields(F.col("value"))
    return (rec.select(P.field(parts, 7).alias("source"), "error_key",
                       P.field(parts, 6).alias("severity"), "id")
            .groupBy("source", "error_key", "severity")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count_distinct("id").alias("n_faults")))


def approx_top_fault_assets(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` assets with the most valid fault messages.

    Counting per asset is a partial aggregate whose output has one row per
    asset, so the count is exact at no extra cost; the top ``k`` is a
    distributed ordered limit.
    """
    counts = (fault_records(spark, data_dir).groupBy("asset_id")
              .agg(F.count(F.lit(1)).alias("n_messages_approx")))
    return counts.orderBy(F.col("n_messages_approx").desc(), F.col("asset_id")).limit(k)
