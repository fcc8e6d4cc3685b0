"""How faults affect service: dark addresses, down time, and faults that follow one another."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.config import GEOCODE_MAX_M
from gridwatch.functions.timeutil import epoch_micros
from gridwatch.operators.numbering import previous_value, running_total
from gridwatch.operators.spatial import radius_join
from gridwatch.plans.common import table, upserted_assets, upserted_faults
from gridwatch.plans.network import network_edges
from gridwatch.session import materialize

_HOUR_MICROS = 3_600_000_000
_DAY = f"t div {24 * _HOUR_MICROS}"


def _live_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return upserted_assets(spark, data_dir).filter(~F.col("is_deleted"))


def dark_address_points(spark: SparkSession, data_dir: str, max_m: float = GEOCODE_MAX_M) -> DataFrame:
    """Address points without a working asset within ``max_m`` metres, and since when."""
    down = (upserted_faults(spark, data_dir).filter(F.col("closed_on").isNull() & F.col("asset_id").isNotNull())
            .groupBy("asset_id").agg(F.min("first_reported_on").alias("since"), F.lit(True).alias("faulty")))
    assets = (_live_assets(spark, data_dir).select(F.col("id").alias("asset_id"), F.col("latitude").alias("p_lat"),
                                                   F.col("longitude").alias("p_lon"))
              .join(down, "asset_id", "left"))
    points = table(spark, data_dir, "gazetteer")
    near = (radius_join(points.select("point_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon")), assets, max_m)
            .groupBy("point_id").agg(F.count("*").alias("n_assets"), F.count("faulty").alias("n_faulty"), F.max("since").alias("since")))
    return (points.select("point_id", "street_name").join(near, "point_id", "left")
            .filter(F.col("n_assets").isNull() | (F.col("n_assets") == F.col("n_faulty")))
            .select("point_id", "street_name", F.coalesce("n_assets", F.lit(0)).cast("bigint").alias("n_assets"),
                    F.col("since").alias("dark_since")))


def disjoint_spans(spans: DataFrame) -> DataFrame:
    """Spans (asset_id, t, until) cut so that those of an asset no longer overlap but cover the same time.

    Each latest end so far begins where the one before it stopped.  Both steps work on days of an asset,
    so that one with very many faults is not one task.
    """
    ends = materialize(running_total(spans.distinct(), ["asset_id"], ["t", "until"], {"stop": "until"}, F.expr(_DAY), how="max")
                       .groupBy("asset_id", "stop").agg(F.min("t").alias("t")), "down-time")
    ends = previous_value(ends, ["asset_id"], "stop", "before", F.expr(f"stop div {24 * _HOUR_MICROS}"))
    return ends.select("asset_id", F.greatest("t", "before").alias("t"), F.col("stop").alias("until"))


def monthly_downtime(spark: SparkSession, data_dir: str, year: int = 2026, months: int = 6) -> DataFrame:
    """Hours and share of time that the live assets of each city were down, per month."""
    starts = [date(year + m // 12, m % 12 + 1, 1) for m in range(months + 1)]
    at = [int(datetime(d.year, d.month, 1, tzinfo=UTC).timestamp()) * 1_000_000 for d in starts]
    calendar = F.array(*[F.struct(F.lit(d).alias("month"), F.lit(a).alias("begin"), F.lit(b).alias("finish"))
                         for d, a, b in zip(starts, at, at[1:])])
    assets = materialize(_live_assets(spark, data_dir).select(F.col("id").alias("asset_id"), "country_name", "city_name"), "live-assets")
    t, closed = epoch_micros(F.col("first_reported_on")), epoch_micros(F.col("closed_on"))
    spans = (upserted_faults(spark, data_dir).filter(F.col("closed_on").isNull() | (F.col("closed_on") > F.col("first_reported_on")))
             .select("asset_id", F.greatest(t, F.lit(at[0])).alias("t"), F.least(F.coalesce(closed, F.lit(at[-1])), F.lit(at[-1])).alias("until"))
             .filter(F.col("asset_id").isNotNull() & (F.col("until") > F.col("t"))))
    touched = F.filter(calendar, lambda m: (m["begin"] < F.col("until")) & (m["finish"] > F.col("t")))
    down = (disjoint_spans(spans).join(assets, "asset_id")
            .select("country_name", "city_name", "t", "until", F.explode(touched).alias("m"))
            .groupBy("country_name", "city_name", "m.month")
            .agg(F.sum(F.least("until", "m.finish") - F.greatest("t", "m.begin")).alias("down")))
    cities = (assets.groupBy("country_name", "city_name").agg(F.count("*").alias("n_assets"))
              .withColumn("m", F.explode(calendar)).select("*", "m.month"))
    hours = F.coalesce("down", F.lit(0)) / F.lit(float(_HOUR_MICROS))
    return (cities.join(down, ["country_name", "city_name", "month"], "left")
            .select("month", "country_name", "city_name", "n_assets", hours.alias("down_hours"),
                    (hours / (F.col("n_assets") * ((F.col("m.finish") - F.col("m.begin")) / F.lit(float(_HOUR_MICROS))))).alias("down_share")))


def fault_followups(spark: SparkSession, data_dir: str, within_hours: int = 24) -> DataFrame:
    """How often a fault of one key follows one of another key on the same asset or a neighbour.

    For each fault and each key seen at that place in time, only the latest earlier report matters, so
    no pairs of faults are formed.
    """
    faults = materialize(upserted_faults(spark, data_dir).filter(F.col("error_key").isNotNull() & F.col("asset_id").isNotNull())
                         .select("id", "asset_id", "error_key", epoch_micros(F.col("first_reported_on")).alias("t")), "followups")
    edges = materialize(network_edges(spark, data_dir).select("src", "dst"), "network")
    beside = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    reports = faults.select("asset_id", F.col("error_key").alias("first_key"), "t").distinct()
    nearby = reports.withColumnRenamed("asset_id", "src").join(beside, "src").select(F.col("dst").alias("asset_id"), "first_key", "t")
    earlier = materialize(reports.withColumn("place", F.lit("same"))
                          .unionByName(nearby.distinct().withColumn("place", F.lit("neighbor"))), "followups")
    place = ["place", "asset_id", "first_key"]
    # A report matters on its own day and as many days after it as the time span reaches.
    days = F.sequence(F.expr(_DAY), F.expr(_DAY) + F.lit(-(-within_hours // 24)))
    recent = earlier.select(*place, F.explode(days).alias("day")).distinct()
    asked = faults.withColumnRenamed("error_key", "next_key").withColumn("day", F.expr(_DAY)).join(recent, ["asset_id", "day"]).drop("day")
    # At one instant faults come before reports, so that they see only what is strictly earlier.
    both = materialize(asked.unionByName(earlier.withColumn("reported", F.col("t")), allowMissingColumns=True), "followups")
    both = running_total(both, place, ["t", F.col("reported").isNotNull()], {"latest": "reported"}, F.expr(_DAY), how="max")
    per_key = faults.groupBy(F.col("error_key").alias("next_key")).agg(F.count("*").alias("n"))
    return (both.filter(F.col("id").isNotNull() & (F.col("t") - F.col("latest") <= within_hours * _HOUR_MICROS))
            .groupBy("place", "first_key", "next_key").agg(F.count("*").alias("n_followups")).join(per_key, "next_key")
            .select("place", "first_key", "next_key", "n_followups", (F.col("n_followups") / F.col("n")).alias("share")))
