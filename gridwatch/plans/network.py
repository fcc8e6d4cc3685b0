"""The asset network and the fault groups found on it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.config import EARTH_RADIUS_M, MIN_GROUP_SIZE
from gridwatch.operators import groups as G
from gridwatch.operators import neighbors as N
from gridwatch.operators.graph import connected_components, nearest_sources
from gridwatch.operators.streets import build_streets, street_key
from gridwatch.plans.common import table
from gridwatch.session import materialize


def _topology(spark, data_dir):
    reg = table(spark, data_dir, "asset_registry")
    streets = build_streets(reg)
    return reg, streets, N.street_neighbors(reg, streets), N.global_neighbors(reg, streets)


def network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both neighbour tables as one undirected edge list."""
    _, _, local, glob = _topology(spark, data_dir)
    return G.network_edges(local, glob)


def _faulty(spark, data_dir) -> DataFrame:
    return G.faulty_assets(table(spark, data_dir, "fault_registry"))


def fault_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network edges with an open fault of the same key at both ends."""
    return G.fault_edges(network_edges(spark, data_dir), _faulty(spark, data_dir))


def fault_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every faulty asset per error key over the fault edges."""
    faulty = _faulty(spark, data_dir)
    return G.fault_components(faulty, G.fault_edges(network_edges(spark, data_dir), faulty))


def open_fault_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of three or more adjacent assets sharing an open fault key."""
    return G.groups_from_components(fault_components(spark, data_dir), table(spark, data_dir, "fault_registry"))


def open_fault_groups_street_scope(spark: SparkSession, data_dir: str,
                                   min_size: int = MIN_GROUP_SIZE) -> DataFrame:
    """Fault groups when each street's own graph is used alone."""
    _, _, local, glob = _topology(spark, data_dir)
    pairs = G.street_edges(local, glob)
    faulty = _faulty(spark, data_dir)
    fe = (pairs.join(faulty.withColumnRenamed("asset_id", "src"), "src")
          .join(faulty.withColumnRenamed("asset_id", "dst"), ["error_key", "dst"], "left_semi"))
    labels = connected_components(fe, ["street_id", "error_key"])
    groups = (labels.groupBy("street_id", "error_key", "component")
              .agg(F.count(F.lit(1)).alias("n_assets"), F.sort_array(F.collect_list("node")).alias("asset_ids"))
              .filter(F.col("n_assets") >= min_size))
    return groups.select("street_id", "error_key", F.col("component").alias("min_asset_id"), "n_assets", "asset_ids")


def street_fault_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets where open faults of one key exceed 30% of the neighbour rows."""
    _, streets, local, _ = _topology(spark, data_dir)
    return G.street_alerts(local, streets, table(spark, data_dir, "fault_registry"))


def network_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected islands of the whole network with their asset and edge counts."""
    edges = materialize(network_edges(spark, data_dir), "network")
    labels = connected_components(edges, [])
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_assets"))
    n_edges = (edges.join(labels.select(F.col("node").alias("src"), "component"), "src")
               .groupBy("component").agg(F.count(F.lit(1)).alias("n_edges")))
    return sizes.join(n_edges, "component").select(F.col("component").alias("island_id"), "n_assets", "n_edges")


def hops_to_fault_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hops from every network asset to the nearest open-group member."""
    edges, faulty = materialize(network_edges(spark, data_dir), "network"), _faulty(spark, data_dir)
    members = (G.fault_components(faulty, G.fault_edges(edges, faulty)).filter(F.col("component_size") >= MIN_GROUP_SIZE)
               .select(F.col("asset_id").alias("node")).distinct())
    found = nearest_sources(edges.select("src", "dst"), members)
    in_net = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    return found.join(in_net, "node", "left_semi").select(
        F.col("node").alias("asset_id"), F.col("hops").cast("int"), F.col("nearest_source").alias("nearest_member_id"))


def _max_pair_m(pdf: pd.DataFrame) -> pd.DataFrame:
    lat = pdf["latitude"].to_numpy(dtype=float)
    lon = pdf["longitude"].to_numpy(dtype=float)
    cos_lat = np.cos(np.radians(lat))
    best = 0.0
    # Row blocks keep memory linear in the group size.
    for start in range(0, len(lat), 512):
        la, lo, cl = lat[start:start + 512, None], lon[start:start + 512, None], cos_lat[start:start + 512, None]
        h = (np.sin(np.radians(lat[None, :] - la) / 2) ** 2
             + cl * cos_lat[None, :] * np.sin(np.radians(lon[None, :] - lo) / 2) ** 2)
        d = 2 * EARTH_RADIUS_M * np.arctan2(np.sqrt(h), np.sqrt(1 - h))
        best = max(best, float(d.max()))
    return pd.DataFrame({"error_key": [pdf["error_key"].iloc[0]], "min_asset_id": [pdf["min_asset_id"].iloc[0]],
                         "max_pair_m": [best]})


def group_spatial_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box, largest member distance and streets of each open group."""
    reg = table(spark, data_dir, "asset_registry")
    groups = open_fault_groups(spark, data_dir)
    members = (groups.select("error_key", "min_asset_id", F.explode("asset_ids").alias("id"))
               .join(reg.select("id", "latitude", "longitude", "street_name"), "id"))
    boxes = members.groupBy("error_key", "min_asset_id").agg(
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
        F.count_distinct(F.when(F.col("street_name") != "", street_key("street_name"))).alias("n_streets"))
    spans = members.select("error_key", "min_asset_id", "latitude", "longitude") \
        .groupBy("error_key", "min_asset_id").applyInPandas(
            _max_pair_m, "error_key string, min_asset_id long, max_pair_m double")
    return boxes.join(spans, ["error_key", "min_asset_id"]).select(
        "error_key", "min_asset_id", "min_latitude", "max_latitude", "min_longitude", "max_longitude",
        "max_pair_m", "n_streets")


def group_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open fault groups per error key and size, with their fault counts."""
    return open_fault_groups(spark, data_dir).groupBy("error_key", "n_assets").agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum(F.size("fault_ids")).cast("bigint").alias("n_faults"))
