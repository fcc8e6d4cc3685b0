"""Streets and nearest-neighbour topology of the asset network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch import config as C
from gridwatch.operators import neighbors as N
from gridwatch.operators.numbering import quantiles
from gridwatch.operators.spatial import box_counts, radius_join, search_box
from gridwatch.operators.streets import build_streets, street_key
from gridwatch.plans.common import store_table, table
from gridwatch.session import materialize, work_dir


def _registry(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "asset_registry")


def streets_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street table: distinct lower-case names with ids in code-point order."""
    return build_streets(_registry(spark, data_dir))


def street_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two nearest live assets on the same street, for every live asset."""
    reg = _registry(spark, data_dir)
    return N.street_neighbors(reg, build_streets(reg))


def global_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two nearest live assets within the adaptive search box, any street."""
    reg = _registry(spark, data_dir)
    return N.global_neighbors(reg, build_streets(reg))


def topology_bootstrap(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Both neighbour tables from the stored assets, tagged by scope 'street' / 'global'.

    Stored in ``folder`` as ``streets``, ``street_neighbors`` and ``global_neighbors``.
    """
    reg = _registry(spark, data_dir)
    folder = folder or work_dir(spark, "topology")
    streets = store_table(build_streets(reg), "streets", folder)
    return N.with_scope(store_table(N.street_neighbors(reg, streets), "street_neighbors", folder),
                        store_table(N.global_neighbors(reg, streets), "global_neighbors", folder))


def asset_search_boxes(spark: SparkSession, data_dir: str, radius_m: float = C.SEARCH_RADIUS_M) -> DataFrame:
    """Search box bounds of every live asset for a half-width in metres."""
    lv = N.live(_registry(spark, data_dir))
    box = search_box(F.col("latitude"), F.col("longitude"), radius_m)
    return lv.select(F.col("id").alias("asset_id"), *[box[k].alias(k) for k in
                     ("min_latitude", "max_latitude", "min_longitude", "max_longitude")])


def box_asset_counts(spark: SparkSession, data_dir: str, radius_m: float = C.SEARCH_RADIUS_M) -> DataFrame:
    """Live assets inside each live asset's search box, itself included."""
    reg = _registry(spark, data_dir)
    centres = N.live(reg).select(F.col("id").alias("asset_id"), F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    return centres.join(box_counts(centres, N.candidates(reg), radius_m), ["c_lat", "c_lon"]).select("asset_id", "n_in_box")


def _adaptive(reg: DataFrame) -> DataFrame:
    streets = build_streets(reg)
    targets = N.global_targets(reg, streets)
    return N.search_radius(targets, reg).select("asset_id", F.col("n_narrow").alias("n150"), F.col("n_wide").alias("n300"), "radius_m")


def adaptive_search_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which box (150 m, 300 m or none) the global search uses per target."""
    return _adaptive(_registry(spark, data_dir))


def isolated_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global-search targets that get no neighbour row, and why."""
    reg = _registry(spark, data_dir)
    streets = build_streets(reg)
    rows = N.global_neighbors(reg, streets).select("asset_id")
    missing = _adaptive(reg).join(rows, "asset_id", "left_anti")
    reason = F.when(F.col("radius_m").isNull(), "too_few_in_box").otherwise("too_few_candidates")
    return missing.select("asset_id", reason.alias("reason"), "n300")


def co_located_assets(spark: SparkSession, data_dir: str,
                      max_m: float = C.MIN_NEIGHBOR_DISTANCE_M) -> DataFrame:
    """Pairs of live assets closer than ``max_m`` metres."""
    lv = N.live(_registry(spark, data_dir)).select(
        "id", "latitude", "longitude", F.when(F.col("street_name") != "", street_key("street_name")).alias("k"))
    centres = lv.select(F.col("id").alias("asset_id_a"), F.col("latitude").alias("c_lat"),
                        F.col("longitude").alias("c_lon"), F.col("k").alias("ka"))
    points = lv.select(F.col("id").alias("asset_id_b"), F.col("latitude").alias("p_lat"),
                       F.col("longitude").alias("p_lon"), F.col("k").alias("kb"))
    pairs = radius_join(centres, points, max_m)
    pairs = pairs.filter((F.col("asset_id_a") < F.col("asset_id_b")) & (F.col("distance_m") < F.lit(max_m)))
    same = F.coalesce(F.col("ka") == F.col("kb"), F.lit(False))
    return pairs.select("asset_id_a", "asset_id_b", "distance_m", same.alias("same_street"))


def radius_nearest_neighbors(spark: SparkSession, data_dir: str,
                             radius_m: float = C.WIDE_SEARCH_RADIUS_M) -> DataFrame:
    """True two nearest live assets within ``radius_m`` (disc, not box)."""
    return N.radius_neighbors(_registry(spark, data_dir), radius_m)


def neighbor_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of global nearest-neighbour distances per city."""
    reg = _registry(spark, data_dir)
    rows = N.global_neighbors(reg, build_streets(reg))
    cities = reg.select(F.col("id").alias("asset_id"), "city_name")
    city = F.struct("city_name").alias("city")  # also joins the assets without a city
    rows = materialize(rows.join(cities, "asset_id").select(
        city, "distance_to_first_neighbor", "distance_to_second_neighbor"), "neighbor-distances")
    median = quantiles(rows, "city", "distance_to_first_neighbor", {"median_first_m": 50}, F.floor("distance_to_first_neighbor"))
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("distance_to_first_neighbor").alias("mean_first_m"),
        F.max("distance_to_second_neighbor").alias("max_second_m")).join(median, "city").select(
        "city.city_name", "n_rows", "mean_first_m", "median_first_m", "max_second_m")
