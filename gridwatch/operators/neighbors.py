"""Two-nearest-neighbour searches over live assets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwatch import config as C
from gridwatch.functions.geo import haversine_m, tie_distance
from gridwatch.operators.spatial import box_counts, box_join, radius_join, search_box
from gridwatch.operators.streets import street_key
from gridwatch.session import materialize

NEIGHBOR_COLUMNS = ["street_id", "asset_id", "latitude", "longitude",
                    "first_neighbor_id", "distance_to_first_neighbor",
                    "second_neighbor_id", "distance_to_second_neighbor"]

# The street search first looks this far around each asset and widens the
# disc by this factor for the assets it has not settled yet.
STREET_PROBE_RADIUS_M = 250.0
STREET_PROBE_GROWTH = 4.0

# Searches on all streets first look in boxes of these half-widths, in metres,
# so that an asset in a dense town meets only the few around it.
PROBES_M = (20.0, 75.0)


def live(assets: DataFrame) -> DataFrame:
    return assets.filter(~F.coalesce(F.col("is_deleted"), F.lit(False)))


def nearest_two(pairs: DataFrame, target: str = "asset_id", cand: str = "cand_id",
                dist: str = "distance_m") -> DataFrame:
    """Closest two candidates per target; ties by rounded distance, then id.

    Rows exist only when two candidates exist.  The row_number filter becomes
    a per-partition top-2 before the shuffle (WindowGroupLimit).
    """
    w = Window.partitionBy(target).orderBy(tie_distance(dist), F.col(cand))
    ranked = pairs.select(target, cand, dist).withColumn("_rank", F.row_number().over(w)) \
                  .filter(F.col("_rank") <= 2)
    first = F.col("_rank") == 1
    second = F.col("_rank") == 2
    return (ranked.groupBy(target).agg(
        F.max(F.when(first, F.col(cand))).alias("first_neighbor_id"),
        F.max(F.when(first, F.col(dist))).alias("distance_to_first_neighbor"),
        F.max(F.when(second, F.col(cand))).alias("second_neighbor_id"),
        F.max(F.when(second, F.col(dist))).alias("distance_to_second_neighbor"))
        .filter(F.col("second_neighbor_id").isNotNull()))


def _usable(pairs: DataFrame, min_m: float) -> DataFrame:
    return pairs.filter((F.col("cand_id") != F.col("asset_id")) & (F.col("distance_m") >= F.lit(min_m)))


def street_members(assets: DataFrame, streets: DataFrame, min_assets: int) -> DataFrame:
    """Live assets on streets with at least ``min_assets`` live assets:
    asset_id, latitude, longitude, street_key, street_id."""
    on_street = (live(assets).filter(F.col("street_name") != "")
                 .select(F.col("id").alias("asset_id"), "latitude", "longitude",
                         street_key("street_name").alias("street_key")))
    big = on_street.groupBy("street_key").count().filter(F.col("count") >= min_assets)
    return (on_street.join(big.select("street_key"), "street_key", "left_semi")
            .join(streets.select(F.col("street_name").alias("street_key"), "street_id"),
                  "street_key"))


def _street_reach(members: DataFrame) -> DataFrame:
    """Per street, the corners of the box holding its live assets."""
    return members.groupBy("street_key").agg(
        F.min("latitude").alias("_lat0"), F.max("latitude").alias("_lat1"),
        F.min("longitude").alias("_lon0"), F.max("longitude").alias("_lon1"))


def street_neighbors(assets: DataFrame, streets: DataFrame,
                     targets: DataFrame | None = None,
                     min_assets: int = C.MIN_ASSETS_PER_SEARCH,
                     min_distance_m: float = C.MIN_NEIGHBOR_DISTANCE_M,
                     probe_m: float = STREET_PROBE_RADIUS_M,
                     growth: float = STREET_PROBE_GROWTH) -> DataFrame:
    """Two nearest live assets on the same street, at any distance.

    Exact without comparing every pair of a street.  A disc search of
    ``probe_m`` settles every asset whose second neighbour lies strictly
    inside the disc; the others are searched again with a disc ``growth``
    times wider, and so on.  An asset is also finished once its disc covers
    the box of its street's assets (away from the antipode the farthest
    point of a box is one of its corners), whether or not two usable
    neighbours were found.  On a long, sparse street each search stays
    local instead of joining the asset with the whole street.
    ``targets`` (asset_id) restricts which assets get rows.
    """
    members = materialize(street_members(assets, streets, min_assets), "street-members")
    tgt = members if targets is None else members.join(targets.select("asset_id"), "asset_id", "left_semi")
    box = _street_reach(members)
    corners = [haversine_m("c_lat", "c_lon", lat, lon)
               for lat in ("_lat0", "_lat1") for lon in ("_lon0", "_lon1")]
    wide = ((F.col("_lat1") - F.col("_lat0")) > F.lit(90.0)) | ((F.col("_lon1") - F.col("_lon0")) > F.lit(180.0))
    reach = F.when(wide, F.lit(math.pi * C.EARTH_RADIUS_M)).otherwise(F.greatest(*corners) + F.lit(1.0))
    rest = materialize(
        tgt.select("asset_id", "street_key", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
        .join(box, "street_key").select("asset_id", "street_key", "c_lat", "c_lon", reach.alias("reach_m")),
        "street-search")
    points = members.select(F.col("asset_id").alias("cand_id"), "street_key",
                            F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    found = []
    radius = probe_m
    while True:
        # One table per round: every asset still searched, with the two
        # neighbours found so far (if any) and whether it is finished.
        pairs = radius_join(rest.drop("reach_m"), points, radius, on=["street_key"])
        near = nearest_two(_usable(pairs, min_distance_m))
        finished = (F.col("reach_m") <= F.lit(radius)) | (
            F.col("distance_to_second_neighbor") < F.lit(radius - 1e-3))
        step = materialize(rest.join(near, "asset_id", "left").withColumn("_finished", F.coalesce(finished, F.lit(False))),
                           "street-search")
        found.append(step.filter(F.col("_finished") & F.col("second_neighbor_id").isNotNull())
                     .select("asset_id", "first_neighbor_id", "distance_to_first_neighbor",
                             "second_neighbor_id", "distance_to_second_neighbor"))
        rest = step.filter(~F.col("_finished")).select("asset_id", "street_key", "c_lat", "c_lon", "reach_m")
        if rest.isEmpty():
            break
        radius *= growth
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return (rows.join(tgt.select("asset_id", "street_id", "latitude", "longitude"), "asset_id")
            .select(*NEIGHBOR_COLUMNS))


def global_targets(assets: DataFrame, streets: DataFrame) -> DataFrame:
    """Live assets with a street: asset_id, latitude, longitude, street_id."""
    return (live(assets).filter(F.col("street_name") != "")
            .select(F.col("id").alias("asset_id"), "latitude", "longitude",
                    street_key("street_name").alias("street_key"))
            .join(streets.select(F.col("street_name").alias("street_key"), "street_id"), "street_key")
            .drop("street_key"))


def candidates(assets: DataFrame) -> DataFrame:
    """Live assets as search candidates: cand_id, p_lat, p_lon."""
    return live(assets).select(F.col("id").alias("cand_id"), F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))


def search_radius(targets: DataFrame, assets: DataFrame, radius_m: float = C.SEARCH_RADIUS_M,
                  wide_radius_m: float = C.WIDE_SEARCH_RADIUS_M, min_assets: int = C.MIN_ASSETS_PER_SEARCH) -> DataFrame:
    """Which box each target's search uses.

    Columns: asset_id, n_narrow and n_wide (live assets in either box), radius_m (null when both hold too few).
    """
    centres = targets.select("asset_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    points = candidates(assets)
    narrow = box_counts(centres, points, radius_m).withColumnRenamed("n_in_box", "n_narrow")
    wide = box_counts(centres, points, wide_radius_m).withColumnRenamed("n_in_box", "n_wide")
    radius = (F.when(F.col("n_narrow") >= min_assets, F.lit(int(radius_m)))
              .when(F.col("n_wide") >= min_assets, F.lit(int(wide_radius_m))))
    at = ["c_lat", "c_lon"]
    return centres.join(narrow, at).join(wide, at).select("asset_id", "n_narrow", "n_wide", radius.alias("radius_m"))


def _position_leaders(points: DataFrame) -> DataFrame:
    """The lowest ids at each position: cand_id, p_lat, p_lon and _n.

    Assets at one position are equally far, so these stand for all of them: as many as an asset has neighbours,
    and one in case the target itself is there.  The first carries the number of assets at the position.
    """
    at = ["p_lat", "p_lon"]
    lowest = (points.withColumn("_rank", F.row_number().over(Window.partitionBy(*at).orderBy("cand_id")))
              .filter(F.col("_rank") <= C.NEIGHBORS_PER_ASSET + 1))
    counted = lowest.join(points.groupBy(*at).agg(F.count(F.lit(1)).alias("_n")), at)
    return counted.withColumn("_n", F.when(F.col("_rank") == 1, F.col("_n")).otherwise(0)).drop("_rank")


def _settle_nearby(centres: DataFrame, leaders: DataFrame, min_distance_m: float) -> tuple[DataFrame, DataFrame]:
    """Neighbour pairs found close by, and the ``centres`` that need a wider search.

    A centre is settled by a small box when its second neighbour is clearly nearer than the border.  Boxes
    narrow towards the poles and end at the antimeridian, so centres there are left to the wider search.
    """
    plain = (F.abs("c_lat") < 89.0) & (F.abs("c_lon") < 179.0)
    found = None
    for radius in PROBES_M:
        pairs = box_join(centres, leaders, radius).withColumn("distance_m", haversine_m("c_lat", "c_lon", "p_lat", "p_lon"))
        near = nearest_two(_usable(pairs, min_distance_m))
        settled = F.coalesce(plain & (F.col("distance_to_second_neighbor") < F.lit(0.9 * radius)), F.lit(False))
        step = materialize(centres.join(near, "asset_id", "left").withColumn("_settled", settled), "neighbor-search")
        rows = step.filter("_settled").select(*near.columns)
        found = rows if found is None else found.unionByName(rows)
        centres = step.filter(~F.col("_settled")).select("asset_id", "c_lat", "c_lon")
    return found, centres


def box_candidates(centres: DataFrame, leaders: DataFrame, radius_m: float = C.SEARCH_RADIUS_M,
                   wide_radius_m: float = C.WIDE_SEARCH_RADIUS_M, min_assets: int = C.MIN_ASSETS_PER_SEARCH) -> DataFrame:
    """Neighbour candidates in the box that each centre's search uses: asset_id, cand_id, distance_m.

    One grid join on the wide box; the narrow box is a sub-box of it.  The lowest ids at a position stand for all there.
    """
    pairs = box_join(centres, leaders, wide_radius_m)
    narrow = search_box(F.col("c_lat"), F.col("c_lon"), radius_m)
    in_narrow = (F.col("p_lat").between(narrow["min_latitude"], narrow["max_latitude"])
                 & F.col("p_lon").between(narrow["min_longitude"], narrow["max_longitude"]))
    w = Window.partitionBy("asset_id")
    pairs = (pairs.withColumn("_in_narrow", in_narrow)
             .withColumn("_n_narrow", F.sum(F.when(F.col("_in_narrow"), F.col("_n")).otherwise(0)).over(w))
             .withColumn("_n_wide", F.sum("_n").over(w)))
    return (pairs.filter(F.when(F.col("_n_narrow") >= min_assets, F.col("_in_narrow")).otherwise(F.col("_n_wide") >= min_assets))
            .select("asset_id", "cand_id", haversine_m("c_lat", "c_lon", "p_lat", "p_lon").alias("distance_m")))


def global_neighbors(assets: DataFrame, streets: DataFrame,
                     targets: DataFrame | None = None,
                     min_distance_m: float = C.MIN_NEIGHBOR_DISTANCE_M) -> DataFrame:
    """Two nearest live assets within each target's adaptive search box, any
    street.  Targets are live assets with a street (optionally only those in
    ``targets``); candidates are all live assets.

    Two neighbours and the target itself are enough assets for the narrow box, so those found close by are final.
    """
    tgt = global_targets(assets, streets)
    if targets is not None:
        tgt = tgt.join(targets.select("asset_id"), "asset_id", "left_semi")
    leaders = materialize(_position_leaders(candidates(assets)), "neighbor-candidates")
    centres = tgt.select("asset_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    near, rest = _settle_nearby(centres, leaders, min_distance_m)
    near = near.unionByName(nearest_two(_usable(box_candidates(rest, leaders), min_distance_m)))
    return (near.join(tgt, "asset_id").select(*NEIGHBOR_COLUMNS))


def radius_neighbors(assets: DataFrame, radius_m: float = C.WIDE_SEARCH_RADIUS_M,
                     min_distance_m: float = C.MIN_NEIGHBOR_DISTANCE_M) -> DataFrame:
    """True two nearest live assets within ``radius_m`` of every live asset
    with a street (disc, not box)."""
    lv = live(assets)
    centres = lv.filter(F.col("street_name") != "").select(
        F.col("id").alias("asset_id"), F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    leaders = materialize(_position_leaders(candidates(assets)), "neighbor-candidates")
    near, rest = _settle_nearby(centres, leaders, min_distance_m)
    near = near.filter(F.col("distance_to_second_neighbor") <= F.lit(radius_m))
    return near.unionByName(nearest_two(_usable(radius_join(rest, leaders, radius_m), min_distance_m)))


def with_scope(street: DataFrame, everywhere: DataFrame) -> DataFrame:
    """Both neighbour tables in one, tagged by scope 'street' / 'global'."""
    return (street.select(F.lit("street").alias("scope"), *NEIGHBOR_COLUMNS)
            .unionByName(everywhere.select(F.lit("global").alias("scope"), *NEIGHBOR_COLUMNS)))
