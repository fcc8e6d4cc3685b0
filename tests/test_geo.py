import math
import random

import pytest
from pyspark.sql import functions as F

from gridwatch.functions.geo import haversine_m
from gridwatch.operators.spatial import box_join, radius_join, search_box

# Four known distances in metres (leading digits).
DISTANCES = [
    ((40.750307, -73.994819), (40.749641, -73.99527), 83.325362855055),
    ((37.784750, -122.421180), (40.714585, -74.007202), 4133342.6554530),
    ((40.714732, -74.008091), (40.714753, -74.008074), 2.7426970360283),
    ((40.754850, -73.975560), (40.754851, -73.975561), 0.1396525521278),
]


def test_haversine_vectors(spark):
    rows = [(a[0], a[1], b[0], b[1]) for a, b, _ in DISTANCES]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    got = [r[0] for r in df.select(haversine_m("lat1", "lon1", "lat2", "lon2")).collect()]
    for value, (_, _, expected) in zip(got, DISTANCES):
        assert value == pytest.approx(expected, rel=1e-12)


def _points(seed, n):
    rng = random.Random(seed)
    pts = [(i, 39.05 + rng.random() * 0.02, -0.95 + rng.random() * 0.02) for i in range(n)]
    # Odd positions: duplicates, a pole-near point and antimeridian points.
    pts += [(n, pts[0][1], pts[0][2]), (n + 1, 89.9999, 10.0), (n + 2, 0.0, 179.9999), (n + 3, 0.0, -179.9999)]
    return pts


@pytest.mark.parametrize("radius", [2.0, 150.0, 300.0])
def test_box_join_equals_brute_force(spark, radius):
    pts = _points(7, 300)
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    centres = df.select(F.col("id").alias("cid"), F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
    points = df.select(F.col("id").alias("pid"), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    got = {(r.cid, r.pid) for r in box_join(centres, points, radius).select("cid", "pid").collect()}
    box = search_box(F.col("c_lat"), F.col("c_lon"), radius)
    inside = (F.col("p_lat").between(box["min_latitude"], box["max_latitude"])
              & F.col("p_lon").between(box["min_longitude"], box["max_longitude"]))
    brute = {(r.cid, r.pid) for r in centres.crossJoin(points).filter(inside).select("cid", "pid").collect()}
    assert got == brute


def test_box_join_does_not_carry_bounds_into_the_join(spark):
    at = spark.createDataFrame([(39.0, -1.0)], "c_lat double, c_lon double")
    pairs = box_join(at, at.toDF("p_lat", "p_lon"), 150.0)
    assert pairs.first().min_latitude < 39.0
    below = pairs._jdf.queryExecution().optimizedPlan().toString().split("Join Inner", 1)[1]
    assert "AS min_latitude" not in below


def test_radius_join_equals_brute_force(spark):
    pts = _points(11, 300)
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    centres = df.select(F.col("id").alias("cid"), F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
    points = df.select(F.col("id").alias("pid"), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    got = {(r.cid, r.pid) for r in radius_join(centres, points, 250.0).select("cid", "pid").collect()}

    def dist(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6378137.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))
    brute = {(a[0], b[0]) for a in pts for b in pts if dist(a, b) <= 250.0}
    # Pairs within a hair of the radius may differ by rounding between engines.
    edge = {(a[0], b[0]) for a in pts for b in pts if abs(dist(a, b) - 250.0) < 1e-6}
    assert got - edge == brute - edge


def test_crowded_positions_in_box_searches_equal_brute_force(spark):
    """Many assets share two positions, others lie scattered around them, and a few far from all."""
    from gridwatch.operators.neighbors import global_neighbors, search_radius
    from gridwatch.operators.spatial import box_counts
    from gridwatch.operators.streets import build_streets

    rnd = random.Random(11)
    at = [(41.38, 2.17)] * 60 + [(41.3805, 2.1706)] * 40
    at += [(41.38 + rnd.uniform(-0.004, 0.004), 2.17 + rnd.uniform(-0.005, 0.005)) for _ in range(80)]
    at += [(41.5, 2.3), (41.5022, 2.3), (41.4978, 2.3), (42.0, 3.0)]
    assets = [(i + 1, *p) for i, p in enumerate(at)]
    table = spark.createDataFrame([(*a, False, "Main Road") for a in assets],
                                  "id long, latitude double, longitude double, is_deleted boolean, street_name string")

    def dist(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (a[1], a[2], b[1], b[2]))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * 6378137.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))

    centres = table.select(F.col("id").alias("a"), F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    points = table.select(F.col("id").alias("b"), F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    boxes = {}
    for radius in (150.0, 300.0):
        inside = {}
        for r in box_join(centres, points, radius).select("a", "b").collect():
            inside.setdefault(r.a, []).append(assets[r.b - 1])
        counted = box_counts(centres, points, radius).join(centres, ["c_lat", "c_lon"]).collect()
        assert {r.a: r.n_in_box for r in counted} == {a: len(found) for a, found in inside.items()}
        boxes[radius] = inside
    radii, expected = {}, {}
    for a in assets:
        used = next((r for r in boxes if len(boxes[r][a[0]]) >= 3), None)
        radii[a[0]] = used
        near = sorted((round(dist(a, b), 6), b[0]) for b in boxes[used][a[0]] if dist(a, b) >= 2.0) if used else []
        if len(near) >= 2:
            expected[a[0]] = (near[0][1], near[1][1])
    streets = build_streets(table)
    targets = table.withColumnRenamed("id", "asset_id")
    assert {r.asset_id: r.radius_m for r in search_radius(targets, table).collect()} == radii
    got = {r.asset_id: (r.first_neighbor_id, r.second_neighbor_id) for r in global_neighbors(table, streets).collect()}
    assert got == expected
    assert set(radii.values()) == {150.0, 300.0, None}


def _dense_block(spark):
    """A block with assets about 8 m apart, and three assets 140 m apart outside it."""
    rnd = random.Random(5)
    at = [(41.38 + i * 7e-5 + rnd.uniform(0, 1e-5), 2.17 + j * 9e-5) for i in range(25) for j in range(25)]
    at += [(41.39, 2.19), (41.39126, 2.19), (41.39, 2.19168)]
    rows = [(i + 1, *p, False, "Main Road") for i, p in enumerate(at)]
    return rows, spark.createDataFrame(rows, "id long, latitude double, longitude double, is_deleted boolean, street_name string")


def test_dense_places_are_settled_by_small_boxes(spark):
    from gridwatch.operators import neighbors as N

    rows, table = _dense_block(spark)
    got = {r.asset_id: (r.first_neighbor_id, r.second_neighbor_id) for r in N.radius_neighbors(table, 300.0).collect()}
    distance = haversine_m("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    pairs = table.alias("a").crossJoin(table.alias("b")).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), distance.alias("d"))
    near = {}
    for r in pairs.filter("a != b and d >= 2 and d <= 300").collect():
        near.setdefault(r.a, []).append((round(r.d, 6), r.b))
    assert got == {a: tuple(b for _, b in sorted(found)[:2]) for a, found in near.items()}
    centres = table.select(F.col("id").alias("asset_id"), F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    _, rest = N._settle_nearby(centres, N._position_leaders(N.candidates(table)), 2.0)
    assert {r.asset_id for r in rest.collect()} == {r[0] for r in rows[-3:]}


def test_box_counts_form_no_pairs(spark):
    from gridwatch.operators.spatial import box_counts

    _, table = _dense_block(spark)
    centres = table.select(F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    points = table.select(F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    counted = box_counts(centres, points, 150.0)
    assert "Join" not in counted._jdf.queryExecution().optimizedPlan().toString()
    pairs = box_join(centres, points, 150.0).groupBy("c_lat", "c_lon").count()
    assert set(map(tuple, counted.collect())) == set(map(tuple, pairs.collect()))


def test_assets_near_changes_are_found_without_pairs(spark):
    from gridwatch.operators.maintenance import affected_targets
    from gridwatch.operators.streets import build_streets

    _, table = _dense_block(spark)
    moved = table.filter("id <= 30 or id = 626").select(F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    found = affected_targets(table, build_streets(table), moved, 100.0)
    assert "CoGroup" in found._jdf.queryExecution().optimizedPlan().toString()
    centres = table.select("id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    near = {r.id for r in box_join(centres, moved, 100.0).collect()}
    assert sorted(r.asset_id for r in found.collect()) == sorted(near) and len(near) < 628


def test_street_neighbors_on_a_long_sparse_street_equal_brute_force(spark):
    """Assets 400 m apart, a pair on one pole (under 2 m), and one asset
    20 km out, all on one street: the widening disc search must give the
    brute-force answer; a street of two assets gets no rows."""
    from gridwatch.operators.neighbors import street_neighbors
    from gridwatch.operators.streets import build_streets

    base_lat, base_lon = 41.38, 2.17
    step = 400.0 / 111_320.0
    pts = [(i + 1, base_lat + i * step, base_lon) for i in range(12)]
    pts += [(100, base_lat + 5 * step + 0.000005, base_lon)]          # 0.6 m from asset 6
    pts += [(200, base_lat + 20_000 / 111_320.0, base_lon + 0.05)]    # about 20 km out
    rows = [(i, la, lo, False, "Long Road") for i, la, lo in pts]
    rows += [(300, base_lat, base_lon + 0.001, False, "Short Lane"), (301, base_lat, base_lon + 0.002, False, "Short Lane")]
    assets = spark.createDataFrame(rows, "id long, latitude double, longitude double, is_deleted boolean, "
                                         "street_name string")
    got = {r.asset_id: (r.first_neighbor_id, r.second_neighbor_id)
           for r in street_neighbors(assets, build_streets(assets)).collect()}

    def dist(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (a[1], a[2], b[1], b[2]))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * 6378137.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))

    expected = {}
    for a in pts:
        cands = sorted((round(dist(a, b), 6), b[0]) for b in pts if b[0] != a[0] and dist(a, b) >= 2.0)
        if len(cands) >= 2:
            expected[a[0]] = (cands[0][1], cands[1][1])
    assert got == expected
    assert 200 in got and 100 in got


def test_disc_over_a_pole_reaches_every_longitude(spark):
    from gridwatch.functions.geo import cap_lon_half_width_deg
    row = spark.createDataFrame([(89.0, 40.4)], "near_pole double, madrid double").select(
        cap_lon_half_width_deg(F.col("near_pole"), 200_000.0), cap_lon_half_width_deg(F.col("madrid"), 12_000_000.0),
        cap_lon_half_width_deg(F.col("madrid"), 1_000.0)).first()
    assert row[0] == row[1] == 180.0 and row[2] < 0.02


def test_hours_do_not_depend_on_the_session_zone(spark):
    from datetime import datetime

    from gridwatch.functions.timeutil import ceil_hour, floor_hour
    times = [datetime(2026, 3, 29, 2, 15), datetime(2026, 3, 29, 3, 0), datetime(2026, 10, 25, 2, 30, 1, 5)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
        rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(floor_hour(F.col("t")), ceil_hour(F.col("t")))
        got = [tuple(r) for r in rows.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(datetime(2026, 3, 29, 2), datetime(2026, 3, 29, 3)), (datetime(2026, 3, 29, 3),) * 2,
                   (datetime(2026, 10, 25, 2), datetime(2026, 10, 25, 3))]
