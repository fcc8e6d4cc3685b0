"""DuckDB statements stating the street and neighbour tables by brute force.

They compare every pair of assets, which only suits small tables; they serve
as independent checks of the grid-based Spark jobs.
"""

_HAVERSINE = """(2 * 6378137.0 * atan2(
    sqrt(pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
         + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
           * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)),
    sqrt(1 - (pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
         + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
           * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)))))"""

STREETS_BUILD_SQL = """
SELECT row_number() OVER (ORDER BY street_name) AS street_id, street_name
FROM (SELECT DISTINCT lower(street_name) AS street_name FROM asset_registry WHERE street_name <> '')
"""

_STREETS = "streets AS (" + STREETS_BUILD_SQL + ")"

_TOP_TWO = """
ranked AS (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY round(d, 6), cand) AS rn
           FROM pairs WHERE d >= 2 AND cand <> asset_id)
SELECT s.street_id, r1.asset_id, r1.latitude, r1.longitude,
       r1.cand AS first_neighbor_id, r1.d AS distance_to_first_neighbor,
       r2.cand AS second_neighbor_id, r2.d AS distance_to_second_neighbor
FROM ranked r1 JOIN ranked r2 ON r1.asset_id = r2.asset_id AND r1.rn = 1 AND r2.rn = 2
JOIN streets s ON s.street_name = r1.k
"""

STREET_NEIGHBORS_SQL = "WITH " + _STREETS + """,
live AS (SELECT id, latitude, longitude, lower(street_name) AS k FROM asset_registry
         WHERE NOT is_deleted AND street_name <> ''),
big AS (SELECT k FROM live GROUP BY k HAVING count(*) >= 3),
pairs AS (SELECT a.id AS asset_id, a.k, a.latitude, a.longitude, b.id AS cand, """ + \
    _HAVERSINE.format(a="a", b="b") + """ AS d
          FROM live a JOIN live b ON a.k = b.k WHERE a.k IN (SELECT k FROM big)),
""" + _TOP_TWO

_BOX = """(b.latitude BETWEEN a.latitude - degrees({r} / 6378137.0) AND a.latitude + degrees({r} / 6378137.0)
   AND b.longitude BETWEEN a.longitude - degrees(2 * asin(least(1, sin({r} / (2 * 6378137.0)) / cos(radians(a.latitude)))))
                       AND a.longitude + degrees(2 * asin(least(1, sin({r} / (2 * 6378137.0)) / cos(radians(a.latitude))))))"""

_BOX_PAIRS = """
live AS (SELECT id, latitude, longitude, street_name FROM asset_registry WHERE NOT is_deleted),
targets AS (SELECT id, latitude, longitude, lower(street_name) AS k FROM live WHERE street_name <> ''),
boxed AS (SELECT a.id AS asset_id, a.k, a.latitude, a.longitude, b.id AS cand, """ + \
    _BOX.format(r="150.0") + """ AS in150, """ + _HAVERSINE.format(a="a", b="b") + """ AS d
          FROM targets a JOIN live b ON """ + _BOX.format(r="300.0") + """),
counts AS (SELECT asset_id, CAST(sum(CASE WHEN in150 THEN 1 ELSE 0 END) AS BIGINT) AS n150, count(*) AS n300
           FROM boxed GROUP BY asset_id),
chosen AS (SELECT asset_id, n150, n300,
                  CASE WHEN n150 >= 3 THEN 150 WHEN n300 >= 3 THEN 300 END AS radius_m FROM counts)
"""

ADAPTIVE_SEARCH_RADIUS_SQL = "WITH " + _BOX_PAIRS + "SELECT asset_id, n150, n300, radius_m FROM chosen"

GLOBAL_NEIGHBORS_SQL = "WITH " + _STREETS + "," + _BOX_PAIRS + """,
pairs AS (SELECT b.* FROM boxed b JOIN chosen c USING (asset_id)
          WHERE c.radius_m = 300 OR (c.radius_m = 150 AND b.in150)),
""" + _TOP_TWO

BOX_ASSET_COUNTS_SQL = """
WITH live AS (SELECT id, latitude, longitude FROM asset_registry WHERE NOT is_deleted)
SELECT a.id AS asset_id, count(*) AS n_in_box FROM live a JOIN live b ON """ + _BOX.format(r="150.0") + """
GROUP BY a.id
"""

CO_LOCATED_ASSETS_SQL = """
WITH live AS (SELECT id, latitude, longitude, street_name FROM asset_registry WHERE NOT is_deleted)
SELECT a.id AS asset_id_a, b.id AS asset_id_b, """ + _HAVERSINE.format(a="a", b="b") + """ AS distance_m,
       (lower(a.street_name) = lower(b.street_name) AND a.street_name <> '') AS same_street
FROM live a JOIN live b ON a.id < b.id
  AND abs(a.latitude - b.latitude) < 0.001 AND abs(a.longitude - b.longitude) < 0.01
WHERE """ + _HAVERSINE.format(a="a", b="b") + """ < 2
"""
