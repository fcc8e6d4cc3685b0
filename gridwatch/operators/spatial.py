"""Range joins on positions through a uniform grid.

Catalyst plans a join whose only condition is a range as a nested loop.  Here
each point is given the one grid cell holding it, and each search box is
exploded over every cell it overlaps, so the range join becomes an equi-join
on the cell followed by the exact bound check.  No pair appears twice.  A cell
holding many points is a skewed join key that adaptive execution splits.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwatch.config import EARTH_RADIUS_M
from gridwatch.functions.geo import (cap_lon_half_width_deg, haversine_m,
                                     lat_half_width_deg, lon_half_width_deg)

# Extra margin, in degrees, around the disc bounding box of a radius search so
# that floating-point noise never drops a point that the distance test keeps.
_DISC_MARGIN_DEG = 1e-9


def search_box(lat: Column, lon: Column, radius_m: float) -> dict[str, Column]:
    """Bounds of the square-ish search box of half-width ``radius_m``."""
    dlat = F.lit(lat_half_width_deg(radius_m))
    dlon = lon_half_width_deg(lat, radius_m)
    return {"min_latitude": lat - dlat, "max_latitude": lat + dlat,
            "min_longitude": lon - dlon, "max_longitude": lon + dlon}


def disc_box(lat: Column, lon: Column, radius_m: float) -> dict[str, Column]:
    """Bounds containing every point within ``radius_m`` of (lat, lon)."""
    dlat = F.lit(lat_half_width_deg(radius_m) + _DISC_MARGIN_DEG)
    dlon = cap_lon_half_width_deg(lat, radius_m) + F.lit(_DISC_MARGIN_DEG)
    return {"min_latitude": lat - dlat, "max_latitude": lat + dlat,
            "min_longitude": lon - dlon, "max_longitude": lon + dlon}


def cell_size_deg(radius_m: float) -> float:
    """Grid cell edge for boxes of half-width ``radius_m``: the box height."""
    return 2.0 * math.degrees(radius_m / EARTH_RADIUS_M)


def _cell(value: Column, cell: float) -> Column:
    return F.floor(value / F.lit(cell)).cast("bigint")


def _explode_cells(df: DataFrame, bounds: dict[str, Column], cell: float, wrap: bool = False) -> DataFrame:
    lo, hi = bounds["min_longitude"], bounds["max_longitude"]
    lon_cells = F.sequence(_cell(F.greatest(lo, F.lit(-180.0)), cell), _cell(F.least(hi, F.lit(180.0)), cell))
    if wrap:
        # A disc crossing the antimeridian also covers cells on the other side.
        west = F.when(lo < F.lit(-180.0), F.sequence(_cell(lo + F.lit(360.0), cell), _cell(F.lit(180.0), cell)))
        east = F.when(hi > F.lit(180.0), F.sequence(_cell(F.lit(-180.0), cell), _cell(hi - F.lit(360.0), cell)))
        empty = F.array().cast("array<bigint>")
        lon_cells = F.array_distinct(F.concat(lon_cells, F.coalesce(west, empty), F.coalesce(east, empty)))
    return (df
            .withColumn("_cell_lat", F.explode(F.sequence(
                _cell(bounds["min_latitude"], cell), _cell(bounds["max_latitude"], cell))))
            .withColumn("_cell_lon", F.explode(lon_cells)))


def box_join(centres: DataFrame, points: DataFrame, radius_m: float,
             on: list[str] | None = None, disc: bool = False,
             cell_deg: float | None = None) -> DataFrame:
    """Pairs (centre, point) with the point inside the centre's box, bounds inclusive.

    ``centres`` needs columns ``c_lat``, ``c_lon``; ``points`` needs ``p_lat``,
    ``p_lon``; other columns are carried through and must not clash.
    ``on`` adds equality keys present in both (e.g. a street key).  With
    ``disc=True`` the box is the bounding box of the disc of ``radius_m``,
    wrapped across the antimeridian, only latitude bounds are checked and
    the caller applies the distance test.  Output carries the box bounds as
    ``min_latitude`` .. ``max_longitude``.
    """
    cell = cell_deg or cell_size_deg(radius_m)
    box = (disc_box if disc else search_box)(F.col("c_lat"), F.col("c_lon"), radius_m)
    c = _explode_cells(centres, box, cell, wrap=disc)
    p = points.withColumn("_cell_lat", _cell(F.col("p_lat"), cell)) \
              .withColumn("_cell_lon", _cell(F.col("p_lon"), cell))
    keys = ["_cell_lat", "_cell_lon"] + list(on or [])
    # The bounds follow from the centre, so they are made after the join and not shuffled with every cell.
    joined = c.join(p, keys, "inner").withColumns(box)
    inside = F.col("p_lat").between(F.col("min_latitude"), F.col("max_latitude"))
    if not disc:
        inside = inside & F.col("p_lon").between(F.col("min_longitude"), F.col("max_longitude"))
    return joined.filter(inside).drop("_cell_lat", "_cell_lon")


def _counts_in_boxes(boxes: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
    """Weight of the points inside every box, without comparing boxes and points one by one.

    The points are ranked by longitude and kept in order of latitude.  Their ranks are sorted bit by bit,
    highest first; at each bit the points that fall below a border are counted from running sums.
    """
    points = points.sort_values("p_lat")
    lon, weight = points["p_lon"].to_numpy(), points["_n"].to_numpy()
    by_lon = np.argsort(lon, kind="stable")
    rank = np.empty(len(lon), np.int64)
    rank[by_lon] = np.arange(len(lon))
    first = np.searchsorted(points["p_lat"], boxes["min_latitude"], "left")
    last = np.searchsorted(points["p_lat"], boxes["max_latitude"], "right")
    border = np.concatenate([np.searchsorted(lon[by_lon], boxes["min_longitude"], "left"),
                             np.searchsorted(lon[by_lon], boxes["max_longitude"], "right")])
    first, last, below = np.tile(first, 2), np.tile(last, 2), np.zeros(len(border), np.int64)
    for bit in reversed(range(len(lon).bit_length())):
        low = rank >> bit & 1 == 0
        n_low, sum_low = (np.concatenate([[0], np.cumsum(v)]) for v in (low, np.where(low, weight, 0)))
        high_side = border >> bit & 1 == 1
        below += np.where(high_side, sum_low[last] - sum_low[first], 0)
        first, last = (np.where(high_side, n_low[-1] + i - n_low[i], n_low[i]) for i in (first, last))
        order = np.argsort(~low, kind="stable")
        rank, weight = rank[order], weight[order]
    west, east = np.split(below, 2)
    return boxes[["c_lat", "c_lon"]].assign(n_in_box=east - west)


def box_counts(centres: DataFrame, points: DataFrame, radius_m: float) -> DataFrame:
    """Count the points in the box around every position of ``centres``: (c_lat, c_lon, n_in_box).

    Points are counted per position first.  The map is cut into tiles a few boxes wide, each counted in one
    task; a box that crosses the border of a tile is counted in both.  No pairs are formed, however dense the map.
    """
    tile = 4 * cell_size_deg(radius_m)
    box = search_box(F.col("c_lat"), F.col("c_lon"), radius_m)
    c = centres.select("c_lat", "c_lon").distinct().select("*", *[v.alias(k) for k, v in box.items()])
    c = _explode_cells(c, {k: F.col(k) for k in box}, tile)
    at = (points.groupBy("p_lat", "p_lon").agg(F.count(F.lit(1)).alias("_n"))
          .select("*", _cell(F.col("p_lat"), tile).alias("_cell_lat"), _cell(F.col("p_lon"), tile).alias("_cell_lon")))
    cells = ["_cell_lat", "_cell_lon"]
    counted = c.groupBy(*cells).cogroup(at.groupBy(*cells)).applyInPandas(
        _counts_in_boxes, "c_lat double, c_lon double, n_in_box long")
    return counted.groupBy("c_lat", "c_lon").agg(F.sum("n_in_box").alias("n_in_box")).filter(F.col("n_in_box") > 0)


def radius_join(centres: DataFrame, points: DataFrame, radius_m: float,
                on: list[str] | None = None, cell_deg: float | None = None) -> DataFrame:
    """Pairs within ``radius_m`` metres (haversine), with ``distance_m``."""
    pairs = box_join(centres, points, radius_m, on=on, disc=True, cell_deg=cell_deg)
    pairs = pairs.withColumn("distance_m", haversine_m("c_lat", "c_lon", "p_lat", "p_lon"))
    return (pairs.filter(F.col("distance_m") <= F.lit(radius_m))
            .drop("min_latitude", "max_latitude", "min_longitude", "max_longitude"))
