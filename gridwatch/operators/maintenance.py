"""Incremental upkeep of the neighbour tables after asset changes.

A street-neighbour row depends only on the live assets of its street, so
the streets an asset leaves or joins are recomputed whole.  A global row
depends on the live assets inside its target's wide search box, so the
targets whose box holds an old or a new position of a changed asset are
recomputed, together with the changed assets themselves.  Everything else
keeps its row.  The result equals a full rebuild on the new assets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch import config as C
from gridwatch.operators import neighbors as N
from gridwatch.operators.spatial import box_counts
from gridwatch.operators.streets import street_key


def _positions(assets: DataFrame, ids: DataFrame) -> DataFrame:
    return (N.live(assets).join(ids, "id", "left_semi")
            .select(F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon")))


def affected_targets(after: DataFrame, streets: DataFrame, changed_positions: DataFrame,
                     radius_m: float = C.WIDE_SEARCH_RADIUS_M) -> DataFrame:
    """Global-search targets (in ``after``) whose wide box holds a changed position."""
    targets = N.global_targets(after, streets).select(
        "asset_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    return targets.join(box_counts(targets, changed_positions, radius_m), ["c_lat", "c_lon"]).select("asset_id")


def refresh_topology(before: DataFrame, after: DataFrame, changed_ids: DataFrame, streets: DataFrame,
                     local: DataFrame, global_: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New (street, global) neighbour tables after the assets in
    ``changed_ids`` (column ``id``) went from ``before`` to ``after``."""
    names = (before.join(changed_ids, "id", "left_semi").select(street_key("street_name").alias("k"))
             .unionByName(after.join(changed_ids, "id", "left_semi").select(street_key("street_name").alias("k")))
             .filter(F.col("k") != "").distinct())
    touched_ids = streets.join(names.withColumnRenamed("k", "street_name"), "street_name", "left_semi") \
        .select("street_id")
    on_touched = after.join(names, street_key("street_name") == F.col("k"), "left_semi")
    new_local = N.street_neighbors(on_touched, streets)
    changed_assets = changed_ids.select(F.col("id").alias("asset_id"))
    local = (local.join(touched_ids, "street_id", "left_anti")
             .join(changed_assets, "asset_id", "left_anti").unionByName(new_local))

    moved = _positions(before, changed_ids).unionByName(_positions(after, changed_ids)).distinct()
    affected = affected_targets(after, streets, moved).unionByName(changed_assets).distinct()
    new_global = N.global_neighbors(after, streets, targets=affected)
    global_ = global_.join(affected, "asset_id", "left_anti").unionByName(new_global)
    return local, global_
