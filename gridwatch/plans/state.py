"""Current-state tables from the feeds, and labels for every change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.config import GEOCODE_MAX_M, MOVE_EPSILON_DEG
from gridwatch.operators.cdc import first_seen, previous_image
from gridwatch.operators.geocode import nearest_address
from gridwatch.operators.streets import build_streets, new_streets
from gridwatch.plans.common import (ASSET_COLUMNS, FAULT_COLUMNS, asset_records, fault_records, geocoded_winners, stored_path,
                                    streets_of_records, table, with_address)
from gridwatch.session import materialize
from gridwatch.sources.stored import append_stored, merge_stored, read_stored, replace_stored


def asset_raw_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Latest valid raw image per asset id; arrival order (seq) decides.

    The images are merged into the table ``raw_assets`` of ``folder``, so a feed can be loaded in parts.
    """
    return merge_stored(asset_records(spark, data_dir), stored_path(spark, folder, "raw_assets")).select(
        "id", "seq", "latitude", "longitude", "installation_date", "commissioning_date", "is_deleted", "last_modified_on")


def asset_map_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The geocoded asset table brought up to date with the feed.

    Changes are merged into the table ``assets`` of ``folder``, which starts as the registry.  Only
    assets that changed since the last merge are looked up in the gazetteer.
    """
    gazetteer = table(spark, data_dir, "gazetteer")
    return merge_stored(asset_records(spark, data_dir), stored_path(spark, folder, "assets"),
                        start=table(spark, data_dir, "asset_registry"),
                        complete=lambda rows: with_address(rows, gazetteer)).select(ASSET_COLUMNS)


def fault_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The faults table brought up to date with the feed; closed faults stay.

    Changes are merged into the table ``faults`` of ``folder``, which starts as the registry.
    """
    return merge_stored(fault_records(spark, data_dir), stored_path(spark, folder, "faults"),
                        start=table(spark, data_dir, "fault_registry")).select(FAULT_COLUMNS)


def streets_register(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The street table after the feed: new names follow the highest id.

    They are appended to the table ``streets`` of ``folder``, which starts with the streets of the
    registry.  A stored street keeps its id and is never removed.
    """
    path = stored_path(spark, folder, "streets")
    streets = read_stored(spark, path)
    if streets is None:
        streets = replace_stored(build_streets(table(spark, data_dir, "asset_registry")), path)
    records, gazetteer = asset_records(spark, data_dir), table(spark, data_dir, "gazetteer")
    used = geocoded_winners(records, gazetteer).select(F.lower("street_name").alias("street_name")).distinct()
    added = new_streets(streets, used.join(streets_of_records(records, gazetteer), "street_name"))
    return append_stored(materialize(added, "new-streets"), path)


def asset_change_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """add / update / delete / none for every valid asset change.

    An id is known when the registry holds it or an earlier valid change
    named it; the first change per id is found with a partial aggregate.
    """
    rec = asset_records(spark, data_dir).select("seq", "id", "is_deleted")
    registry_ids = table(spark, data_dir, "asset_registry").select("id").withColumn("_in_registry", F.lit(True))
    first = first_seen(rec, "id")
    rec = rec.join(first, "id").join(registry_ids, "id", "left")
    known = F.coalesce(F.col("_in_registry"), F.lit(False)) | (F.col("seq") > F.col("_first_order"))
    kind = (F.when(known & F.col("is_deleted"), "delete")
            .when(~known & ~F.col("is_deleted"), "add")
            .when(known, "update").otherwise("none"))
    return rec.select("seq", "id", kind.alias("kind"), known.alias("was_known"))


def fault_change_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """add / update / close / reopen / none for every valid fault change."""
    rec = fault_records(spark, data_dir)
    registry = table(spark, data_dir, "fault_registry")
    return label_fault_changes(rec, registry)


def label_fault_changes(rec: DataFrame, current: DataFrame) -> DataFrame:
    """Label changes against the previous image of the same fault id."""
    imaged = previous_image(rec, "id", "seq", ["error_key", "closed_on"], seed=current)
    closed = F.col("closed_on").isNotNull()
    prev_closed = F.col("prev_closed_on").isNotNull()
    known = F.col("was_known")
    kind = (F.when(known & closed, "close")
            .when(~known & ~closed, "add")
            .when(known & prev_closed, "reopen")
            .when(known, "update").otherwise("none"))
    key_changed = known & ~F.col("error_key").eqNullSafe(F.col("prev_error_key"))
    return imaged.select("seq", "id", kind.alias("kind"), key_changed.alias("key_changed"))


def asset_moves(spark: SparkSession, data_dir: str, eps: float = MOVE_EPSILON_DEG) -> DataFrame:
    """Updates that move an asset or put it on another street."""
    rec = asset_records(spark, data_dir).select("seq", "id", "latitude", "longitude", "is_deleted")
    gaz = table(spark, data_dir, "gazetteer")
    street_at = nearest_address(rec.select(F.col("seq").alias("asset_id"), "latitude", "longitude"),
                                gaz, max_m=GEOCODE_MAX_M).select(
        F.col("asset_id").alias("seq"), F.lower("street_name").alias("street"))
    rec = rec.join(street_at, "seq")
    registry = table(spark, data_dir, "asset_registry").select(
        "id", "latitude", "longitude", "is_deleted", F.lower("street_name").alias("street"))
    imaged = previous_image(rec, "id", "seq", ["latitude", "longitude", "is_deleted", "street"],
                            seed=registry)
    updates = imaged.filter(F.col("was_known") & ~F.col("is_deleted"))
    moved = ((F.abs(F.col("latitude") - F.col("prev_latitude")) >= F.lit(eps))
             | (F.abs(F.col("longitude") - F.col("prev_longitude")) >= F.lit(eps)))
    street_changed = ~F.col("street").eqNullSafe(F.col("prev_street"))
    out = updates.select("seq", "id", F.col("prev_latitude").alias("old_latitude"),
                         F.col("prev_longitude").alias("old_longitude"),
                         F.col("latitude").alias("new_latitude"), F.col("longitude").alias("new_longitude"),
                         F.coalesce(moved, F.lit(False)).alias("moved"), street_changed.alias("street_changed"))
    return out.filter(F.col("moved") | F.col("street_changed"))
