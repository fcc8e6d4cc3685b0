"""Standing street alerts and fault groups while assets and faults change together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.operators import groups as G
from gridwatch.session import materialize
from gridwatch.streaming.assets import asset_stream
from gridwatch.streaming.faults import fault_table_stream
from gridwatch.streaming.store import BatchStore

KEY = ["kind", "error_key", "place_id"]


def standing_alarms(local: DataFrame, global_: DataFrame, streets: DataFrame, faults: DataFrame) -> DataFrame:
    """One row per alarm: kind, error_key, place_id, n_assets and n_faults.

    A 'street' alarm stands at its street id and counts neighbour rows; a 'group' alarm
    stands at its lowest asset id and counts its members.
    """
    street = G.street_alerts(local, streets, faults).select(
        F.lit("street").alias("kind"), "error_key", F.col("street_id").alias("place_id"), F.col("n_rows").alias("n_assets"), "n_faults")
    faulty = G.faulty_assets(faults)
    components = G.fault_components(faulty, G.fault_edges(G.network_edges(local, global_), faulty))
    group = G.groups_from_components(components, faults).select(
        F.lit("group").alias("kind"), "error_key", F.col("min_asset_id").alias("place_id"), "n_assets",
        F.size("fault_ids").cast("bigint").alias("n_faults"))
    return street.unionByName(group)


def alarm_board(spark: SparkSession, asset_feed: str | DataFrame, fault_feed: str | DataFrame, folder: str,
                asset_registry: DataFrame, fault_registry: DataFrame, gazetteer: DataFrame,
                max_files_per_trigger: int | None = None) -> BatchStore:
    """Read both feeds to their end and keep the table ``alarms`` right after every batch of either.

    The log ``alarm_changes`` has the alarms raised and cleared by each batch.  A call with
    the ``folder`` of a stopped run goes on where that one ended.
    """
    board = BatchStore(spark, f"{folder}/board")
    assets, faults = BatchStore(spark, f"{folder}/assets"), BatchStore(spark, f"{folder}/faults")

    def evaluate(_: BatchStore | None = None) -> None:
        basis = [assets.last_batch_id(), faults.last_batch_id()]
        if basis[0] < 0 or basis == board.value("basis"):
            return
        local, global_, streets = (assets.snapshot(n) for n in ("street_neighbors", "global_neighbors", "streets"))
        current = faults.snapshot("faults")
        now = materialize(standing_alarms(local, global_, streets, fault_registry if current is None else current), "alarms")
        before, version = board.snapshot("alarms"), board.last_batch_id() + 1
        before = now.limit(0) if before is None else before
        changes = (now.join(before, KEY, "left_anti").withColumn("change", F.lit("raise"))
                   .unionByName(before.join(now, KEY, "left_anti").withColumn("change", F.lit("clear"))))
        board.commit(version, {"alarms": board.write("alarms", now, version)},
                     {"alarm_changes": board.write("alarm_changes", changes, version)}, {"basis": basis})

    asset_stream(spark, asset_feed, assets.root, f"{folder}/asset-checkpoint", asset_registry, gazetteer,
                 max_files_per_trigger, after_batch=evaluate)
    fault_table_stream(spark, fault_feed, faults.root, f"{folder}/fault-checkpoint", fault_registry,
                       max_files_per_trigger, after_batch=evaluate)
    evaluate()  # the last batch of a run that stopped before its alarms were written
    return board
