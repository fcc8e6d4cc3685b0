"""Streaming upkeep of assets, streets and neighbour tables from the asset feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.operators import neighbors as N
from gridwatch.operators.cdc import latest_by_key, upsert
from gridwatch.operators.maintenance import refresh_topology
from gridwatch.operators.streets import build_streets, register_streets, renumber_streets
from gridwatch.plans.common import ASSET_COLUMNS, geocoded_winners, streets_of_records
from gridwatch.sources import feeds
from gridwatch.sources.tables import ASSET_REGISTRY, read_table_stream
from gridwatch.streaming.store import BatchStore, run_stream

RAW_COLUMNS = ["id", "seq", "latitude", "longitude", "installation_date", "commissioning_date",
               "is_deleted", "last_modified_on"]


def asset_stream(spark: SparkSession, feed: str | DataFrame, store_root: str, checkpoint: str,
                 registry: DataFrame, gazetteer: DataFrame,
                 max_files_per_trigger: int | None = None, trigger: dict | None = None, after_batch=None) -> BatchStore:
    """Keep the raw and geocoded asset tables, the streets and both neighbour
    tables current.  The starting state is the bootstrap topology of
    ``registry``; each batch geocodes only its own records, registers new
    street names and repairs the neighbour rows its changes can reach.

    Streets that the feed brings are numbered in the order of their first record, as far as
    assets are still on them.  A late record can change that order, so each batch numbers them
    anew, and the ids don't depend on how the feed was cut into batches.
    ``after_batch(store)`` is called after every commit."""
    store = BatchStore(spark, store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch_id():
            return
        msgs = store.unseen(feeds.check_asset_feed(batch), "seen").persist()
        valid = feeds.accepted(msgs)
        brought = streets_of_records(valid, gazetteer)
        earlier = store.snapshot("feed_streets")
        if earlier is not None:
            brought = earlier.unionByName(brought).groupBy("street_name").agg(F.min("first_seq").alias("first_seq"))
        snaps = {"feed_streets": store.write("feed_streets", brought, batch_id)}
        brought = spark.read.parquet(snaps["feed_streets"])
        raw = store.snapshot("raw_assets")
        if raw is not None:  # a late message does not undo a later one
            valid = (valid.join(raw.select("id", F.col("seq").alias("_set_by")), "id", "left")
                     .filter(F.col("seq") > F.coalesce("_set_by", F.lit(-1))).drop("_set_by"))
        assets = store.snapshot("assets", ASSET_REGISTRY)
        if assets is None:
            assets = registry
            snaps["registry_streets"] = store.write("registry_streets", build_streets(registry), batch_id)
            registry_streets = streets = spark.read.parquet(snaps["registry_streets"])
            local = N.street_neighbors(registry, streets)
            glob = N.global_neighbors(registry, streets)
        else:
            registry_streets, streets, local, glob = (store.snapshot(name) for name in (
                "registry_streets", "streets", "street_neighbors", "global_neighbors"))
        batch_raw = latest_by_key(valid, "id", "seq").select(*RAW_COLUMNS)
        raw = batch_raw if raw is None else latest_by_key(raw.unionByName(batch_raw), "id", "seq")
        winners = geocoded_winners(valid, gazetteer).persist()
        snaps["raw_assets"] = store.write("raw_assets", raw, batch_id)
        snaps["assets"] = store.write("assets", upsert(assets, winners, "id").select(*ASSET_COLUMNS), batch_id)
        after = spark.read.schema(ASSET_REGISTRY).parquet(snaps["assets"])
        from_feed = after.join(spark.read.parquet(snaps["raw_assets"]).select("id"), "id", "left_semi")
        used = brought.join(from_feed.select(F.lower("street_name").alias("street_name")), "street_name", "left_semi")
        snaps["streets"] = store.write("streets", register_streets(registry_streets, used), batch_id)
        numbered = spark.read.parquet(snaps["streets"])
        local, glob = (renumber_streets(rows, streets, numbered) for rows in (local, glob))
        local, glob = refresh_topology(assets, after, winners.select("id"), numbered, local, glob)
        snaps["street_neighbors"] = store.write("street_neighbors", local, batch_id)
        snaps["global_neighbors"] = store.write("global_neighbors", glob, batch_id)
        logs = {"rejects": store.write("rejects", feeds.rejected(msgs), batch_id),
                "seen": store.write("seen", msgs.select("seq"), batch_id)}
        store.commit(batch_id, snaps, logs)
        winners.unpersist()
        msgs.unpersist()
        if after_batch:
            after_batch(store)

    run_stream(read_table_stream(spark, feed, "asset_feed", max_files_per_trigger), handle, checkpoint, trigger)
    return store


def topology_rows(store: BatchStore) -> DataFrame:
    """Both neighbour tables of the store tagged by scope."""
    return N.with_scope(store.snapshot("street_neighbors"), store.snapshot("global_neighbors"))
