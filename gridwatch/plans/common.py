"""Shared inputs of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.operators.cdc import latest_by_key, upsert
from gridwatch.operators.geocode import nearest_address
from gridwatch.session import work_dir
from gridwatch.sources import feeds
from gridwatch.sources.stored import replace_stored
from gridwatch.sources.tables import read_table

ASSET_COLUMNS = ["id", "latitude", "longitude", "installation_date", "commissioning_date",
                 "is_deleted", "last_modified_on", "street_name", "city_name", "country_name"]
FAULT_COLUMNS = ["id", "error_key", "is_open", "first_reported_on", "asset_id", "closed_on"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def stored_path(spark: SparkSession, folder: str | None, name: str) -> str:
    """Where the stored table ``name`` lies: in ``folder``, else in a fresh folder below the checkpoint folder."""
    return f"{(folder or work_dir(spark, 'tables')).rstrip('/')}/{name}"


def store_table(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Store ``rows`` as table ``name`` and read them back.  A rerun replaces what readers see."""
    return replace_stored(rows, stored_path(rows.sparkSession, folder, name))


def asset_records(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid asset change records, one per seq."""
    return feeds.parse_asset_feed(table(spark, data_dir, "asset_feed"), keep=keep)


def fault_records(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid fault change records, one per seq."""
    return feeds.parse_fault_feed(table(spark, data_dir, "fault_feed"), keep=keep)


def upserted_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """fault_registry merged with the valid fault feed, last message wins."""
    return upsert(table(spark, data_dir, "fault_registry"), fault_records(spark, data_dir), "id")


def geocoded_winners(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The last valid record per asset id, with its address from the gazetteer.

    Columns: the registry columns plus seq.
    """
    return with_address(latest_by_key(records, "id", "seq"), gazetteer)


def with_address(last: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One record per asset id with the address at its position."""
    addr = nearest_address(last.select(F.col("id").alias("asset_id"), "latitude", "longitude"), gazetteer)
    return (last.join(addr.withColumnRenamed("asset_id", "id"), "id")
            .select(*ASSET_COLUMNS, "seq"))


def streets_of_records(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every street that asset records were on, also those of assets that moved on.

    Columns: street_name (lower case) and first_seq, the lowest seq of a record there.
    """
    at = nearest_address(records.select("seq", "latitude", "longitude"), gazetteer, key="seq")
    return at.groupBy(F.lower("street_name").alias("street_name")).agg(F.min("seq").alias("first_seq"))


def upserted_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """asset_registry with changed and new assets replaced by their last
    valid feed image, geocoded at its new position."""
    registry = table(spark, data_dir, "asset_registry")
    winners = geocoded_winners(asset_records(spark, data_dir), table(spark, data_dir, "gazetteer"))
    return upsert(registry, winners, "id")
