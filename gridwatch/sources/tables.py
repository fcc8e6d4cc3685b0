"""Readers for the stored tables and raw feeds, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()

ASSET_REGISTRY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("installation_date", TS),
    T.StructField("commissioning_date", TS),
    T.StructField("is_deleted", T.BooleanType()),
    T.StructField("last_modified_on", TS),
    T.StructField("street_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("country_name", T.StringType()),
])

ASSET_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", TS),
    T.StructField("value", T.StringType()),
])

FAULT_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", TS),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

FAULT_REGISTRY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("error_key", T.StringType()),
    T.StructField("is_open", T.BooleanType()),
    T.StructField("first_reported_on", TS),
    T.StructField("asset_id", T.LongType()),
    T.StructField("closed_on", TS),
])

GAZETTEER = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("country_name", T.StringType()),
])

GEOCODE_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("requested_at", TS),
    T.StructField("response", T.StringType()),
])

SCHEMAS = {
    "asset_registry": ASSET_REGISTRY,
    "asset_feed": ASSET_FEED,
    "fault_registry": FAULT_REGISTRY,
    "fault_feed": FAULT_FEED,
    "gazetteer": GAZETTEER,
    "geocode_replies": GEOCODE_REPLIES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_path(path: str) -> str:
    """A path a file stream source accepts: folders as they are, a single
    file as a one-file glob (file sources list folders or globs)."""
    path = path.rstrip("/")
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_table_stream(spark: SparkSession, feed: str | DataFrame, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a parquet feed (a folder of arriving files or one file) as a stream.

    A streaming DataFrame with the feed's columns, from any other source, is taken as it is.
    """
    if isinstance(feed, DataFrame):
        return feed
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(feed))
