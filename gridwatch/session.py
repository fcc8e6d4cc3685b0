"""Spark session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gridwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Iterative jobs cut their lineage there and jobs without an explicit store
    keep their tables below it.  The folder comes from the session: the
    SparkContext checkpoint directory, else ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir to a folder "
            "every executor can reach (for example an HDFS or object-store path).")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/gridwatch/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table below the checkpoint folder
    and return a DataFrame reading it back.

    This cuts the lineage like ``checkpoint()``, but the plan runs once (a
    reliable RDD checkpoint runs it a second time to write the files), the
    files live in the shared folder so a lost executor costs nothing, and
    later reads prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
