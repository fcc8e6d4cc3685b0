"""Exactly-once copies of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.sources.tables import read_table_stream
from gridwatch.streaming.store import BatchStore, run_stream


def copy_feed(spark: SparkSession, feed: str | DataFrame, name: str, feed_label: str, store_root: str,
              checkpoint: str, max_files_per_trigger: int | None = None, trigger: dict | None = None) -> BatchStore:
    """Copy one feed into the log ``messages`` (feed, seq, value), each seq once.

    A message counts as copied when its seq is in the log, however late it or a copy of it
    arrives.  A batch becomes visible as a whole with its commit, also when the job is
    stopped and restarted from ``checkpoint``.
    """
    store = BatchStore(spark, store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch_id():
            return
        fresh = store.unseen(batch, "messages").select(F.lit(feed_label).alias("feed"), "seq", "value")
        store.commit(batch_id, {}, {"messages": store.write("messages", fresh, batch_id)})

    run_stream(read_table_stream(spark, feed, name, max_files_per_trigger), handle, checkpoint, trigger)
    return store
