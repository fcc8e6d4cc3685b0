"""Streams give the same final tables whatever the batches and restarts."""

import os
from gridwatch.plans.common import table
from gridwatch.streaming.feeds import copy_feed


def _land(spark, data_dir, name, parts):
    """Split the small feed into ``parts`` pandas frames by seq range."""
    feed = table(spark, data_dir, name).toPandas()
    lo, hi = int(feed.seq.min()), int(feed.seq.max()) + 1
    step = (hi - lo + parts - 1) // parts
    return [feed[(feed.seq >= lo + i * step) & (feed.seq < lo + (i + 1) * step)] for i in range(parts)]


def _arrive(frame, folder, name):
    """Drop one file into a landing folder, as a producer would."""
    os.makedirs(folder, exist_ok=True)
    frame.to_parquet(f"{folder}/{name}.parquet", index=False, coerce_timestamps="us")


def test_feed_copy_once_per_seq_across_restart(spark, small_dir, scratch_dir):
    parts = _land(spark, small_dir, "asset_feed", 2)
    land = f"{scratch_dir}/landing"
    _arrive(parts[0], land, "a")
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    copy_feed(spark, land, "asset_feed", "asset", out, ck)
    _arrive(parts[1], land, "b")
    # Re-deliver the first file's rows under another name: they are copies.
    _arrive(parts[0], land, "c")
    store = copy_feed(spark, land, "asset_feed", "asset", out, ck, max_files_per_trigger=1)
    got = store.log("messages")
    feed = table(spark, small_dir, "asset_feed")
    assert got.count() == got.select("seq").distinct().count() == feed.select("seq").distinct().count()
