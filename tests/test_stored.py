"""Tables that jobs merge into, append to and replace."""

import os

import pytest
from pyspark.sql import functions as F

from gridwatch.plans import faults, feeds, state
from gridwatch.plans.common import table
from gridwatch.sources.stored import merge_stored, read_stored, replace_stored


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def parts(spark, small_dir, tmp_path_factory):
    """The small tables with the later two thirds of both feeds, and with the earlier two thirds."""
    folders = []
    for name, side in (("late", ">"), ("early", "<")):
        folder = str(tmp_path_factory.mktemp(name))
        for other in ("asset_registry", "fault_registry", "gazetteer"):
            table(spark, small_dir, other).write.parquet(f"{folder}/{other}.parquet")
        for feed in ("asset_feed", "fault_feed"):
            rows = table(spark, small_dir, feed)
            low, high = rows.agg(F.min("seq"), F.max("seq")).first()
            border = low + (high - low) * (1 if side == ">" else 2) // 3
            rows.filter(f"seq {side} {border}").write.parquet(f"{folder}/{feed}.parquet")
        folders.append(folder)
    return folders


@pytest.mark.parametrize("job", [state.asset_raw_upsert, state.asset_map_upsert, state.fault_upsert])
def test_parts_of_a_feed_merge_into_the_same_table_as_the_whole(spark, small_dir, scratch_dir, parts, job):
    late, early = parts
    first = _rows(job(spark, late, scratch_dir))
    merged = _rows(job(spark, early, scratch_dir))
    assert merged == _rows(job(spark, small_dir)) and len(merged) >= len(first)
    writes = {p: sorted(os.listdir(f"{scratch_dir}/{p}")) for p in os.listdir(scratch_dir)}
    assert _rows(job(spark, late, scratch_dir)) == merged
    assert writes == {p: sorted(os.listdir(f"{scratch_dir}/{p}")) for p in os.listdir(scratch_dir)}, "nothing newer, nothing written"


def test_streets_keep_their_ids_when_more_of_the_feed_arrives(spark, small_dir, scratch_dir, parts):
    late, early = parts
    first = _rows(state.streets_register(spark, late, scratch_dir))
    both = _rows(state.streets_register(spark, early, scratch_dir))
    assert set(first) <= set(both)
    assert sorted(i for i, _ in both) == list(range(1, len(both) + 1)) and len({name for _, name in both}) == len(both)
    assert _rows(state.streets_register(spark, early, scratch_dir)) == both


def test_a_merge_does_not_shuffle_the_stored_side(spark, scratch_dir):
    rows = spark.range(1000).select("id", F.lit(1).cast("long").alias("seq"), F.lit("old").alias("value"))
    stored = merge_stored(rows, f"{scratch_dir}/t")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = stored.join(rows.filter("id < 5").select("id"), "id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    # Registered anew, as another session would read it.
    name = plan[plan.index("stored_"):].split("[")[0].split(" ")[0]
    spark.sql(f"DROP TABLE {name}")
    again = read_stored(spark, f"{scratch_dir}/t", "id")
    assert again.count() == 1000
    changes = spark.createDataFrame([(1, 5, "new"), (1, 4, "older"), (2, 0, "late"), (5000, 1, "added")], "id long, seq long, value string")
    merged = merge_stored(changes, f"{scratch_dir}/t")
    assert _rows(merged.filter("id in (1, 2, 5000)")) == [(1, 5, "new"), (2, 1, "old"), (5000, 1, "added")]
    assert merged.count() == 1001


def test_a_write_that_failed_is_not_read(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    assert read_stored(spark, path) is None
    replace_stored(spark.range(3), path)
    os.makedirs(f"{path}/00000002-abcdef12")  # what a job that died while writing leaves
    assert read_stored(spark, path).count() == 3
    assert replace_stored(spark.range(5), path).count() == 5


def test_messages_are_checked_and_stored_once(spark, small_dir, scratch_dir):
    valid = feeds.fault_feed_parse(spark, small_dir, scratch_dir)
    stored = read_stored(spark, f"{scratch_dir}/fault_messages")
    assert stored.count() == table(spark, small_dir, "fault_feed").select("seq").distinct().count()
    assert valid.count() + feeds.fault_feed_rejects(spark, small_dir).count() == stored.count()
    first = faults.unresolved_fault_warnings(spark, small_dir, scratch_dir).count()
    assert faults.unresolved_fault_warnings(spark, small_dir, scratch_dir).count() == first
