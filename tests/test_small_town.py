"""Jobs on a made-up town of a few assets, with results worked out by hand.

Assets 1 to 12 stand on Elm Road, 0.0002 degrees (22.26 m) apart on the equator.  Asset 13 is
deleted, 14 has no street, and 15 is alone on its street.  The asset feed adds 16 on one
street and moves it to another, adds 17 to 19 on a third, and deletes 2.
"""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from gridwatch.operators.neighbors import street_neighbors
from gridwatch.plans import faults, feeds, network, state, topology
from gridwatch.plans.common import table
from gridwatch.sources.tables import SCHEMAS
from gridwatch.streaming.assets import asset_stream, topology_rows
from tests.test_streams import _arrive

T = datetime(2026, 1, 1)
STEP = math.radians(0.0002) * 6378137


def hours(n):
    return T + timedelta(hours=n)


def asset_message(seq, asset, lat, lon, deleted="f"):
    return (seq, T, f"{asset},LAMP,M,{lat},{lon},C,1,near,Dept,2020-01-01 00:00:00,2020-01-02 00:00:00,100,{deleted},v1,"
                    "2024-01-01 00:00:00,2026-01-01 00:00:00")


def fault_message(seq, fault, key, asset, closed=""):
    return seq, T, str(fault), f"{fault},{key},{'f' if closed else 't'},2026-01-01 00:00:00,{asset},{closed},1,patrol,"


def part(long_name, kind):
    return f'{{"long_name": "{long_name}", "short_name": "", "types": ["{kind}"]}}'


def asset(i, lat, lon, street, city="Ost", deleted=False):
    return i, lat, lon, None, None, deleted, T, street, city, "X"


TABLES = {
    "asset_registry": [*[asset(i, 0.0, i * 0.0002, "Elm Road") for i in range(1, 13)], asset(13, 0.0, 0.0001, "Elm Road", deleted=True),
                       asset(14, 1.0, 1.0, "", ""), asset(15, 2.0, 2.0, "Far Lane")],
    "asset_feed": [asset_message(1, 16, 0.0, 0.0026), asset_message(2, 17, 3.0, 3.0), asset_message(3, 18, 3.0, 3.0002),
                   asset_message(4, 19, 3.0, 3.0004), asset_message(5, 16, 4.0, 4.0), asset_message(6, 2, 0.0, 0.0004, "t")],
    "gazetteer": [(1, 0.0, 0.0012, "ELM ROAD", "Ost", "X"), (2, 0.0, 0.0025, "Oak Lane", None, "X"),
                  (3, 3.0, 3.0002, "Pine Way", None, "X"), (4, 4.0, 4.0, "Birch Row", "Nord", "Y")],
    "fault_registry": [(101, "LAMP", True, T, 3, None), (102, "LAMP", True, T, 4, None), (103, "LAMP", True, T, 5, None),
                       (104, "LAMP", True, T, 5, None), (105, "LAMP", False, T, 9, hours(2)), (106, "DOOR", True, T, 9, None),
                       (107, "DOOR", True, T, 13, None)],
    "fault_feed": [fault_message(1, 104, "LAMP", 5, hours(3)), fault_message(2, 108, "LAMP", 12), fault_message(3, 109, "LAMP", 1),
                   fault_message(4, 108, "LAMP", 12, hours(4)), fault_message(5, 109, "LAMP", 1, hours(5)),
                   fault_message(6, 110, "DOOR", 8), fault_message(7, 111, "DOOR", 10), fault_message(8, 112, "DOOR", 11)],
    "geocode_replies": [
        (1, 7, 0.0, 0.0, T, f'[{{"address_components": [{part("9", "street_number")}, {part("Elm Road", "route")}, '
                            f'{part("Ost", "locality")}, {part("X", "country")}]}}]'),
        (2, 7, 0.0, 0.0, T, f'[{{"address_components": [{part("Elm Road", "route")}, {part("X", "country")}]}}]'),
        (3, 7, 0.0, 0.0, T, "[]"), (4, 7, 0.0, 0.0, T, None), (5, 7, 0.0, 0.0, T, "no reply")],
}


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("town"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(round(v, 3) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def expect(df, *expected):
    assert rows(df) == sorted((tuple(round(v, 3) if isinstance(v, float) else v for v in r) for r in expected), key=repr)


def test_asset_state_after_the_feed(spark, town):
    current = {r.id: r for r in state.asset_map_upsert(spark, town).collect()}
    assert sorted(current) == list(range(1, 20))
    place = {i: (r.street_name, r.city_name, r.country_name, r.is_deleted) for i, r in current.items()}
    assert place[16] == ("Birch Row", "Nord", "Y", False) and place[18] == ("Pine Way", "", "X", False)
    assert place[2] == ("", "", "", True) and place[1] == ("Elm Road", "Ost", "X", False)
    expect(state.streets_register(spark, town), (1, "elm road"), (2, "far lane"), (3, "pine way"), (4, "birch row"))
    expect(state.asset_moves(spark, town), (5, 16, 0.0, 0.0026, 4.0, 4.0, True, True))


def test_searches_around_assets(spark, town):
    ends = {1: (2, STEP, 3, 2 * STEP), 12: (11, STEP, 10, 2 * STEP)}
    expect(topology.radius_nearest_neighbors(spark, town),
           *[(i, *ends.get(i, (i - 1, STEP, i + 1, STEP))) for i in range(1, 13)])
    expect(topology.isolated_assets(spark, town), (15, "too_few_in_box", 1))
    expect(topology.neighbor_distance_profile(spark, town), ("Ost", 12, STEP, STEP, 2 * STEP))
    boxes = {r.asset_id: r for r in topology.asset_search_boxes(spark, town).collect()}
    assert sorted(boxes) == [*range(1, 13), 14, 15]
    half_lat = math.degrees(150 / 6378137)
    half_lon = math.degrees(2 * math.asin(math.sin(150 / 6378137 / 2) / math.cos(math.radians(2))))
    assert tuple(boxes[15])[1:] == pytest.approx((2 - half_lat, 2 + half_lat, 2 - half_lon, 2 + half_lon), abs=1e-12)
    assert len(rows(topology.topology_bootstrap(spark, town))) == 24


def test_groups_and_alerts(spark, town):
    expect(network.street_fault_alerts(spark, town), (1, "elm road", "LAMP", 12, 4, 4 / 12))
    expect(network.open_fault_groups_street_scope(spark, town), (1, "LAMP", 3, 3, [3, 4, 5]))
    expect(network.group_spatial_extent(spark, town), ("LAMP", 3, 0.0, 0.0, 0.0006, 0.001, 2 * STEP, 1))
    expect(network.network_islands(spark, town), (1, 12, 13))  # neighbours, and 1-3 and 10-12
    hops = {1: (1, 3), 2: (1, 3), 3: (0, 3), 4: (0, 4), 5: (0, 5), **{i: (i - 5, 5) for i in range(6, 12)}, 12: (6, 5)}
    expect(network.hops_to_fault_group(spark, town), *[(i, *h) for i, h in hops.items()])


def test_fault_figures(spark, town):
    counts = {1: (1, 0, 5.0), 3: (1, 1, 0.0), 4: (1, 1, 0.0), 5: (2, 1, 3.0), 8: (1, 1, 0.0), 9: (2, 1, 2.0), 10: (1, 1, 0.0),
              11: (1, 1, 0.0), 12: (1, 0, 4.0), 13: (1, 1, 0.0)}
    expect(faults.asset_fault_history(spark, town),
           *[(i, *counts.get(i, (0, 0, 0.0)), T if i in counts else None) for i in range(1, 20)])
    expect(faults.faults_on_deleted_assets(spark, town), (107, 13, "DOOR", T, T))
    expect(faults.repair_time_by_key(spark, town), ("LAMP", 4, 3.5, 3.0, 5.0, 5.0))
    expect(faults.approx_repair_quantiles(spark, town), ("LAMP", 4, 3.0, 5.0, 5.0))
    expect(faults.approx_daily_faulty_assets(spark, town), (date(2026, 1, 1), "LAMP", 6), (date(2026, 1, 1), "DOOR", 5))
    expect(feeds.approx_top_fault_assets(spark, town, 3), (1, 2), (12, 2), (5, 1))


def _land(spark, town, name, folder, parts):
    """Write one file for each list of seqs, in the order in which they are to arrive."""
    feed = table(spark, town, name).toPandas()
    for i, seqs in enumerate(parts):
        _arrive(feed[feed.seq.isin(seqs)], folder, f"part{i}")
    return folder


@pytest.mark.parametrize("parts", [[[1, 2, 3, 4, 5, 6]], [[1, 2, 3, 4], [5, 6]], [[5, 6], [2, 3, 4, 1]]],
                         ids=["one batch", "passing through", "late"])
def test_street_ids_do_not_depend_on_batches(spark, town, scratch_dir, parts):
    registry, gazetteer = table(spark, town, "asset_registry"), table(spark, town, "gazetteer")
    feed, landing = table(spark, town, "asset_feed").toPandas(), f"{scratch_dir}/landing"
    for n, seqs in enumerate(parts):  # a stop and a restart after every file
        _arrive(feed[feed.seq.isin(seqs)], landing, f"part{n}")
        store = asset_stream(spark, landing, f"{scratch_dir}/store", f"{scratch_dir}/checkpoint", registry, gazetteer)
    expect(store.snapshot("streets"), (1, "elm road"), (2, "far lane"), (3, "pine way"), (4, "birch row"))
    got = {(r.scope, r.asset_id): (r.street_id, r.first_neighbor_id, r.second_neighbor_id) for r in topology_rows(store).collect()}
    elm = {i: (1, i - 1, i + 1) for i in range(4, 12)} | {1: (1, 3, 4), 3: (1, 4, 1), 12: (1, 11, 10)}
    pine = {17: (3, 18, 19), 18: (3, 17, 19), 19: (3, 18, 17)}
    assert got == {(scope, i): row for scope in ("street", "global") for i, row in (elm | pine).items()}
