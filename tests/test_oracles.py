"""Jobs against DuckDB statements of what they return, on small tables."""

import math
import os

import duckdb
import pytest

from gridwatch.plans import feeds, feeds_sql, network, network_sql, topology, topology_sql

CASES = [
    ("asset_feed_parse", feeds.asset_feed_parse, feeds_sql.ASSET_FEED_PARSE_SQL),
    ("asset_feed_rejects", feeds.asset_feed_rejects, feeds_sql.ASSET_FEED_REJECTS_SQL),
    ("fault_feed_parse", feeds.fault_feed_parse, feeds_sql.FAULT_FEED_PARSE_SQL),
    ("fault_feed_rejects", feeds.fault_feed_rejects, feeds_sql.FAULT_FEED_REJECTS_SQL),
    ("duplicate_feed_messages", feeds.duplicate_feed_messages, feeds_sql.DUPLICATE_FEED_MESSAGES_SQL),
    ("streets_build", topology.streets_build, topology_sql.STREETS_BUILD_SQL),
    ("street_neighbors", topology.street_neighbors, topology_sql.STREET_NEIGHBORS_SQL),
    ("global_neighbors", topology.global_neighbors, topology_sql.GLOBAL_NEIGHBORS_SQL),
    ("adaptive_search_radius", topology.adaptive_search_radius, topology_sql.ADAPTIVE_SEARCH_RADIUS_SQL),
    ("box_asset_counts", topology.box_asset_counts, topology_sql.BOX_ASSET_COUNTS_SQL),
    ("co_located_assets", topology.co_located_assets, topology_sql.CO_LOCATED_ASSETS_SQL),
    ("network_edges", network.network_edges, network_sql.NETWORK_EDGES_SQL),
    ("fault_edges", network.fault_edges, network_sql.FAULT_EDGES_SQL),
    ("fault_components", network.fault_components, network_sql.FAULT_COMPONENTS_SQL),
    ("open_fault_groups", network.open_fault_groups, network_sql.OPEN_FAULT_GROUPS_SQL),
    ("group_size_distribution", network.group_size_distribution, network_sql.GROUP_SIZE_DISTRIBUTION_SQL),
]


def _norm(rows):
    def cell(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        if isinstance(v, float):
            return round(v, 6)
        if hasattr(v, "__len__") and not isinstance(v, str):
            return tuple(int(x) for x in v)
        if hasattr(v, "item"):
            return v.item()
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


def _duckdb(data_dir):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{data_dir}/{f}'")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = job(spark, data_dir)
    cols = got.columns
    expected = _duckdb(data_dir).execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    assert _norm(got.collect()) == _norm(expected)
