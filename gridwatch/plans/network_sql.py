"""DuckDB statements stating the network and fault-group jobs.

Components come from a recursive reachability closure, which only suits the
small component sizes of fault groups; they check the Spark jobs.
"""

from gridwatch.plans.topology_sql import GLOBAL_NEIGHBORS_SQL, STREET_NEIGHBORS_SQL

NETWORK_EDGES_SQL = f"""
WITH sn AS ({STREET_NEIGHBORS_SQL}), gn AS ({GLOBAL_NEIGHBORS_SQL}),
e AS (
  SELECT least(asset_id, first_neighbor_id) AS src, greatest(asset_id, first_neighbor_id) AS dst, true AS s, false AS g FROM sn
  UNION ALL SELECT least(asset_id, second_neighbor_id), greatest(asset_id, second_neighbor_id), true, false FROM sn
  UNION ALL SELECT least(asset_id, first_neighbor_id), greatest(asset_id, first_neighbor_id), false, true FROM gn
  UNION ALL SELECT least(asset_id, second_neighbor_id), greatest(asset_id, second_neighbor_id), false, true FROM gn)
SELECT src, dst, bool_or(s) AS in_street, bool_or(g) AS in_global FROM e WHERE src <> dst GROUP BY src, dst
"""

_FAULTY = """faulty AS (SELECT DISTINCT error_key, asset_id FROM fault_registry
            WHERE closed_on IS NULL AND error_key IS NOT NULL AND asset_id IS NOT NULL)"""

FAULT_EDGES_SQL = f"""
WITH ne AS ({NETWORK_EDGES_SQL}), {_FAULTY}
SELECT a.error_key, ne.src, ne.dst FROM ne
JOIN faulty a ON a.asset_id = ne.src JOIN faulty b ON b.asset_id = ne.dst AND b.error_key = a.error_key
"""

FAULT_COMPONENTS_SQL = f"""
WITH RECURSIVE fe AS ({FAULT_EDGES_SQL}), {_FAULTY},
und AS (SELECT error_key, src AS a, dst AS b FROM fe UNION SELECT error_key, dst, src FROM fe),
reach(error_key, a, b) AS (
  SELECT error_key, asset_id, asset_id FROM faulty
  UNION
  SELECT r.error_key, r.a, u.b FROM reach r JOIN und u ON u.error_key = r.error_key AND u.a = r.b),
comp AS (SELECT error_key, a AS asset_id, min(b) AS component_id FROM reach GROUP BY error_key, a)
SELECT error_key, asset_id, component_id,
       count(*) OVER (PARTITION BY error_key, component_id) AS component_size FROM comp
"""

OPEN_FAULT_GROUPS_SQL = f"""
WITH fc AS ({FAULT_COMPONENTS_SQL}),
members AS (SELECT * FROM fc WHERE component_size >= 3),
fids AS (SELECT m.error_key, m.component_id, f.id FROM members m
         JOIN fault_registry f ON f.asset_id = m.asset_id AND f.error_key = m.error_key AND f.closed_on IS NULL)
SELECT g.error_key, g.component_id AS min_asset_id, g.n_assets, g.asset_ids, list_sort(list(fids.id)) AS fault_ids
FROM (SELECT error_key, component_id, count(*) AS n_assets, list_sort(list(asset_id)) AS asset_ids
      FROM members GROUP BY error_key, component_id) g
JOIN fids USING (error_key, component_id)
GROUP BY g.error_key, g.component_id, g.n_assets, g.asset_ids
"""

GROUP_SIZE_DISTRIBUTION_SQL = f"""
WITH g AS ({OPEN_FAULT_GROUPS_SQL})
SELECT error_key, n_assets, count(*) AS n_groups, CAST(sum(len(fault_ids)) AS BIGINT) AS n_faults
FROM g GROUP BY error_key, n_assets
"""
