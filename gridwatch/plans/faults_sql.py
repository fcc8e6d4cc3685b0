"""DuckDB statements stating what the fault and asset analytics return.

They read the tables as views named after them and serve as independent
checks of the Spark jobs: plain joins, window functions and self-joins that
only suit small tables.
"""

from gridwatch.plans.feeds_sql import ASSET_FEED_PARSE_SQL, FAULT_FEED_PARSE_SQL
from gridwatch.plans.topology_sql import STREETS_BUILD_SQL

FAULT_UPSERT_SQL = f"""
WITH fp AS ({FAULT_FEED_PARSE_SQL}),
last AS (SELECT * FROM fp QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT id, error_key, is_open, first_reported_on, asset_id, closed_on FROM last
UNION ALL
SELECT id, error_key, is_open, first_reported_on, asset_id, closed_on FROM fault_registry
WHERE id NOT IN (SELECT id FROM last)
"""

_FAULTS = f"faults AS ({FAULT_UPSERT_SQL})"
_STREETS = f"streets AS ({STREETS_BUILD_SQL})"

OPEN_FAULTS_BY_KEY_SQL = f"""
WITH {_FAULTS}
SELECT error_key, count(*) AS n_open, count(DISTINCT asset_id) AS n_assets, min(first_reported_on) AS oldest_open
FROM faults WHERE closed_on IS NULL AND error_key IS NOT NULL GROUP BY error_key
"""

FAULT_REPAIR_TIMES_SQL = f"""
WITH {_FAULTS}
SELECT id AS fault_id, error_key, asset_id,
       date_diff('microsecond', first_reported_on, closed_on) / 3600e6 AS repair_hours
FROM faults WHERE closed_on IS NOT NULL
"""

REPAIR_TIME_BY_KEY_SQL = f"""
WITH r AS ({FAULT_REPAIR_TIMES_SQL}),
v AS (SELECT error_key, repair_hours,
             row_number() OVER (PARTITION BY error_key ORDER BY repair_hours) AS rn,
             count(*) OVER (PARTITION BY error_key) AS n
      FROM r WHERE error_key IS NOT NULL AND repair_hours >= 0)
SELECT error_key, count(*) AS n_closed, avg(repair_hours) AS mean_hours,
       max(CASE WHEN rn = (5 * n + 9) // 10 THEN repair_hours END) AS median_hours,
       max(CASE WHEN rn = (9 * n + 9) // 10 THEN repair_hours END) AS p90_hours,
       max(repair_hours) AS max_hours
FROM v GROUP BY error_key
"""

DAILY_FAULT_OPENS_SQL = f"""
WITH {_FAULTS}
SELECT CAST(first_reported_on AS DATE) AS day, error_key, count(*) AS n_faults,
       count(DISTINCT asset_id) AS n_assets, count(*) FILTER (WHERE closed_on IS NULL) AS n_still_open
FROM faults WHERE error_key IS NOT NULL GROUP BY ALL
"""

OPEN_FAULT_BACKLOG_HOURLY_SQL = f"""
WITH {_FAULTS},
hours AS (SELECT unnest(generate_series(TIMESTAMP '2026-01-01 00:00:00', TIMESTAMP '2026-07-01 00:00:00',
                                         INTERVAL 1 HOUR)) AS hour)
SELECT h.hour, f.error_key, count(*) AS n_open
FROM hours h JOIN faults f
  ON f.first_reported_on <= h.hour AND (f.closed_on IS NULL OR f.closed_on > h.hour)
WHERE f.error_key IS NOT NULL
GROUP BY h.hour, f.error_key
"""

CHATTERING_ASSETS_SQL = f"""
WITH {_FAULTS},
f AS (SELECT asset_id, first_reported_on AS t FROM faults WHERE asset_id IS NOT NULL),
starts AS (SELECT DISTINCT asset_id, t FROM f),
w AS (SELECT s.asset_id, s.t, count(*) AS n FROM starts s JOIN f
        ON f.asset_id = s.asset_id AND f.t >= s.t AND f.t < s.t + INTERVAL 24 HOUR
      GROUP BY s.asset_id, s.t),
per AS (SELECT asset_id, max(n) AS peak FROM w GROUP BY asset_id)
SELECT per.asset_id, per.peak,
       (SELECT min(t) FROM w WHERE w.asset_id = per.asset_id AND w.n = per.peak) AS peak_start,
       (SELECT count(*) FROM f WHERE f.asset_id = per.asset_id) AS n_faults
FROM per WHERE per.peak >= 10
"""

FAULT_HOTSPOT_GRID_SQL = """
SELECT CAST(floor(a.latitude / 0.01) AS BIGINT) AS cell_lat, CAST(floor(a.longitude / 0.01) AS BIGINT) AS cell_lon,
       count(*) AS n_open, count(DISTINCT f.asset_id) AS n_assets, count(DISTINCT f.error_key) AS n_keys
FROM fault_registry f JOIN asset_registry a ON a.id = f.asset_id
WHERE f.closed_on IS NULL
GROUP BY ALL
"""

FAULT_SOURCE_MIX_SQL = r"""
WITH m AS (SELECT DISTINCT seq, value FROM fault_feed),
p AS (SELECT seq, string_split(value, ',') AS f FROM m),
v AS (SELECT seq, CAST(f[1] AS BIGINT) AS id, f[2] AS error_key, f[7] AS severity, f[8] AS source
      FROM p WHERE seq IN (SELECT seq FROM (""" + FAULT_FEED_PARSE_SQL + r""")))
SELECT source, error_key, severity, count(*) AS n_messages, count(DISTINCT id) AS n_faults
FROM v GROUP BY ALL
"""

FAULT_KEY_VARIANTS_SQL = f"""
WITH {_FAULTS},
k AS (SELECT error_key, upper(trim(error_key, ' ')) AS canonical_key, count(*) AS n_faults
      FROM faults WHERE error_key IS NOT NULL GROUP BY error_key)
SELECT error_key, canonical_key, n_faults FROM k
WHERE canonical_key IN (SELECT canonical_key FROM k GROUP BY canonical_key HAVING count(*) > 1)
"""

FAULT_SESSIONS_SQL = f"""
WITH {_FAULTS},
f AS (SELECT asset_id, first_reported_on AS t, error_key FROM faults WHERE asset_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY asset_id ORDER BY t) IS NULL
                       OR t - lag(t) OVER (PARTITION BY asset_id ORDER BY t) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session FROM f),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY asset_id ORDER BY t
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT asset_id, min(t) AS session_start, max(t) AS session_end, count(*) AS n_faults,
       count(DISTINCT error_key) AS n_keys
FROM s GROUP BY asset_id, session
"""

LATE_FAULT_MESSAGES_SQL = f"""
WITH fp AS ({FAULT_FEED_PARSE_SQL}),
e AS (SELECT seq, id AS fault_id, coalesce(closed_on, first_reported_on) AS event_time FROM fp),
w AS (SELECT *, max(event_time) OVER (PARTITION BY fault_id ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_event_time
      FROM e)
SELECT seq, fault_id, event_time, max_earlier_event_time,
       date_diff('microsecond', event_time, max_earlier_event_time) // 1000000 AS lag_seconds
FROM w WHERE max_earlier_event_time > event_time
"""

LATE_ASSET_MESSAGES_SQL = f"""
WITH ap AS ({ASSET_FEED_PARSE_SQL}),
w AS (SELECT seq, id, last_modified_on,
             max(last_modified_on) OVER (PARTITION BY id ORDER BY seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_modified,
             seq = max(seq) OVER (PARTITION BY id) AS overwrites_newer
      FROM ap)
SELECT seq, id, last_modified_on, max_earlier_modified, overwrites_newer
FROM w WHERE last_modified_on IS NOT NULL AND max_earlier_modified > last_modified_on
"""

ASSET_RAW_UPSERT_SQL = f"""
WITH ap AS ({ASSET_FEED_PARSE_SQL})
SELECT id, seq, latitude, longitude, installation_date, commissioning_date, is_deleted, last_modified_on
FROM ap QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

ASSET_CHANGE_KINDS_SQL = f"""
WITH ap AS ({ASSET_FEED_PARSE_SQL}),
k AS (SELECT seq, id, is_deleted,
             id IN (SELECT id FROM asset_registry)
             OR seq > min(seq) OVER (PARTITION BY id) AS was_known
      FROM ap)
SELECT seq, id,
       CASE WHEN was_known AND is_deleted THEN 'delete' WHEN NOT was_known AND NOT is_deleted THEN 'add'
            WHEN was_known THEN 'update' ELSE 'none' END AS kind,
       was_known
FROM k
"""

FAULT_CHANGE_KINDS_SQL = f"""
WITH fp AS ({FAULT_FEED_PARSE_SQL}),
img AS (SELECT id, NULL::BIGINT AS seq, error_key, closed_on, false AS change FROM fault_registry
        WHERE id IN (SELECT id FROM fp)
        UNION ALL SELECT id, seq, error_key, closed_on, true FROM fp),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq NULLS FIRST) > 1 AS known,
             lag(error_key) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS prev_key,
             lag(closed_on) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS prev_closed
      FROM img)
SELECT seq, id,
       CASE WHEN known AND closed_on IS NOT NULL THEN 'close'
            WHEN NOT known AND closed_on IS NULL THEN 'add'
            WHEN known AND prev_closed IS NOT NULL THEN 'reopen'
            WHEN known THEN 'update' ELSE 'none' END AS kind,
       known AND error_key IS DISTINCT FROM prev_key AS key_changed
FROM w WHERE change
"""

FAULT_REOPEN_RATE_SQL = f"""
WITH k AS ({FAULT_CHANGE_KINDS_SQL}), {_FAULTS},
per AS (SELECT id, bool_or(kind = 'reopen') AS reopened, bool_or(key_changed) AS rekeyed FROM k GROUP BY id)
SELECT f.error_key, count(*) AS n_faults, count(*) FILTER (WHERE reopened) AS n_reopened,
       count(*) FILTER (WHERE rekeyed) AS n_rekeyed,
       count(*) FILTER (WHERE reopened) / count(*) AS reopen_share
FROM per JOIN faults f USING (id) WHERE f.error_key IS NOT NULL GROUP BY f.error_key
"""

UNRESOLVED_FAULT_WARNINGS_SQL = f"""
WITH fp AS ({FAULT_FEED_PARSE_SQL})
SELECT fp.seq, fp.id AS fault_id, fp.asset_id,
       CASE WHEN a.id IS NULL THEN 'unknown_asset' ELSE 'no_street' END AS reason
FROM fp LEFT JOIN asset_registry a ON a.id = fp.asset_id
WHERE a.id IS NULL OR a.street_name = ''
"""

CITY_ASSET_INVENTORY_SQL = """
SELECT country_name, city_name, count(*) AS n_assets, count(*) FILTER (WHERE NOT is_deleted) AS n_live,
       count(*) FILTER (WHERE is_deleted) AS n_deleted, count(*) FILTER (WHERE street_name = '') AS n_without_street,
       count(DISTINCT lower(street_name)) FILTER (WHERE street_name <> '') AS n_streets
FROM asset_registry GROUP BY ALL
"""

COMMISSIONING_LAG_SQL = """
WITH l AS (SELECT year(installation_date) AS year,
                  date_diff('microsecond', installation_date, commissioning_date) / 86400e6 AS lag_days
           FROM asset_registry WHERE installation_date IS NOT NULL AND commissioning_date IS NOT NULL)
SELECT CAST(year AS INT) AS year, count(*) AS n_assets, count(*) FILTER (WHERE lag_days < 0) AS n_negative,
       avg(lag_days) AS mean_lag_days, max(lag_days) AS max_lag_days
FROM l GROUP BY year
"""

STREET_FAULT_DENSITY_SQL = f"""
WITH {_STREETS},
lv AS (SELECT id AS asset_id, lower(street_name) AS street_name FROM asset_registry
       WHERE NOT is_deleted AND street_name <> ''),
per AS (SELECT lv.street_name, count(DISTINCT lv.asset_id) AS n_live, count(f.id) AS n_faults,
               count(f.id) FILTER (WHERE f.closed_on IS NULL) AS n_open
        FROM lv LEFT JOIN fault_registry f ON f.asset_id = lv.asset_id GROUP BY lv.street_name)
SELECT s.street_id, s.street_name, coalesce(per.n_live, 0) AS n_live, coalesce(per.n_faults, 0) AS n_faults,
       coalesce(per.n_open, 0) AS n_open,
       CASE WHEN coalesce(per.n_live, 0) > 0 THEN per.n_faults / per.n_live END AS faults_per_asset
FROM streets s LEFT JOIN per USING (street_name)
"""

FAULT_STREET_ATTACH_SQL = f"""
WITH {_STREETS}, {_FAULTS}
SELECT f.id AS fault_id, f.asset_id, f.error_key, f.closed_on IS NULL AS open, s.street_id, s.street_name
FROM faults f JOIN asset_registry a ON a.id = f.asset_id AND a.street_name <> ''
JOIN streets s ON s.street_name = lower(a.street_name)
"""
