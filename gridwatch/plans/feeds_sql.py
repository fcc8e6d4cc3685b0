"""DuckDB statements stating what the feed validation jobs return.

They read the tables as views named after them and serve as independent
checks of the Spark jobs.
"""

_ASSET_CHECKED = r"""
WITH m AS (SELECT DISTINCT seq, value FROM asset_feed),
p AS (SELECT seq, value, string_split(value, ',') AS f FROM m),
c AS (
  SELECT seq, value, f,
    CASE
      WHEN len(f) <> 16 THEN 'field_count'
      WHEN NOT regexp_full_match(f[1], '-?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'id'
      WHEN NOT (regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?'))
        OR NOT (TRY_CAST(f[4] AS DOUBLE) BETWEEN -90 AND 90) OR NOT (TRY_CAST(f[5] AS DOUBLE) BETWEEN -180 AND 180)
        THEN 'position'
      WHEN NOT (f[10] = '' OR (regexp_full_match(f[10], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                               AND TRY_STRPTIME(f[10], '%Y-%m-%d %H:%M:%S') IS NOT NULL))
        OR NOT (f[11] = '' OR (regexp_full_match(f[11], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                               AND TRY_STRPTIME(f[11], '%Y-%m-%d %H:%M:%S') IS NOT NULL))
        OR NOT (f[16] = '' OR (regexp_full_match(f[16], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                               AND TRY_STRPTIME(f[16], '%Y-%m-%d %H:%M:%S') IS NOT NULL))
        THEN 'date'
      WHEN NOT (lower(f[13]) IN ('', 't', 'true', 'f', 'false')) THEN 'deleted_flag'
    END AS reason
  FROM p)
"""

ASSET_FEED_PARSE_SQL = _ASSET_CHECKED + r"""
SELECT seq, CAST(f[1] AS BIGINT) AS id, CAST(f[4] AS DOUBLE) AS latitude, CAST(f[5] AS DOUBLE) AS longitude,
  CAST(NULLIF(f[10], '') AS TIMESTAMP) AS installation_date,
  CAST(NULLIF(f[11], '') AS TIMESTAMP) AS commissioning_date,
  lower(f[13]) IN ('t', 'true') AS is_deleted,
  CAST(NULLIF(f[16], '') AS TIMESTAMP) AS last_modified_on
FROM c WHERE reason IS NULL
"""

ASSET_FEED_REJECTS_SQL = _ASSET_CHECKED + """
SELECT seq, reason, value FROM c WHERE reason IS NOT NULL
"""

_FAULT_CHECKED = r"""
WITH m AS (SELECT DISTINCT seq, value FROM fault_feed),
p AS (SELECT seq, value, string_split(value, ',') AS f FROM m),
c AS (
  SELECT seq, value, f,
    CASE
      WHEN len(f) <> 9 THEN 'field_count'
      WHEN NOT regexp_full_match(f[1], '-?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'id'
      WHEN f[2] = '' THEN 'error_key'
      WHEN f[3] NOT IN ('t', 'f') THEN 'open_flag'
      WHEN NOT (regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND TRY_STRPTIME(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL)
        OR NOT (f[6] = '' OR (regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                              AND TRY_STRPTIME(f[6], '%Y-%m-%d %H:%M:%S') IS NOT NULL))
        THEN 'date'
      WHEN NOT regexp_full_match(f[5], '-?[0-9]+') OR TRY_CAST(f[5] AS BIGINT) IS NULL THEN 'asset_id'
    END AS reason
  FROM p)
"""

FAULT_FEED_PARSE_SQL = _FAULT_CHECKED + """
SELECT seq, CAST(f[1] AS BIGINT) AS id, f[2] AS error_key, f[3] = 't' AS is_open,
  CAST(f[4] AS TIMESTAMP) AS first_reported_on, CAST(f[5] AS BIGINT) AS asset_id,
  CAST(NULLIF(f[6], '') AS TIMESTAMP) AS closed_on
FROM c WHERE reason IS NULL
"""

FAULT_FEED_REJECTS_SQL = _FAULT_CHECKED + """
SELECT seq, reason, value FROM c WHERE reason IS NOT NULL
"""

DUPLICATE_FEED_MESSAGES_SQL = """
SELECT 'asset' AS feed, count(*) AS n_rows, count(DISTINCT seq) AS n_seq,
       count(*) - count(DISTINCT seq) AS n_redelivered, count(DISTINCT seq) - count(DISTINCT value) AS n_retries
FROM asset_feed
UNION ALL
SELECT 'fault', count(*), count(DISTINCT seq), count(*) - count(DISTINCT seq),
       count(DISTINCT seq) - count(DISTINCT value)
FROM fault_feed
"""
