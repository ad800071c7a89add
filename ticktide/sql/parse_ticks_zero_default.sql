-- Older tick parser: absent key 0, explicit null kept, two rows per entry.
WITH parsed AS (
  SELECT path, CASE WHEN json_valid(body) THEN json_transform(body,
    '{"data": "MAP(VARCHAR, MAP(VARCHAR, BIGINT))", "timestamp": "BIGINT"}') END AS j
  FROM tick_snapshots),
entries AS (
  SELECT path, j.timestamp AS ts, unnest(map_keys(j.data)) AS k, unnest(map_values(j.data)) AS v
  FROM parsed WHERE j.data IS NOT NULL)
SELECT CAST(k AS INTEGER) AS id, CAST(CASE WHEN map_contains(v, 'high') THEN v['high'] ELSE 0 END AS INTEGER) AS price, CASE WHEN map_contains(v, 'highTime') THEN v['highTime'] ELSE 0 END AS time, 'high' AS highorlow FROM entries
UNION ALL
SELECT CAST(k AS INTEGER), CAST(CASE WHEN map_contains(v, 'low') THEN v['low'] ELSE 0 END AS INTEGER), CASE WHEN map_contains(v, 'lowTime') THEN v['lowTime'] ELSE 0 END, 'low' FROM entries
