-- One row per poll and item.
WITH parsed AS (
  SELECT path, CASE WHEN json_valid(body) THEN json_transform(body,
    '{"data": "MAP(VARCHAR, MAP(VARCHAR, BIGINT))", "timestamp": "BIGINT"}') END AS j
  FROM tick_snapshots),
entries AS (
  SELECT path, j.timestamp AS ts, unnest(map_keys(j.data)) AS k, unnest(map_values(j.data)) AS v
  FROM parsed WHERE j.data IS NOT NULL)
SELECT path, CAST(k AS INTEGER) AS id, v['high'] AS high, v['highTime'] AS highTime,
       v['low'] AS low, v['lowTime'] AS lowTime FROM entries
