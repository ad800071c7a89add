-- Per trade day: stored, new and distinct ticks, and whether the day changes or expires.
WITH parsed AS (
  SELECT CASE WHEN json_valid(body) THEN json_transform(body,
    '{"data": "MAP(VARCHAR, MAP(VARCHAR, BIGINT))"}') END AS j
  FROM tick_snapshots),
entries AS (
  SELECT TRY_CAST(unnest(map_keys(j.data)) AS INTEGER) AS id, unnest(map_values(j.data)) AS v
  FROM parsed WHERE j.data IS NOT NULL),
landed AS (
  SELECT id, CAST(v['high'] AS INTEGER) AS price, v['highTime'] AS time, 'high' AS highorlow FROM entries
  UNION SELECT id, CAST(v['low'] AS INTEGER), v['lowTime'], 'low' FROM entries),
both_kinds AS (
  SELECT id, price, time, highorlow, 1 AS stored FROM ticks_raw
  UNION ALL SELECT *, 0 FROM landed WHERE id IS NOT NULL AND price IS NOT NULL AND time IS NOT NULL),
merged AS (SELECT id, price, time, highorlow, sum(stored) AS stored FROM both_kinds GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS day, CAST(sum(stored) AS BIGINT) AS n_stored,
       count(*) FILTER (stored = 0) AS n_new, count(*) AS n_distinct,
       n_new > 0 OR max(stored) > 1 AS changed,
       (floor(min(time) / 86400) + 1) * 86400 <= 1738713600 - 86400 AS expired
FROM merged GROUP BY 1
