-- Insert-only merge of new ticks into a cleansed tick table.
WITH parsed AS (
  SELECT path, CASE WHEN json_valid(body) THEN json_transform(body,
    '{"data": "MAP(VARCHAR, MAP(VARCHAR, BIGINT))", "timestamp": "BIGINT"}') END AS j
  FROM tick_snapshots),
entries AS (
  SELECT path, j.timestamp AS ts, unnest(map_keys(j.data)) AS k, unnest(map_values(j.data)) AS v
  FROM parsed WHERE j.data IS NOT NULL),
tick_sides AS (
  SELECT path, CAST(k AS INTEGER) AS id, v['high'] AS price, v['highTime'] AS time, 'high' AS highorlow FROM entries
  UNION ALL
  SELECT path, CAST(k AS INTEGER), v['low'], v['lowTime'], 'low' FROM entries),
parsed_ticks AS (
  SELECT path, id, CAST(price AS INTEGER) AS price, time, highorlow FROM tick_sides
  WHERE price IS NOT NULL AND time IS NOT NULL),
target AS (
  SELECT DISTINCT id, price, time, highorlow FROM ticks_raw WHERE time < 1738630800),
source AS (
  SELECT DISTINCT * FROM (
    SELECT id, price, time, highorlow FROM ticks_raw WHERE time >= 1738627200
    UNION ALL SELECT id, price, time, highorlow FROM parsed_ticks))
SELECT * FROM target
UNION ALL
SELECT s.* FROM source s
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.id = s.id AND t.time = s.time AND t.highorlow = s.highorlow)
