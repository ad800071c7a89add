-- Every distinct landed tick with catalog attributes.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog),
parsed AS (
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
  WHERE price IS NOT NULL AND time IS NOT NULL)
SELECT t.id, t.price, t.time, t.highorlow, c.name, c.highalch, c."limit", c.members
FROM (SELECT DISTINCT id, price, time, highorlow FROM parsed_ticks) t LEFT JOIN catalog c USING (id)
