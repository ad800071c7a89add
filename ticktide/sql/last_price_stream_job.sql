-- Each item's last liquid, catalogued bar over bronze and landed hours.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog),
parsed AS (
  SELECT path, CASE WHEN json_valid(body) THEN json_transform(body,
    '{"data": "MAP(VARCHAR, MAP(VARCHAR, BIGINT))", "timestamp": "BIGINT"}') END AS j
  FROM hour_snapshots),
entries AS (
  SELECT path, j.timestamp AS ts, unnest(map_keys(j.data)) AS k, unnest(map_values(j.data)) AS v
  FROM parsed WHERE j.data IS NOT NULL),
parsed_bars AS (
  SELECT path, TRY_CAST(k AS INTEGER) AS id,
    TRY_CAST(CASE WHEN map_contains(v, 'avgHighPrice') THEN v['avgHighPrice'] ELSE 0 END AS INTEGER) AS avg1HourHigh,
    TRY_CAST(CASE WHEN map_contains(v, 'highPriceVolume') THEN v['highPriceVolume'] ELSE 0 END AS INTEGER) AS avg1HourHighVolume,
    TRY_CAST(CASE WHEN map_contains(v, 'avgLowPrice') THEN v['avgLowPrice'] ELSE 0 END AS INTEGER) AS avg1HourLow,
    TRY_CAST(CASE WHEN map_contains(v, 'lowPriceVolume') THEN v['lowPriceVolume'] ELSE 0 END AS INTEGER) AS avg1HourLowVolume,
    ts AS time
  FROM entries),
enriched AS (
  SELECT DISTINCT b.id, b.avg1HourHigh, b.avg1HourHighVolume, b.avg1HourLow, b.avg1HourLowVolume,
         b.time, c.name, c.highalch, c."limit", c.members
  FROM (SELECT * FROM bars_raw UNION ALL
        SELECT id, avg1HourHigh, avg1HourHighVolume, avg1HourLow, avg1HourLowVolume, time FROM parsed_bars) b
  JOIN catalog c USING (id)
  WHERE b.avg1HourHighVolume > 10 AND b.avg1HourLowVolume > 10)
SELECT * FROM enriched e WHERE time = (SELECT max(time) FROM enriched x WHERE x.id = e.id)
