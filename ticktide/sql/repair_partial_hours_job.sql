-- Landed bars of items that bronze lacks in an hour it holds.
WITH parsed AS (
  SELECT path, CASE WHEN json_valid(body) THEN json_transform(body,
    '{"data": "MAP(VARCHAR, MAP(VARCHAR, BIGINT))", "timestamp": "BIGINT"}') END AS j
  FROM hour_snapshots),
entries AS (
  SELECT j.timestamp AS time, unnest(map_keys(j.data)) AS k, unnest(map_values(j.data)) AS v
  FROM parsed WHERE j.data IS NOT NULL),
bars AS (
  SELECT DISTINCT TRY_CAST(k AS INTEGER) AS id,
    CAST(CASE WHEN map_contains(v, 'avgHighPrice') THEN v['avgHighPrice'] ELSE 0 END AS INTEGER) AS avg1HourHigh,
    CAST(CASE WHEN map_contains(v, 'highPriceVolume') THEN v['highPriceVolume'] ELSE 0 END AS INTEGER) AS avg1HourHighVolume,
    CAST(CASE WHEN map_contains(v, 'avgLowPrice') THEN v['avgLowPrice'] ELSE 0 END AS INTEGER) AS avg1HourLow,
    CAST(CASE WHEN map_contains(v, 'lowPriceVolume') THEN v['lowPriceVolume'] ELSE 0 END AS INTEGER) AS avg1HourLowVolume,
    time
  FROM entries)
SELECT * FROM bars
WHERE id IS NOT NULL AND avg1HourHighVolume IS NOT NULL AND avg1HourLowVolume IS NOT NULL
  AND time IN (SELECT time FROM bars_raw) AND (id, time) NOT IN (SELECT (id, time) FROM bars_raw)
