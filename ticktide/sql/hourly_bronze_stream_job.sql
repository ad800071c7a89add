-- Bronze bars plus landed hours bronze lacks (files of one hour carry the same bars).
WITH parsed AS (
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
  FROM entries)
SELECT * FROM bars_raw
UNION ALL
SELECT DISTINCT id, avg1HourHigh, avg1HourHighVolume, avg1HourLow, avg1HourLowVolume, time
FROM parsed_bars WHERE time NOT IN (SELECT time FROM bars_raw)
