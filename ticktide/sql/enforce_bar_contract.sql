-- Parsed hourly bars with their verdict against the bronze table contract.
WITH parsed AS (
  SELECT path, CASE WHEN json_valid(body) THEN json_transform(body,
    '{"data": "MAP(VARCHAR, MAP(VARCHAR, BIGINT))", "timestamp": "BIGINT"}') END AS j
  FROM hour_snapshots),
entries AS (
  SELECT path, j.timestamp AS ts, unnest(map_keys(j.data)) AS k, unnest(map_values(j.data)) AS v
  FROM parsed WHERE j.data IS NOT NULL),
wide AS (
  SELECT path, TRY_CAST(k AS BIGINT) AS id,
    TRY_CAST(CASE WHEN map_contains(v, 'avgHighPrice') THEN v['avgHighPrice'] ELSE 0 END AS BIGINT) AS hi, TRY_CAST(CASE WHEN map_contains(v, 'highPriceVolume') THEN v['highPriceVolume'] ELSE 0 END AS BIGINT) AS hv,
    TRY_CAST(CASE WHEN map_contains(v, 'avgLowPrice') THEN v['avgLowPrice'] ELSE 0 END AS BIGINT) AS lo, TRY_CAST(CASE WHEN map_contains(v, 'lowPriceVolume') THEN v['lowPriceVolume'] ELSE 0 END AS BIGINT) AS lv, ts AS time
  FROM entries),
flagged AS (
  SELECT *, CASE
    WHEN id IS NULL OR TRY_CAST(id AS INTEGER) IS NULL THEN 'id'
    WHEN hv IS NULL OR TRY_CAST(hv AS INTEGER) IS NULL THEN 'avg1HourHighVolume'
    WHEN lv IS NULL OR TRY_CAST(lv AS INTEGER) IS NULL THEN 'avg1HourLowVolume'
    WHEN time IS NULL THEN 'time'
    WHEN hi IS NOT NULL AND TRY_CAST(hi AS INTEGER) IS NULL THEN 'avg1HourHigh'
    WHEN lo IS NOT NULL AND TRY_CAST(lo AS INTEGER) IS NULL THEN 'avg1HourLow' END AS reason
  FROM wide)
SELECT path, TRY_CAST(id AS INTEGER) AS id, TRY_CAST(hv AS INTEGER) AS avg1HourHighVolume,
       TRY_CAST(lv AS INTEGER) AS avg1HourLowVolume, time, reason IS NULL AS accepted, reason
FROM flagged
