-- Newest-hour after-tax flip margins and their potential on tradable volume.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog),
bars AS (
  SELECT DISTINCT b.* FROM bars_raw b
  WHERE avg1HourHighVolume > 10 AND avg1HourLowVolume > 10
    AND id IN (SELECT id FROM catalog)),
now AS (
  SELECT b.*, c.name, c."limit", least(b.avg1HourHighVolume, b.avg1HourLowVolume) AS volume,
         round(CAST(0.98 AS DECIMAL(10,6)) * CAST(b.avg1HourHigh AS DECIMAL(38,10))
               - CAST(b.avg1HourLow AS DECIMAL(38,10)), 2) AS m
  FROM bars b JOIN catalog c USING (id) WHERE b.time = (SELECT max(time) FROM bars))
SELECT id, name, time, avg1HourHigh, avg1HourLow, "limit", volume, CAST(m AS DOUBLE) AS margin,
       CAST(round(m * CAST(coalesce(least("limit", volume), volume) AS DECIMAL(38,10)), 2) AS DOUBLE) AS potential
FROM now WHERE m > 0
