-- Recent high-side ticks priced well under redemption value.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog),
vol AS (
  SELECT id, CAST(round(CAST(avg(avg1HourHighVolume) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_24hr_High_Volume
  FROM bars_raw WHERE time >= 1738713600 - 86400 GROUP BY id)
SELECT * FROM (
  SELECT t.id, c.name, t.price, t.time, c.highalch, c."limit", v.avg_24hr_High_Volume,
         CAST(round(CAST(CAST(c.highalch AS DOUBLE) - t.price - 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS margin
  FROM (SELECT DISTINCT id, price, time, highorlow FROM ticks_raw
        WHERE time >= 1738713600 - 86400 AND highorlow = 'high') t
  JOIN catalog c USING (id) JOIN vol v USING (id)
  WHERE c."limit" >= 70 AND v.avg_24hr_High_Volume >= 100)
WHERE margin >= 400
