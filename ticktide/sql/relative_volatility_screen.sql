-- Items ranked by coefficient of variation of tick prices.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog),
stats AS (
  SELECT id, highorlow, CAST(round(CAST(avg(price) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_price, CAST(round(CAST(stddev_samp(price) AS DECIMAL(38,10)), 2) AS DOUBLE) AS std_price
  FROM (SELECT DISTINCT id, price, time, highorlow FROM ticks_raw)
  WHERE id IN (SELECT id FROM catalog WHERE "limit" >= 70) GROUP BY id, highorlow),
latest AS (SELECT * FROM bars_raw WHERE time = (SELECT max(time) FROM bars_raw))
SELECT s.id, s.avg_price, s.std_price, l.avg1HourHigh, l.avg1HourHighVolume,
       CASE WHEN s.avg_price = 0 THEN NULL ELSE CAST(round(CAST(s.std_price / s.avg_price AS DECIMAL(38,10)), 3) AS DOUBLE) END AS cv,
       CAST(round(CAST(s.avg_price - l.avg1HourHigh AS DECIMAL(38,10)), 2) AS DOUBLE) AS shift
FROM stats s JOIN latest l USING (id)
WHERE s.highorlow = 'low' AND s.std_price >= 2 AND l.avg1HourHighVolume > 1000
