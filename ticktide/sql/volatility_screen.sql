-- Volatile liquid items whose latest hourly high sits below the 24-hour mean.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog),
stats AS (
  SELECT id, highorlow, count(*) AS n, CAST(round(CAST(avg(price) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_price,
         CAST(round(CAST(stddev_samp(price) AS DECIMAL(38,10)), 2) AS DOUBLE) AS std_price
  FROM (SELECT DISTINCT id, price, time, highorlow FROM ticks_raw)
  WHERE id IN (SELECT id FROM catalog WHERE "limit" >= 70) GROUP BY id, highorlow),
day AS (
  SELECT id, CAST(round(CAST(avg(avg1HourHigh) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_24hr_High,
         CAST(round(CAST(avg(avg1HourHighVolume) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_24hr_High_Volume
  FROM bars_raw WHERE time >= 1738713600 - 86400 GROUP BY id),
latest AS (SELECT id, avg1HourHigh, avg1HourHighVolume FROM bars_raw
           WHERE time = (SELECT max(time) FROM bars_raw))
SELECT s.id, c.name, s.highorlow, s.n, s.avg_price, s.std_price, c."limit", c.highalch,
       l.avg1HourHigh, l.avg1HourHighVolume, d.avg_24hr_High, d.avg_24hr_High_Volume,
       CASE WHEN s.avg_price = 0 THEN NULL ELSE CAST(round(CAST(s.std_price / s.avg_price AS DECIMAL(38,10)), 3) AS DOUBLE) END AS cv,
       CAST(round(CAST(CAST(c.highalch AS DOUBLE) - s.avg_price - 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS redemption_margin,
       CAST(round(CAST(l.avg1HourHigh - s.avg_price AS DECIMAL(38,10)), 2) AS DOUBLE) AS shift,
       CASE WHEN s.avg_price = 0 THEN NULL
            ELSE CAST(round(CAST(CAST(round(CAST(l.avg1HourHigh - s.avg_price AS DECIMAL(38,10)), 2) AS DOUBLE) / s.avg_price AS DECIMAL(38,10)), 2) AS DOUBLE) END AS shift_ratio,
       s.std_price * c."limit" AS std_x_limit,
       CAST(round(CAST(l.avg1HourHigh - d.avg_24hr_High AS DECIMAL(38,10)), 2) AS DOUBLE) AS dip
FROM stats s JOIN catalog c USING (id) JOIN day d USING (id) JOIN latest l USING (id)
WHERE s.highorlow = 'low' AND s.std_price >= 2 AND d.avg_24hr_High_Volume > 5000
