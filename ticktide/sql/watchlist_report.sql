-- Recent ticks of the 'Gilded ' watch-list with margins and 24-hour means.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog),
day AS (
  SELECT id, CAST(round(CAST(avg(avg1HourHigh) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_24hr_High, CAST(round(CAST(avg(avg1HourLow) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_24hr_Low
  FROM bars_raw WHERE time >= 1738713600 - 86400 GROUP BY id)
SELECT t.id, c.name, t.price, t.time, t.highorlow, strftime(timezone('America/New_York', to_timestamp(t.time)), '%Y-%m-%d %H:%M:%S') AS local_time,
       CAST(round(CAST(CAST(c.highalch AS DOUBLE) - t.price - 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS margin, d.avg_24hr_High, d.avg_24hr_Low
FROM (SELECT DISTINCT id, price, time, highorlow FROM ticks_raw WHERE time >= 1738713600 - 43200) t
JOIN catalog c USING (id) JOIN day d USING (id)
WHERE starts_with(c.name, 'Gilded ')
