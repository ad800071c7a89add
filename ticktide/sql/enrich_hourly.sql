-- Liquid bars with catalog attributes.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog)
SELECT b.id, b.avg1HourHigh, b.avg1HourHighVolume, b.avg1HourLow, b.avg1HourLowVolume, b.time,
       c.name, c.highalch, c."limit", c.members
FROM bars_raw b JOIN catalog c USING (id)
WHERE b.avg1HourHighVolume > 10 AND b.avg1HourLowVolume > 10
