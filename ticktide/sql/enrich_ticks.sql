-- Distinct ticks with catalog attributes.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog)
SELECT t.id, t.price, t.time, t.highorlow, c.name, c.highalch, c."limit", c.members
FROM (SELECT DISTINCT id, price, time, highorlow FROM ticks_raw) t LEFT JOIN catalog c USING (id)
