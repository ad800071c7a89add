-- Cheap high-side ticks of items with a trade limit of at least 70.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog)
SELECT t.id, t.price, t.time, t.highorlow, c."limit"
FROM ticks_raw t LEFT JOIN catalog c USING (id)
WHERE t.price < 10000 AND c."limit" >= 70 AND t.highorlow = 'high'
