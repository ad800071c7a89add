-- Traded ids missing from the catalog with tick and bar counts.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog),
t AS (SELECT id, count(*) AS n, max(time) AS mt FROM (SELECT DISTINCT id, price, time, highorlow FROM ticks_raw) GROUP BY id),
b AS (SELECT id, count(*) AS n, max(time) AS mt FROM (SELECT DISTINCT * FROM bars_raw) GROUP BY id)
SELECT coalesce(t.id, b.id) AS id, coalesce(t.n, 0) AS n_ticks, coalesce(b.n, 0) AS n_bars,
       greatest(t.mt, b.mt) AS last_time
FROM t FULL OUTER JOIN b ON t.id = b.id
WHERE coalesce(t.id, b.id) NOT IN (SELECT id FROM catalog)
