-- Update-only merge of the last-price table.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog),
enriched AS (
  SELECT b.id, b.avg1HourHigh, b.avg1HourHighVolume, b.avg1HourLow, b.avg1HourLowVolume,
         b.time, c.name, c.highalch, c."limit", c.members
  FROM (SELECT DISTINCT * FROM bars_raw) b JOIN catalog c USING (id)
  WHERE b.avg1HourHighVolume > 10 AND b.avg1HourLowVolume > 10),
target AS (SELECT * FROM (SELECT * FROM enriched WHERE time < 1738540800) e WHERE time = (SELECT max(time) FROM (SELECT * FROM enriched WHERE time < 1738540800) x WHERE x.id = e.id)),
source AS (SELECT * FROM enriched e WHERE time = (SELECT max(time) FROM enriched x WHERE x.id = e.id))
SELECT * FROM target WHERE id NOT IN (SELECT id FROM source)
UNION ALL
SELECT * FROM source WHERE id IN (SELECT id FROM target)
