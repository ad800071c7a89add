-- Ticks of the 'Gilded ' watch-list, members' items excluded.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog)
SELECT t.* FROM ticks_raw t
WHERE t.id IN (SELECT id FROM catalog WHERE starts_with(name, 'Gilded '))
  AND t.id NOT IN (SELECT id FROM catalog WHERE members = 'true')
