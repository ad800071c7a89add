-- Resolved shop listings of an allowed store or item.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog),
shops AS (
  SELECT name, stock, TRY_CAST(replace(sell_price, ',', '') AS INTEGER) AS sell_price,
         TRY_CAST(replace(buy_price, ',', '') AS INTEGER) AS buy_price, store
  FROM shop_listings),
resolved_shops AS (
  SELECT s.name, s.stock, s.sell_price, s.buy_price, s.store, c.id
  FROM shops s JOIN catalog c ON c.name = s.name)
SELECT * FROM resolved_shops
WHERE store = 'Ironbridge Smithy' OR id IN (SELECT id FROM catalog WHERE contains(name, 'ingot'))
