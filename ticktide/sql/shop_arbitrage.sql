-- Coin-priced shop listings against every bronze bar of their item.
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
SELECT s.store, s.name, s.id, s.stock, b.time,
       CAST(s.buy_price AS BIGINT) - b.avg1HourHigh AS sell_to_shop_high,
       CAST(s.buy_price AS BIGINT) - b.avg1HourLow AS sell_to_shop_low,
       CAST(b.avg1HourHigh AS BIGINT) - s.sell_price AS buy_from_shop_high,
       CAST(b.avg1HourLow AS BIGINT) - s.sell_price AS buy_from_shop_low
FROM resolved_shops s JOIN bars_raw b USING (id)
WHERE s.store <> 'Glass Token Exchange'
