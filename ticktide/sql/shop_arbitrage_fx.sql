-- The currency-priced shop converted at the currency item's hourly prices.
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
  FROM shops s JOIN catalog c ON c.name = s.name),
currency AS (
  SELECT id FROM bars_raw GROUP BY id ORDER BY count(*) DESC, id LIMIT 1),
rates AS (
  SELECT time, max(avg1HourHigh) AS rh, max(avg1HourLow) AS rl FROM bars_raw
  WHERE id IN (SELECT id FROM currency) GROUP BY time)
SELECT s.name, s.id, b.time,
  CAST(s.buy_price AS BIGINT) * r.rh - b.avg1HourHigh AS sell_h_rh,
  CAST(s.buy_price AS BIGINT) * r.rl - b.avg1HourHigh AS sell_h_rl,
  CAST(s.buy_price AS BIGINT) * r.rh - b.avg1HourLow AS sell_l_rh,
  CAST(s.buy_price AS BIGINT) * r.rl - b.avg1HourLow AS sell_l_rl,
  CASE WHEN s.stock > 0 THEN CAST(b.avg1HourHigh AS BIGINT) - CAST(s.sell_price AS BIGINT) * r.rh END AS buy_h_rh,
  CASE WHEN s.stock > 0 THEN CAST(b.avg1HourHigh AS BIGINT) - CAST(s.sell_price AS BIGINT) * r.rl END AS buy_h_rl,
  CASE WHEN s.stock > 0 THEN CAST(b.avg1HourLow AS BIGINT) - CAST(s.sell_price AS BIGINT) * r.rh END AS buy_l_rh,
  CASE WHEN s.stock > 0 THEN CAST(b.avg1HourLow AS BIGINT) - CAST(s.sell_price AS BIGINT) * r.rl END AS buy_l_rl
FROM resolved_shops s JOIN bars_raw b USING (id) JOIN rates r ON r.time = b.time
WHERE s.store = 'Glass Token Exchange'
