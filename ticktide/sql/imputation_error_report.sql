-- Error of an item's last-known high price, by its age in whole hours.
WITH prices AS (
  SELECT b.id, b.time, max(b.avg1HourHigh) AS price
  FROM bars_raw b WHERE b.avg1HourHighVolume > 10 AND b.avg1HourLowVolume > 10 AND b.avg1HourHigh > 0
    AND b.id IN (SELECT id FROM item_catalog)
  GROUP BY b.id, b.time),
pairs AS (
  SELECT id, price, time - lag(time) OVER w AS age, lag(price) OVER w AS known
  FROM prices WINDOW w AS (PARTITION BY id ORDER BY time))
SELECT CAST(age // 3600 AS BIGINT) AS age_hours, count(*) AS n_prices, count(DISTINCT id) AS n_items,
       avg(abs(known - price) / price) AS mean_error, max(abs(known - price) / price) AS max_error
FROM pairs WHERE known IS NOT NULL GROUP BY 1
