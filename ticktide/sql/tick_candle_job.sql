-- Hourly candles per item and side from distinct raw ticks.
WITH t AS (SELECT DISTINCT *, time - ((time % 3600) + 3600) % 3600 AS hour FROM ticks_raw)
SELECT id, highorlow, hour, count(*) AS n_ticks,
       arg_min(price, (time, price)) AS open_price, max(price) AS max_price, min(price) AS min_price,
       arg_min(price, (-time, price)) AS close_price
FROM t GROUP BY id, highorlow, hour
