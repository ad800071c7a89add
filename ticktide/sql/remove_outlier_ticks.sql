-- Distinct ticks within three sample deviations of their item's mean price.
WITH t AS (SELECT DISTINCT id, price, time, highorlow FROM ticks_raw),
s AS (SELECT id, highorlow, avg(price) AS mean, stddev_samp(price) AS dev FROM t GROUP BY id, highorlow)
SELECT t.* FROM t JOIN s USING (id, highorlow)
WHERE dev IS NULL OR abs(price - mean) <= 3 * dev
