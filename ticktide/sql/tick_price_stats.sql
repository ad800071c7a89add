-- Per item and side mean and sample deviation of distinct tick prices.
SELECT id, highorlow, count(*) AS n, CAST(round(CAST(avg(price) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_price,
       CAST(round(CAST(stddev_samp(price) AS DECIMAL(38,10)), 2) AS DOUBLE) AS std_price
FROM (SELECT DISTINCT id, price, time, highorlow FROM ticks_raw) GROUP BY id, highorlow
