-- Share of distinct ticks above 35000 and the count below it.
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE price > 35000) AS DOUBLE) / count(*) END AS share_above,
       count(*) FILTER (WHERE price < 35000) AS n_below
FROM (SELECT DISTINCT id, price, time, highorlow FROM ticks_raw)
