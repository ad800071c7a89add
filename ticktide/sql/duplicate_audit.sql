-- Raw tick row count, distinct rows, repeats and keys with several prices.
SELECT (SELECT count(*) FROM ticks_raw) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT id, price, time, highorlow FROM ticks_raw)) AS n_distinct,
       (SELECT count(*) FROM ticks_raw)
         - (SELECT count(*) FROM (SELECT DISTINCT id, price, time, highorlow FROM ticks_raw)) AS n_repeated,
       (SELECT count(*) FROM (SELECT id, time, highorlow FROM ticks_raw
                              GROUP BY ALL HAVING count(DISTINCT price) > 1)) AS n_conflicting_keys
