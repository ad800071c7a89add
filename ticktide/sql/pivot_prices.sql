-- Hourly high price of the three items with the most bar hours.
WITH ranked AS (
  SELECT id, row_number() OVER (ORDER BY count(DISTINCT time) DESC, id) AS rk
  FROM bars_raw GROUP BY id QUALIFY rk <= 3)
SELECT b.time,
       max(CASE WHEN r.rk = 1 THEN b.avg1HourHigh END) AS p1,
       max(CASE WHEN r.rk = 2 THEN b.avg1HourHigh END) AS p2,
       max(CASE WHEN r.rk = 3 THEN b.avg1HourHigh END) AS p3
FROM bars_raw b JOIN ranked r USING (id) GROUP BY b.time
