-- Newest trades of items that need no membership.
WITH best AS (
  SELECT id, highorlow, time, max(price) AS price FROM ticks_raw t
  WHERE time = (SELECT max(time) FROM ticks_raw x WHERE x.id = t.id AND x.highorlow = t.highorlow)
  GROUP BY id, highorlow, time)
SELECT CAST(c.id AS INTEGER) AS id, c.name, h.price AS high, h.time AS high_time, l.price AS low,
       l.time AS low_time, CAST(h.price AS BIGINT) - l.price AS spread
FROM item_catalog c
LEFT JOIN best h ON h.id = c.id AND h.highorlow = 'high'
LEFT JOIN best l ON l.id = c.id AND l.highorlow = 'low'
WHERE NOT c.members AND (h.id IS NOT NULL OR l.id IS NOT NULL)
ORDER BY greatest(h.time, l.time) DESC, c.id
