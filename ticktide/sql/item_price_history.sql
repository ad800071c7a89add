-- Distinct ticks of the most traded item over the last two days.
WITH top_item AS (
  SELECT id FROM ticks_raw GROUP BY id ORDER BY count(*) DESC, id LIMIT 1)
SELECT DISTINCT t.id, t.price, t.time, t.highorlow, strftime(timezone('America/New_York', to_timestamp(t.time)), '%Y-%m-%d %H:%M:%S') AS local_time
FROM ticks_raw t WHERE t.id IN (SELECT id FROM top_item) AND t.time > 1738713600 - 172800
