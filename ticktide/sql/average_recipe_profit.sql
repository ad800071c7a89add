-- Mean recipe profit across the hours of the last 48 hours.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog),
sheet_lines AS (
  SELECT r.level AS output, r.skill, l.line
  FROM recipe_sheets r, unnest(string_split(r.input_cost, chr(10))) AS l(line)
  WHERE r.level IS NOT NULL AND r.input_cost IS NOT NULL),
split_lines AS (
  SELECT output, skill, trim(substr(line, 1, strpos(line, '×') - 1)) AS qty_text,
         regexp_replace(substr(line, strpos(line, '×') + 1), '^\s+', '') AS input
  FROM sheet_lines WHERE strpos(line, '×') > 0),
recipe_lines AS (
  SELECT output, TRY_CAST(qty_text AS DOUBLE) AS input_qty, input, skill
  FROM split_lines WHERE TRY_CAST(qty_text AS DOUBLE) IS NOT NULL),
resolved AS (
  SELECT l.output, l.input_qty, l.input, l.skill, o.id AS id_output, i.id AS id_input
  FROM recipe_lines l JOIN catalog o ON o.name = l.output JOIN catalog i ON i.name = l.input),
universe AS (
  SELECT id_output AS id FROM resolved UNION SELECT id_input FROM resolved),
named_items AS (
  SELECT id FROM catalog
  WHERE name IN (SELECT output FROM recipe_lines) OR name IN (SELECT input FROM recipe_lines)),
bars AS (
  SELECT DISTINCT b.* FROM bars_raw b
  WHERE avg1HourHighVolume > 10 AND avg1HourLowVolume > 10
    AND id IN (SELECT id FROM catalog)),
one_bar AS (
  SELECT id, time, avg1HourHigh, avg1HourHighVolume, avg1HourLow, avg1HourLowVolume FROM (
    SELECT *, row_number() OVER (PARTITION BY id, time ORDER BY avg1HourHigh DESC NULLS LAST,
      avg1HourHighVolume DESC NULLS LAST, avg1HourLow DESC NULLS LAST,
      avg1HourLowVolume DESC NULLS LAST) AS rn FROM bars) WHERE rn = 1),
items AS (SELECT DISTINCT id FROM one_bar WHERE id IN (SELECT id FROM universe)),
hours AS (SELECT DISTINCT time FROM bars),
price AS (
  SELECT i.id, p.avg1HourHigh, p.avg1HourHighVolume, p.avg1HourLow, p.avg1HourLowVolume, h.time
  FROM items i CROSS JOIN hours h
  JOIN one_bar p ON p.id = i.id
   AND p.time = (SELECT max(x.time) FROM one_bar x WHERE x.id = i.id AND x.time <= h.time)),
history AS (SELECT p.time, l.output, l.skill, p.avg1HourHigh AS output_avg_high,
       p.avg1HourHighVolume AS output_high_volume, p.avg1HourLow AS output_avg_low,
       p.avg1HourLowVolume AS output_low_volume, l.id_output,
       CAST(sum(round(CAST(CAST(q.avg1HourHigh AS DOUBLE) * l.input_qty AS DECIMAL(38,10)), 1)) AS DOUBLE) AS total_input_cost_high,
       CAST(sum(round(CAST(CAST(q.avg1HourLow AS DOUBLE) * l.input_qty AS DECIMAL(38,10)), 1)) AS DOUBLE) AS total_input_cost_low,
       CAST(round(CAST(0.98 AS DECIMAL(10,6)) * CAST(p.avg1HourLow AS DECIMAL(38,10))
             - sum(round(CAST(CAST(q.avg1HourHigh AS DOUBLE) * l.input_qty AS DECIMAL(38,10)), 1)), 2) AS DOUBLE) AS profit_low_est,
       CAST(round(CAST(0.98 AS DECIMAL(10,6)) * CAST(p.avg1HourHigh AS DECIMAL(38,10))
             - sum(round(CAST(CAST(q.avg1HourLow AS DOUBLE) * l.input_qty AS DECIMAL(38,10)), 1)), 2) AS DOUBLE) AS profit_high_est
FROM resolved l JOIN price p ON p.id = l.id_output
LEFT JOIN price q ON q.id = l.id_input AND q.time = p.time
GROUP BY p.time, l.output, l.skill, p.avg1HourHigh, p.avg1HourHighVolume, p.avg1HourLow,
         p.avg1HourLowVolume, l.id_output
HAVING count(q.id) = count(*))
SELECT id_output, output, skill, count(*) AS n_hours,
       CAST(round(CAST(avg(profit_low_est) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_profit_low_est,
       CAST(round(CAST(avg(profit_high_est) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_profit_high_est
FROM history WHERE time >= 1738713600 - 172800 GROUP BY id_output, output, skill
