-- Worst-case profit per point of xp of every recipe.
WITH catalog AS (SELECT CAST(id AS INTEGER) AS id, name FROM item_catalog),
sheets AS (
  SELECT row_number() OVER () AS recipe, * FROM (
    SELECT DISTINCT skill, level, input_cost, num_needed FROM recipe_sheets
    WHERE level IN (SELECT name FROM catalog) AND input_cost IS NOT NULL)),
parts AS (
  SELECT recipe, skill, level AS output, TRY_CAST(trim(num_needed) AS DOUBLE) AS xp,
         CASE WHEN strpos(line, '×') > 0
              THEN TRY_CAST(trim(substr(line, 1, strpos(line, '×') - 1)) AS DOUBLE) END AS qty,
         regexp_replace(substr(line, strpos(line, '×') + 1), '^\s+', '') AS input
  FROM sheets, unnest(string_split(input_cost, chr(10))) AS l(line)),
lines AS (
  SELECT * FROM parts p WHERE xp > 0 AND NOT EXISTS (
    SELECT 1 FROM parts q WHERE q.recipe = p.recipe
      AND (q.qty IS NULL OR q.input NOT IN (SELECT name FROM catalog)))),
priced AS (
  SELECT id, time, avg1HourHigh AS h, avg1HourLow AS l FROM bars_raw
  WHERE avg1HourHighVolume > 10 AND avg1HourLowVolume > 10 AND avg1HourHigh IS NOT NULL
    AND avg1HourLow IS NOT NULL),
newest AS (
  SELECT id, max(h) AS h, min(l) AS l FROM priced p
  WHERE time = (SELECT max(time) FROM priced x WHERE x.id = p.id) GROUP BY id),
named AS (SELECT c.name, n.* FROM newest n JOIN catalog c USING (id)),
costs AS (
  SELECT l.recipe, l.skill, l.output, l.xp,
         sum(round(CAST(i.h * l.qty AS DECIMAL(28, 8)), 1)) AS cost
  FROM lines l LEFT JOIN (SELECT name, min(h) AS h FROM named GROUP BY name) i ON i.name = l.input
  GROUP BY ALL HAVING count(*) = count(i.h)),
profits AS (
  SELECT skill, n.id AS id_output, output, xp,
         CAST(round(CAST(0.98 AS DECIMAL(4, 2)) * n.l - cost, 2) AS DOUBLE) AS profit_low_est
  FROM costs JOIN named n ON n.name = output)
SELECT *, profit_low_est / xp AS profit_per_xp FROM profits ORDER BY skill, profit_per_xp DESC, id_output
