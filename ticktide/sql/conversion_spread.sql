-- Hourly after-tax spread between a recipe output and its inputs' high prices.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog),
names AS (SELECT name, min(id) AS id FROM catalog GROUP BY name HAVING count(*) = 1),
sheet_rows AS (
  SELECT skill, level, input_cost, count(*) AS copies FROM recipe_sheets
  WHERE level IS NOT NULL AND input_cost IS NOT NULL GROUP BY ALL),
legs AS (
  SELECT r.skill, r.level, r.input_cost, l.line,
         CASE WHEN strpos(l.line, '×') > 0
              AND TRY_CAST(trim(substr(l.line, 1, strpos(l.line, '×') - 1)) AS DOUBLE) IS NOT NULL
              THEN regexp_replace(substr(l.line, strpos(l.line, '×') + 1), '^\s+', '') END AS name
  FROM sheet_rows r, unnest(string_split(r.input_cost, chr(10))) AS l(line)),
leg_ids AS (SELECT g.*, n.id FROM legs g LEFT JOIN names n ON n.name = g.name),
complete AS (
  SELECT skill, level, input_cost FROM leg_ids GROUP BY ALL HAVING count(id) = count(*)),
recipes AS (
  SELECT r.skill, r.level, r.input_cost, r.copies, n.id AS id_output
  FROM sheet_rows r JOIN complete USING (skill, level, input_cost) JOIN names n ON n.name = r.level),
high AS (SELECT id, time, max(avg1HourHigh) AS h FROM bars_raw GROUP BY id, time),
spread AS (
  SELECT r.id_output, r.skill, o.time, r.copies,
         CASE WHEN count(i.h) = count(*) THEN
           CAST(round((CAST(o.h AS DECIMAL(38,10)) - CAST(sum(i.h) AS DECIMAL(38,10)))
                      * CAST(0.98 AS DECIMAL(10,6)), 0) AS DOUBLE) END AS spread
  FROM recipes r JOIN high o ON o.id = r.id_output
  JOIN leg_ids g USING (skill, level, input_cost)
  LEFT JOIN high i ON i.id = g.id AND i.time = o.time
  GROUP BY r.id_output, r.skill, o.time, r.copies, o.h, r.level, r.input_cost)
SELECT s.id_output, s.skill, s.time, s.spread FROM spread s, range(s.copies) AS c(k)
