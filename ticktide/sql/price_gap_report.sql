-- Observed and missing hours of traded recipe items over two weeks.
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
bars AS (
  SELECT * FROM bars_raw WHERE time >= 1738713600 - 1209600 AND avg1HourHighVolume > 10
    AND avg1HourLowVolume > 10 AND id IN (SELECT id FROM catalog)),
hours AS (SELECT time, row_number() OVER (ORDER BY time) AS n FROM (SELECT DISTINCT time FROM bars)),
items AS (
  SELECT DISTINCT id FROM bars
  WHERE id IN (SELECT id_output FROM resolved) OR id IN (SELECT id_input FROM resolved)),
seen AS (
  SELECT DISTINCT b.id, h.n, h.time FROM bars b JOIN hours h USING (time)
  WHERE avg1HourHigh IS NOT NULL AND b.id IN (SELECT id FROM items)),
ends AS (
  SELECT id, n, time FROM seen UNION ALL SELECT id, 0, NULL FROM items
  UNION ALL SELECT id, (SELECT count(*) + 1 FROM hours), NULL FROM items),
gaps AS (SELECT id, time, n - lag(n) OVER (PARTITION BY id ORDER BY n) - 1 AS gap FROM ends)
SELECT id, count(time) AS n_observed, (SELECT count(*) FROM hours) - count(time) AS n_missing,
       max(gap) AS longest_gap, max(time) AS last_observed
FROM gaps GROUP BY id
