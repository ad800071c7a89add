-- Recipe lines resolved to catalog ids.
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
  WHERE name IN (SELECT output FROM recipe_lines) OR name IN (SELECT input FROM recipe_lines))
SELECT output, input_qty, input, skill, id_output, id_input FROM resolved
