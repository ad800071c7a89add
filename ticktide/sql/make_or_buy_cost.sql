-- Least cost of recipe items, bought or made through up to five recipes in a row.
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
  SELECT * FROM parts p WHERE NOT EXISTS (
    SELECT 1 FROM parts q WHERE q.recipe = p.recipe
      AND (q.qty IS NULL OR q.qty <= 0 OR q.input NOT IN (SELECT name FROM catalog)))),
priced AS (
  SELECT id, time, avg1HourHigh AS price FROM bars_raw
  WHERE avg1HourHighVolume > 10 AND avg1HourLowVolume > 10 AND avg1HourHigh IS NOT NULL),
c0 AS (
  SELECT c.id, c.name, arg_max(p.price, (p.time, p.price)) AS buy_price,
         CAST(arg_max(p.price, (p.time, p.price)) AS DOUBLE) AS cost
  FROM catalog c LEFT JOIN priced p ON p.id = c.id
  WHERE c.name IN (SELECT output FROM lines) OR c.name IN (SELECT input FROM lines)
  GROUP BY c.id, c.name)
, c1 AS (
  SELECT c.id, c.name, c.buy_price, least(c.buy_price, m.made) AS cost FROM c0 c LEFT JOIN (
    SELECT output, min(total) AS made FROM (
      SELECT l.recipe, l.output, sum(l.qty * i.cost) AS total FROM lines l
      LEFT JOIN (SELECT name, min(cost) AS cost FROM c0 GROUP BY name) i ON i.name = l.input
      GROUP BY l.recipe, l.output HAVING count(*) = count(i.cost))
    GROUP BY output) m ON m.output = c.name)
, c2 AS (
  SELECT c.id, c.name, c.buy_price, least(c.buy_price, m.made) AS cost FROM c0 c LEFT JOIN (
    SELECT output, min(total) AS made FROM (
      SELECT l.recipe, l.output, sum(l.qty * i.cost) AS total FROM lines l
      LEFT JOIN (SELECT name, min(cost) AS cost FROM c1 GROUP BY name) i ON i.name = l.input
      GROUP BY l.recipe, l.output HAVING count(*) = count(i.cost))
    GROUP BY output) m ON m.output = c.name)
, c3 AS (
  SELECT c.id, c.name, c.buy_price, least(c.buy_price, m.made) AS cost FROM c0 c LEFT JOIN (
    SELECT output, min(total) AS made FROM (
      SELECT l.recipe, l.output, sum(l.qty * i.cost) AS total FROM lines l
      LEFT JOIN (SELECT name, min(cost) AS cost FROM c2 GROUP BY name) i ON i.name = l.input
      GROUP BY l.recipe, l.output HAVING count(*) = count(i.cost))
    GROUP BY output) m ON m.output = c.name)
, c4 AS (
  SELECT c.id, c.name, c.buy_price, least(c.buy_price, m.made) AS cost FROM c0 c LEFT JOIN (
    SELECT output, min(total) AS made FROM (
      SELECT l.recipe, l.output, sum(l.qty * i.cost) AS total FROM lines l
      LEFT JOIN (SELECT name, min(cost) AS cost FROM c3 GROUP BY name) i ON i.name = l.input
      GROUP BY l.recipe, l.output HAVING count(*) = count(i.cost))
    GROUP BY output) m ON m.output = c.name)
, c5 AS (
  SELECT c.id, c.name, c.buy_price, least(c.buy_price, m.made) AS cost FROM c0 c LEFT JOIN (
    SELECT output, min(total) AS made FROM (
      SELECT l.recipe, l.output, sum(l.qty * i.cost) AS total FROM lines l
      LEFT JOIN (SELECT name, min(cost) AS cost FROM c4 GROUP BY name) i ON i.name = l.input
      GROUP BY l.recipe, l.output HAVING count(*) = count(i.cost))
    GROUP BY output) m ON m.output = c.name)
SELECT id, buy_price, cost FROM c5 WHERE cost IS NOT NULL
