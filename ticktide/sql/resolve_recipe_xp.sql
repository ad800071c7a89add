-- Recipe xp rows with the output's catalog id.
WITH catalog AS (
  SELECT CAST(id AS INTEGER) AS id, name, CAST(highalch AS INTEGER) AS highalch,
         CAST("limit" AS INTEGER) AS "limit", lower(CAST(members AS VARCHAR)) AS members
  FROM item_catalog)
SELECT x.output, x.xp, x.skill, c.id FROM (
  SELECT level AS output, TRY_CAST(trim(num_needed) AS DOUBLE) AS xp, skill
  FROM recipe_sheets WHERE level IS NOT NULL) x JOIN catalog c ON c.name = x.output
WHERE x.xp IS NOT NULL
