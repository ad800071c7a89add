-- Recipe xp rewards.
SELECT level AS output, TRY_CAST(trim(num_needed) AS DOUBLE) AS xp, skill
FROM recipe_sheets WHERE level IS NOT NULL
