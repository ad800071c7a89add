-- Distinct hours per item over the last two weeks.
SELECT id, count(DISTINCT time) AS hours FROM bars_raw WHERE time >= 1738713600 - 1209600 GROUP BY id
