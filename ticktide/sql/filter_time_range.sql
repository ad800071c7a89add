-- Bars inside an inclusive time range.
SELECT * FROM bars_raw WHERE time BETWEEN 1737331200 AND 1737936000
