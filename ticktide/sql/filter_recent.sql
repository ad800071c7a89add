-- Ticks of the trailing day.
SELECT * FROM ticks_raw WHERE time >= 1738713600 - 86400
