-- Bars where both sides traded more than ten units.
SELECT * FROM bars_raw WHERE avg1HourHighVolume > 10 AND avg1HourLowVolume > 10
