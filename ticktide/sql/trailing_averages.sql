-- Per item 24-hour means of bronze bar prices and volumes.
SELECT id, CAST(round(CAST(avg(avg1HourHigh) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_24hr_High,
       CAST(round(CAST(avg(avg1HourHighVolume) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_24hr_High_Volume,
       CAST(round(CAST(avg(avg1HourLow) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_24hr_Low,
       CAST(round(CAST(avg(avg1HourLowVolume) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_24hr_Low_Volume
FROM bars_raw WHERE time >= 1738713600 - 86400 GROUP BY id
