-- Bronze bar rows per hour.
SELECT time, count(*) AS n FROM bars_raw GROUP BY time
