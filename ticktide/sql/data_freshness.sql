-- Newest trade time and newest bar hour, raw and in New York time.
SELECT source, max_time, strftime(timezone('America/New_York', to_timestamp(max_time)), '%Y-%m-%d %H:%M:%S') AS local_time FROM (
  SELECT 'ticks' AS source, max(time) AS max_time FROM ticks_raw
  UNION ALL SELECT 'bars', max(time) FROM bars_raw)
