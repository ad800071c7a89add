-- Landed files older than 18000 seconds, by their name's epoch.
SELECT path, epoch, coalesce(epoch < 1738713600 - 18000, false) AS archive FROM (
  SELECT path, CASE WHEN regexp_matches(path, '_(\d+)\.json$')
                    THEN CAST(regexp_extract(path, '_(\d+)\.json$', 1) AS BIGINT) END AS epoch
  FROM hour_snapshots)
