-- Per landed tick file: epoch, readability, data presence, item count.
WITH checked AS (
  SELECT path, body,
    CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS readable
  FROM tick_snapshots),
with_data AS (
  SELECT *, CASE WHEN readable THEN coalesce(json_type(body, '$.data') = 'OBJECT', false)
                 ELSE false END AS has_data
  FROM checked)
SELECT path,
  CASE WHEN regexp_matches(path, '_(\d+)\.json$') THEN CAST(regexp_extract(path, '_(\d+)\.json$', 1) AS BIGINT) END AS epoch,
  readable, has_data,
  CASE WHEN has_data THEN CAST(len(json_keys(body, '$.data')) AS INTEGER) END AS n_items
FROM with_data
