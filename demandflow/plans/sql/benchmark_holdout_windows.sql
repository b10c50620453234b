-- Holdout targets (24) and up to 512 history values before them per benchmark series.
WITH u AS (
  SELECT u.*, n FROM (__unpack_benchmark_series__) u
  JOIN (SELECT series_id, len(target) AS n FROM (__distinct_series__)) USING (series_id)
  WHERE n > 24 AND u.pos >= n - 24 - 512
)
SELECT series_id, ds, y, CASE WHEN pos + 1 - (n - 24) >= 1 THEN 'target' ELSE 'history' END AS role,
  CAST(pos + 1 - (n - 24) AS INTEGER) AS step, (pos + 1 - (n - 24)) BETWEEN 1 AND 24 AS scored
FROM u
