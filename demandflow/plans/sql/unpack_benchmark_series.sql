-- Packed benchmark series as one timestamped row per value.
WITH p AS (SELECT * FROM (__distinct_series__)),
u AS (
  SELECT series_id, dataset, item_id, start, freq, unnest(target) AS y,
    unnest(range(len(target))) AS pos
  FROM p
)
SELECT series_id, dataset, item_id, CAST(pos AS INTEGER) AS pos,
  CAST(CASE freq WHEN 'h' THEN start + to_hours(CAST(pos AS BIGINT)) WHEN 'D' THEN start + to_days(CAST(pos AS INTEGER))
       WHEN 'W' THEN start + to_days(CAST(7 * pos AS INTEGER)) WHEN 'M' THEN start + to_months(CAST(pos AS INTEGER))
       WHEN 'Q' THEN start + to_months(CAST(3 * pos AS INTEGER)) END AS TIMESTAMP) AS ds,
  y
FROM u
