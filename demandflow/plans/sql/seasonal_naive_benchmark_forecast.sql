-- Seasonal naive forecast (season by frequency) of each benchmark series' 24-step holdout.
WITH w AS (
  SELECT h.*, p.dataset,
    CASE p.freq WHEN 'h' THEN 24 WHEN 'D' THEN 7 WHEN 'W' THEN 1 WHEN 'M' THEN 12 WHEN 'Q' THEN 4 END AS s
  FROM (__benchmark_holdout_windows__) h JOIN (__distinct_series__) p USING (series_id)
),
cyc AS (
  SELECT series_id, list(y ORDER BY step) AS c, any_value(s) AS s FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY step DESC) AS rn
    FROM w WHERE role = 'history' AND y IS NOT NULL
  ) WHERE rn <= s GROUP BY series_id
)
SELECT w.series_id, w.dataset, w.step, w.ds, w.y AS y_true,
  greatest(0.0, CASE WHEN len(c) >= cyc.s THEN c[((w.step - 1) % cyc.s) + 1] ELSE c[len(c)] END) AS yhat
FROM w JOIN cyc USING (series_id) WHERE w.role = 'target'
