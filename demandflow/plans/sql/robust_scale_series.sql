-- Holdout window rows scaled by the lower-middle median and IQR of the series' history.
WITH w AS (SELECT * FROM (__benchmark_holdout_windows__)),
st AS (
  SELECT series_id, list_sort(list(y)) AS v, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3
  FROM w WHERE role = 'history' AND y IS NOT NULL GROUP BY series_id
),
c AS (SELECT series_id, v[CAST(floor((len(v) - 1) / 2) AS INTEGER) + 1] AS center, q3 - q1 + 0.001 AS scale FROM st)
SELECT series_id, step, y, CASE WHEN y IS NULL THEN 0.0 ELSE (y - center) / scale END AS y_scaled, center, scale
FROM w JOIN c USING (series_id)
