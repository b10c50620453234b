-- Seasonal naive scores per dataset and (context, horizon) cell.
WITH cells AS (
  SELECT * FROM (VALUES (64, 8), (64, 24), (64, 48), (128, 8), (128, 24), (128, 48),
                        (256, 8), (256, 24), (256, 48), (512, 8), (512, 24), (512, 48)) t(context, horizon)
),
w AS (
  SELECT p.series_id, p.dataset, c.context, c.horizon,
    CASE p.freq WHEN 'h' THEN 24 WHEN 'D' THEN 7 WHEN 'W' THEN 1 WHEN 'M' THEN 12 WHEN 'Q' THEN 4 END AS s,
    list_slice(p.target, greatest(len(p.target) - c.horizon - c.context, 0) + 1, len(p.target) - c.horizon) AS hist,
    list_slice(p.target, len(p.target) - c.horizon + 1, len(p.target)) AS tgt
  FROM (__distinct_series__) p CROSS JOIN cells c WHERE len(p.target) > c.horizon
),
ok AS (SELECT * FROM w WHERE list_count(hist) = len(hist) AND list_count(tgt) = len(tgt) AND len(hist) > 0),
pts AS (
  SELECT series_id, dataset, context, horizon, s, hist, k, tgt[k] AS y,
    greatest(0.0, CASE WHEN len(hist) >= s THEN hist[len(hist) - s + 1 + ((k - 1) % s)] ELSE hist[len(hist)] END) AS p
  FROM (SELECT *, unnest(range(1, horizon + 1)) AS k FROM ok)
),
diffs AS (
  SELECT series_id, context, horizon, avg(abs(hist[i] - hist[i - s])) AS scale FROM (
    SELECT series_id, context, horizon, s, hist, unnest(range(s + 1, len(hist) + 1)) AS i FROM ok)
  GROUP BY ALL
),
per AS (
  SELECT series_id, dataset, context, horizon, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
    avg(CASE WHEN abs(y) + abs(p) = 0 THEN 0.0 ELSE abs(y - p) / (abs(y) + abs(p)) END) AS smape
  FROM pts GROUP BY ALL
)
SELECT dataset, CAST(context AS INTEGER) AS context, CAST(horizon AS INTEGER) AS horizon, count(*) AS n_series,
  avg(CASE WHEN scale >= 1e-10 THEN mae / scale END) AS mase, avg(mae) AS mae, avg(rmse) AS rmse, avg(smape) AS smape
FROM per LEFT JOIN diffs USING (series_id, context, horizon) GROUP BY ALL
