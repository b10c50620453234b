-- Horizon KPIs of the seasonal naive route backtest.
WITH pred AS (SELECT * FROM (__backtest_seasonal_naive_routes__)),
hist AS (SELECT unique_id, ds, y FROM (__model_splits__) WHERE split <> 'test'),
tot AS (SELECT unique_id, sum(y_true) AS a, sum(yhat) AS f FROM pred GROUP BY 1),
blk AS (SELECT unique_id, ds, (row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) - 1) // 4 + 1 AS block, y FROM hist),
bt AS (SELECT unique_id, block, sum(y) AS total FROM blk GROUP BY 1, 2 HAVING count(*) = 4),
bd AS (SELECT unique_id, abs(total - lead(total) OVER (PARTITION BY unique_id ORDER BY block)) AS d FROM bt),
sc AS (SELECT unique_id, avg(d) AS scale, count(*) AS nb FROM bd GROUP BY 1),
per AS (
  SELECT tot.*, CASE WHEN nb > 1 AND scale >= 1e-10 THEN abs(a - f) / scale END AS m,
    CASE WHEN abs(a) + abs(f) = 0 THEN 0.0 ELSE 200.0 * abs(a - f) / (abs(a) + abs(f)) END AS sm
  FROM tot LEFT JOIN sc USING (unique_id)
),
agg AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE a > 0) AS nz, avg(a) AS ma, avg(abs(a - f)) AS mae,
    avg((a - f) * (a - f)) AS mse, avg(sm) AS sm, avg(CASE WHEN a > 0 THEN sm END) AS smnz, avg(m) AS mase
  FROM per
)
SELECT n, nz AS n_nonzero, round_even(100.0 * (1 - nz / n), 1) AS zero_pct,
  round_even(100.0 * mae / (CASE WHEN ma = 0 THEN 1e-5 ELSE ma END), 2) AS mae_pct,
  round_even(100.0 * sqrt(mse) / (CASE WHEN ma = 0 THEN 1e-5 ELSE ma END), 2) AS rmse_pct,
  round_even(sm, 4) AS smape, round_even(smnz, 4) AS smape_nonzero, round_even(mase, 4) AS mase
FROM agg
