-- Per-route MASE of the seasonal naive backtest against the one-step naive error of the history.
WITH pred AS (SELECT * FROM (__backtest_seasonal_naive_routes__)),
hist AS (SELECT unique_id, ds, y FROM (__model_splits__) WHERE split <> 'test'),
err AS (SELECT unique_id, avg(abs(y_true - yhat)) AS mae FROM pred GROUP BY 1),
sc AS (
  SELECT unique_id, avg(d) AS scale, count(*) AS n FROM (
    SELECT unique_id, abs(y - lag(y) OVER (PARTITION BY unique_id ORDER BY ds)) AS d FROM hist) GROUP BY 1
)
SELECT unique_id, mae, scale, CASE WHEN n > 1 AND scale >= 1e-10 THEN mae / scale END AS mase
FROM err LEFT JOIN sc USING (unique_id)
