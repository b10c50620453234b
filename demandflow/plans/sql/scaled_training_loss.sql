-- MSE and MAE of the seasonal naive backtest on min-max scaled values.
WITH pred AS (SELECT * FROM (__backtest_seasonal_naive_routes__)),
st AS (SELECT unique_id, min(y) - 0.001 AS lo, max(y) + 0.001 AS hi FROM (__model_splits__) WHERE split <> 'test' GROUP BY 1),
z AS (SELECT (y_true - lo) / (hi - lo) AS a, (yhat - lo) / (hi - lo) AS f FROM pred JOIN st USING (unique_id))
SELECT count(*) AS n_points, avg((a - f) * (a - f)) AS mse, avg(abs(a - f)) AS mae FROM z
