-- Pooled point errors of the seasonal naive benchmark forecast per dataset.
SELECT dataset, count(*) AS n_points, avg((y_true - yhat) * (y_true - yhat)) AS mse, avg(abs(y_true - yhat)) AS mae,
  avg(abs(y_true - yhat) / greatest(abs(y_true), 1.17e-6)) AS mape,
  200.0 * avg(abs((y_true - yhat) / greatest(y_true + yhat, 1e-7))) AS smape
FROM (__seasonal_naive_benchmark_forecast__) WHERE y_true IS NOT NULL GROUP BY dataset
