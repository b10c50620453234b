-- Backtest actual and forecast totals per origin region.
WITH pred AS (SELECT * FROM (__backtest_seasonal_naive_routes__)),
g AS (
  SELECT split_part(unique_id, '_', 1) AS origin, sum(y_true) AS actual, sum(yhat) AS forecast,
    count(*) AS n_rows, count(*) FILTER (WHERE y_true > 0) AS n_nonzero
  FROM pred GROUP BY 1
)
SELECT origin, actual, forecast, n_rows, n_nonzero,
  CASE WHEN actual <> 0 THEN round_even(100.0 * (forecast - actual) / actual, 1) END AS error_pct,
  CAST(row_number() OVER (ORDER BY actual DESC, origin) AS INTEGER) AS rank
FROM g
