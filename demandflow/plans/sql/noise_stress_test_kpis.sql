-- Horizon KPIs of the seasonal naive backtest on clean and on noise-augmented volumes.
SELECT 'clean' AS variant, * FROM (__route_backtest_kpis__)
UNION ALL
SELECT 'noisy' AS variant, * FROM (__route_backtest_kpis@noisy_model_splits__)
