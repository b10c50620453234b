-- Summary of kept MASE means per model and context at horizon 24.
SELECT model, context, count(*) AS n_datasets, avg(mase) AS mean, stddev_samp(mase) AS std,
  quantile_cont(mase, 0.25) AS q1, quantile_cont(mase, 0.5) AS median, quantile_cont(mase, 0.75) AS q3
FROM (__score_matrix__) WHERE horizon = 24 AND mase IS NOT NULL GROUP BY ALL
