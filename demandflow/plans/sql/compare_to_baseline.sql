-- Each model's mean MASE against the seasonal naive baseline.
WITH m AS (SELECT * FROM (__mean_scores__)),
b AS (SELECT dataset, context, horizon, mase AS base FROM m WHERE model = 'seasonal_naive' AND mase IS NOT NULL)
SELECT model, dataset, context, horizon, mase - base AS diff,
  CASE WHEN mase - base > 0.7 THEN 'Way Worse' WHEN mase - base > 0.2 THEN 'Worse'
       WHEN mase - base > -0.2 THEN 'Nearly Equal' ELSE 'Better' END AS verdict
FROM m JOIN b USING (dataset, context, horizon) WHERE model <> 'seasonal_naive' AND mase IS NOT NULL
