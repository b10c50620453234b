-- Linear-times-exponential trend (0.002, 1.001, offset 0) multiplied into each route.
WITH s AS (
  SELECT unique_id, ds, y, datediff('day', min(ds) OVER (PARTITION BY unique_id), ds) AS days
  FROM (__model_splits__)
)
SELECT unique_id, ds, y, y * (1 + 0.002 * days) * pow(1.001, days) AS y_aug FROM s
