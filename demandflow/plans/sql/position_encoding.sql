-- 36-value sinusoidal encoding of each row's zero-based position within its route.
WITH s AS (
  SELECT unique_id, ds, CAST(row_number() OVER (PARTITION BY unique_id ORDER BY ds) - 1 AS INTEGER) AS pos
  FROM (__model_splits__)
)
SELECT unique_id, ds, pos,
  flatten(list_transform(range(18), lambda k: [sin(pos * pow(10000.0, -2.0 * k / 36)), cos(pos * pow(10000.0, -2.0 * k / 36))])) AS enc
FROM s
