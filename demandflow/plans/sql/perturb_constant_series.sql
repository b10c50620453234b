-- History rows with each constant route's first point lifted by a keyed amount.
WITH h AS (
  SELECT unique_id, ds, y,
    min(y) OVER (PARTITION BY unique_id) = max(y) OVER (PARTITION BY unique_id) AS const,
    row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS rn
  FROM (__model_splits__) WHERE split <> 'test'
)
SELECT unique_id, ds,
  CASE WHEN const AND rn = 1 THEN
    y + 0.1 + 0.9 * ((CAST(('0x' || substr(md5('0:perturb:' || unique_id), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0)
  ELSE y END AS y
FROM h
