-- Four-week seasonal naive forecast of each route's test weeks from its train and val history.
WITH s AS (SELECT * FROM (__model_splits__)),
hist AS (SELECT unique_id, ds, y FROM s WHERE split <> 'test'),
tgt AS (SELECT unique_id, ds, y, row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS step FROM s WHERE split = 'test'),
last4 AS (
  SELECT unique_id, list(y ORDER BY ds) AS c FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS rn FROM hist) WHERE rn <= 4
  GROUP BY unique_id
)
SELECT t.unique_id, t.ds, CAST(t.step AS INTEGER) AS step, CAST((t.step - 1) // 4 + 1 AS INTEGER) AS month_idx,
  t.y AS y_true,
  greatest(0.0, CASE WHEN len(c) >= 4 THEN c[((t.step - 1) % 4) + 1] ELSE c[len(c)] END) AS yhat
FROM tgt t JOIN last4 USING (unique_id)
