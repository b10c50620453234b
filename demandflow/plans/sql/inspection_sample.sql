-- History and backtest rows of six routes chosen by keyed hash.
WITH pred AS (SELECT * FROM (__backtest_seasonal_naive_routes__)),
ids AS (SELECT DISTINCT unique_id FROM pred),
chosen AS (
  SELECT unique_id FROM ids
  ORDER BY CAST(('0x' || substr(md5('0:inspect:' || unique_id), 1, 8)) AS BIGINT), unique_id LIMIT 6
),
s AS (SELECT * FROM (__model_splits__))
SELECT unique_id, ds, 'history' AS part, y, y AS yhat FROM s WHERE split <> 'test' AND unique_id IN (SELECT unique_id FROM chosen)
UNION ALL
SELECT unique_id, ds, 'forecast' AS part, y_true AS y, yhat FROM pred WHERE unique_id IN (SELECT unique_id FROM chosen)
