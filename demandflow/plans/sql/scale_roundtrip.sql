-- Test weeks scaled with history statistics and mapped back.
WITH s AS (SELECT * FROM (__model_splits__)),
st AS (SELECT unique_id, min(y) - 0.001 AS lo, max(y) + 0.001 AS hi FROM s WHERE split <> 'test' GROUP BY 1)
SELECT unique_id, ds, y, (y - lo) / (hi - lo) AS y_scaled, (y - lo) / (hi - lo) * (hi - lo) + lo AS y_back
FROM s JOIN st USING (unique_id) WHERE split = 'test'
