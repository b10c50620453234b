-- Rows scaled by their route's history min and max with a 0.001 margin.
WITH s AS (SELECT * FROM (__model_splits__)),
st AS (SELECT unique_id, min(y) - 0.001 AS lo, max(y) + 0.001 AS hi FROM s WHERE split <> 'test' GROUP BY 1)
SELECT unique_id, ds, y, (y - lo) / (hi - lo) AS y_scaled, lo, hi FROM s JOIN st USING (unique_id)
