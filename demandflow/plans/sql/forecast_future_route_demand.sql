-- 24 future weeks per route by the four-week seasonal naive rule over its full history.
WITH s AS (SELECT unique_id, ds, y FROM (__model_splits__)),
last4 AS (
  SELECT unique_id, list(y ORDER BY ds) AS c, max(ds) AS last_ds FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS rn FROM s) WHERE rn <= 4
  GROUP BY unique_id
),
steps AS (SELECT unnest(range(1, 25)) AS k)
SELECT unique_id, CAST(last_ds + CAST(7 * k AS INTEGER) AS DATE) AS ds, CAST(k AS INTEGER) AS week_idx,
  CAST((k - 1) // 4 + 1 AS INTEGER) AS month_idx,
  greatest(0.0, CASE WHEN len(c) >= 4 THEN c[((k - 1) % 4) + 1] ELSE c[len(c)] END) AS yhat
FROM last4 CROSS JOIN steps
