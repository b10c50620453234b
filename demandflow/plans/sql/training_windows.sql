-- Per route and task: up to 32 history values and 4 targets (raw, or their running mean).
WITH s AS (
  SELECT unique_id, list(y ORDER BY ds) AS v FROM (__model_splits__) GROUP BY unique_id HAVING count(*) > 4
),
w AS (
  SELECT unique_id, list_slice(v, greatest(len(v) - 4 - 32, 0) + 1, len(v) - 4) AS history,
    list_slice(v, len(v) - 3, len(v)) AS t FROM s
)
SELECT unique_id, 0 AS task, history, t AS target FROM w
UNION ALL
SELECT unique_id, 1 AS task, history,
  [t[1], (t[1] + t[2]) / 2, (t[1] + t[2] + t[3]) / 3, (t[1] + t[2] + t[3] + t[4]) / 4] AS target FROM w
