-- Rows, routes and zero share per split of the dense route panel.
SELECT split, count(*) AS rows, count(DISTINCT unique_id) AS uids,
  avg(CASE WHEN y = 0 THEN 1.0 ELSE 0.0 END) AS zero_ratio
FROM (__model_splits__) GROUP BY split
