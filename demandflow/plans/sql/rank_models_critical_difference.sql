-- Mean MASE rank per model at context 512, horizon 24, and the Nemenyi critical difference.
WITH v AS (SELECT * FROM (__score_matrix__) WHERE context = 512 AND horizon = 24 AND mase IS NOT NULL),
r AS (SELECT model, rank() OVER (PARTITION BY dataset ORDER BY mase) AS rk FROM v),
d AS (SELECT count(DISTINCT dataset) AS n, count(DISTINCT model) AS k FROM v)
SELECT model, avg(rk) AS mean_rank, any_value(n) AS n_datasets,
  any_value(CASE k WHEN 2 THEN 1.960 WHEN 3 THEN 2.343 WHEN 4 THEN 2.569 WHEN 5 THEN 2.728 WHEN 6 THEN 2.850
    WHEN 7 THEN 2.949 WHEN 8 THEN 3.031 WHEN 9 THEN 3.102 WHEN 10 THEN 3.164 END * sqrt(k * (k + 1) / (6.0 * n))) AS cd
FROM r, d GROUP BY model
