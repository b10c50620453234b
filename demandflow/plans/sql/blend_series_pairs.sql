-- Routes paired in id order, blended by a logistic weight in position.
WITH s AS (
  SELECT unique_id, y, CAST(row_number() OVER (PARTITION BY unique_id ORDER BY ds) - 1 AS INTEGER) AS t,
    count(*) OVER (PARTITION BY unique_id) AS n
  FROM (__model_splits__)
),
ids AS (SELECT unique_id, row_number() OVER (ORDER BY unique_id) - 1 AS r FROM (SELECT DISTINCT unique_id FROM s)),
pairs AS (
  SELECT a.unique_id AS first_id, b.unique_id AS second_id FROM ids a JOIN ids b ON a.r % 2 = 0 AND b.r = a.r + 1
),
j AS (
  SELECT p.first_id, p.second_id, x.t, x.y AS y1, z.y AS y2, least(x.n, z.n) AS n
  FROM pairs p JOIN s x ON x.unique_id = p.first_id JOIN s z ON z.unique_id = p.second_id AND z.t = x.t
)
SELECT first_id, second_id, t, 1.0 / (1.0 + exp(-(ln(9.0) / (0.3 * n)) * (t + 1 - n / 2.0))) AS c,
  (1.0 / (1.0 + exp(-(ln(9.0) / (0.3 * n)) * (t + 1 - n / 2.0)))) * y1
    + (1 - 1.0 / (1.0 + exp(-(ln(9.0) / (0.3 * n)) * (t + 1 - n / 2.0)))) * y2 AS y_blend
FROM j WHERE t < n
