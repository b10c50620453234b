-- Multiplicative Weibull noise (k = 2, scale 0.1) keyed by route and week.
WITH s AS (SELECT * FROM (__model_splits__)),
u AS (
  SELECT unique_id, ds, y,
    (CAST(('0x' || substr(md5('0:noise:' || unique_id || ':' || strftime(ds, '%Y-%m-%d')), 1, 8)) AS BIGINT) + 0.5)
      / 4294967296.0 AS u
  FROM s
)
SELECT unique_id, ds, y, y * (1 + 0.1 * (pow(-ln(u) / ln(2), 0.5) - 1)) AS y_aug FROM u
