-- 36 sine and cosine values of year distance, month, day of month and weekday per route and week.
WITH s AS (
  SELECT unique_id, ds,
    least(10, greatest(0, year(max(ds) OVER (PARTITION BY unique_id)) - year(ds))) AS yv,
    month(ds) AS mv, day(ds) AS dv, isodow(ds) AS wv
  FROM (__model_splits__)
)
SELECT unique_id, ds,
  list_transform(range(4), lambda j: sin(pi() / 10 * pow(2, j) * (yv - 1)))
  || list_transform(range(4), lambda j: cos(pi() / 10 * pow(2, j) * (yv - 1)))
  || list_transform(range(4), lambda j: sin(pi() / 12 * pow(2, j) * (mv - 1)))
  || list_transform(range(4), lambda j: cos(pi() / 12 * pow(2, j) * (mv - 1)))
  || list_transform(range(6), lambda j: sin(pi() / 31 * pow(2, j) * (dv - 1)))
  || list_transform(range(6), lambda j: cos(pi() / 31 * pow(2, j) * (dv - 1)))
  || list_transform(range(4), lambda j: sin(pi() / 7 * pow(2, j) * (wv - 1)))
  || list_transform(range(4), lambda j: cos(pi() / 7 * pow(2, j) * (wv - 1))) AS enc
FROM s
