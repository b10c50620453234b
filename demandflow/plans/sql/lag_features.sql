-- The 20 dilated past values (kernel 5, dilations 1, 2, 4, 8) per route and week, 0.0 before the start.
WITH s AS (SELECT unique_id, ds, y FROM (__model_splits__))
SELECT unique_id, ds, [
  y, coalesce(lag(y, 1) OVER w, 0.0), coalesce(lag(y, 2) OVER w, 0.0), coalesce(lag(y, 3) OVER w, 0.0), coalesce(lag(y, 4) OVER w, 0.0),
  y, coalesce(lag(y, 2) OVER w, 0.0), coalesce(lag(y, 4) OVER w, 0.0), coalesce(lag(y, 6) OVER w, 0.0), coalesce(lag(y, 8) OVER w, 0.0),
  y, coalesce(lag(y, 4) OVER w, 0.0), coalesce(lag(y, 8) OVER w, 0.0), coalesce(lag(y, 12) OVER w, 0.0), coalesce(lag(y, 16) OVER w, 0.0),
  y, coalesce(lag(y, 8) OVER w, 0.0), coalesce(lag(y, 16) OVER w, 0.0), coalesce(lag(y, 24) OVER w, 0.0), coalesce(lag(y, 32) OVER w, 0.0)
] AS lags
FROM s WINDOW w AS (PARTITION BY unique_id ORDER BY ds)
