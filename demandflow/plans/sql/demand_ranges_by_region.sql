-- Ranges of each region's demand in the next six months, from the errors of all past forecasts.
WITH panel AS (SELECT * FROM (__weekly_route_panel__)),
sums AS (
  SELECT split_part(unique_id, '_', 2) AS region, ds, sum(y) AS y FROM panel GROUP BY ALL
  UNION ALL SELECT 'all', ds, sum(y) FROM panel GROUP BY ALL
),
grid AS (
  SELECT region, CAST(unnest(generate_series(min(ds), (SELECT max(ds) FROM panel), INTERVAL 7 DAYS)) AS DATE) AS ds FROM sums GROUP BY region
),
weeks AS (
  SELECT region, row_number() OVER (PARTITION BY region ORDER BY ds) AS t, coalesce(y, 0) AS y FROM grid LEFT JOIN sums USING (region, ds)
),
forecasts AS (
  SELECT a.region, a.t, sum(b.y) AS f FROM weeks a JOIN weeks b ON b.region = a.region AND b.t BETWEEN a.t - 3 AND a.t
  WHERE a.t >= 4 GROUP BY ALL
),
months AS (SELECT unnest(range(1, 7)) AS m),
actuals AS (
  SELECT f.region, f.t, m, any_value(f.f) AS f, sum(w.y) AS a FROM forecasts f CROSS JOIN months
  JOIN weeks w ON w.region = f.region AND w.t BETWEEN f.t + 4 * m - 3 AND f.t + 4 * m
  GROUP BY ALL HAVING count(*) = 4
),
ranges AS (
  SELECT f.region, f.t, s.m, any_value(f.f) AS f, count(*) AS n,
    greatest(any_value(f.f) + quantile_cont(s.a - s.f, 0.05), 0) AS lower, greatest(any_value(f.f) + quantile_cont(s.a - s.f, 0.95), 0) AS upper
  FROM forecasts f JOIN actuals s ON s.region = f.region AND s.t + 4 * s.m <= f.t
  GROUP BY f.region, f.t, s.m HAVING count(*) >= 20
),
checks AS (
  SELECT r.region, r.m, count(*) AS n, avg(CAST(a.a BETWEEN r.lower - 1e-8 AND r.upper + 1e-8 AS INT)) AS share
  FROM ranges r JOIN actuals a ON a.region = r.region AND a.t = r.t AND a.m = r.m GROUP BY ALL
)
SELECT r.region, CAST(r.m AS INT) AS month_idx, r.f AS point, r.lower, r.upper, r.n AS n_errors, coalesce(c.n, 0) AS n_checked, c.share AS hit_share
FROM ranges r LEFT JOIN checks c ON c.region = r.region AND c.m = r.m
WHERE r.t = (SELECT max(t) FROM weeks w WHERE w.region = r.region)
