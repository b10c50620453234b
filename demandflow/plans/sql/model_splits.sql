-- Dense weekly route panel of the routes passing the sparsity filter, split by date.
WITH panel AS (
  SELECT * FROM (__weekly_route_panel__)
),
g AS (SELECT max(ds) AS g FROM panel),
activity AS (
  SELECT unique_id, min(ds) AS first_ds, count(*) AS n,
    datediff('day', min(ds), max(ds)) // 7 + 1 AS span,
    count(*) FILTER (WHERE ds >= g.g - INTERVAL 77 DAY) AS recent
  FROM panel, g GROUP BY unique_id
),
kept AS (
  SELECT unique_id, first_ds FROM activity WHERE n >= 32 AND n / span >= 0.5 AND recent >= 4
),
grid AS (
  SELECT unique_id, CAST(unnest(generate_series(first_ds, g.g, INTERVAL 7 DAY)) AS DATE) AS ds FROM kept, g
),
dense AS (
  SELECT grid.unique_id, grid.ds, coalesce(panel.y, 0.0) AS y,
    CASE WHEN grid.ds >= g.g - INTERVAL 21 DAY THEN 'test'
         WHEN grid.ds >= g.g - INTERVAL 49 DAY THEN 'val' ELSE 'train' END AS split
  FROM grid CROSS JOIN g LEFT JOIN panel ON grid.unique_id = panel.unique_id AND grid.ds = panel.ds
)
SELECT unique_id, CAST(ds AS DATE) AS ds, y, split FROM dense
WHERE unique_id IN (SELECT unique_id FROM dense GROUP BY unique_id HAVING count(DISTINCT split) = 3)
