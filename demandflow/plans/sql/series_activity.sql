-- Per route activity statistics of the sparse weekly panel.
WITH panel AS (SELECT * FROM (__weekly_route_panel__)),
g AS (SELECT max(ds) AS g FROM panel)
SELECT unique_id, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_active,
  CAST(datediff('day', min(ds), max(ds)) // 7 + 1 AS BIGINT) AS span,
  count(*) / greatest(datediff('day', min(ds), max(ds)) // 7 + 1, 1) AS density,
  count(*) FILTER (WHERE ds >= g.g - INTERVAL 77 DAY) AS n_recent,
  sum(y) AS total
FROM panel, g GROUP BY unique_id, g.g
